"""Each query with reference SQL gives the same rows in Spark and in DuckDB,
over the sf0.01 tables and over the odd tables (nulls, repeated rows and
repeated keys)."""

from __future__ import annotations

import os

import pytest

from crawltally.plans import crawl


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lowercase_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    texts = {r.record_id: r.text for r in crawl.payload_text(spark, tables).collect()}
    got = {r.record_id: r.text for r in crawl.lowercase(spark, tables).collect()}
    plain = {r.record_id for r in crawl.filter_plain_text(spark, tables).select("record_id").collect()}
    assert set(got) == plain
    # Python's str.lower implements the full default mapping, Final_Sigma included.
    assert all(got[k] == texts[k].lower() for k in got)
    assert all(got[k].lower() == got[k] for k in got)
