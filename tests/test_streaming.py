"""Streams and stored-table merges: exactly once, across restarts and
however arrivals are batched."""

from __future__ import annotations

import datetime
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from crawltally import operators as ops
from crawltally.plans import incremental
from crawltally.plans.tables import crawl_records
from crawltally.streaming import upsert


def batch_of(spark, name, rows):
    return spark.createDataFrame(rows, "word string, word_count bigint").withColumn("batch", F.lit(name))


def test_daily_merge_equals_full_recount_and_reruns_change_nothing(spark, sf001, tmp_path):
    path = str(tmp_path / "stats")
    first = sorted(tuple(r) for r in incremental.site_stats_upsert(spark, sf001, path).collect())
    again = sorted(tuple(r) for r in incremental.site_stats_upsert(spark, sf001, path).collect())
    full = ops.site_stats(ops.counted_pages(crawl_records(spark, sf001), "drop"))
    assert first == again == sorted(tuple(r) for r in full.select(
        "host", "page_count", "total_bytes", "avg_size").collect())


def test_daily_merge_without_broadcast_gives_the_same_table(spark, data_root, tmp_path, monkeypatch):
    odd = os.path.join(data_root, "odd")  # nulls, repeated rows and repeated files
    broadcast = sorted(tuple(r) for r in incremental.site_stats_upsert(spark, odd, str(tmp_path / "b")).collect())
    monkeypatch.setattr(upsert, "MAX_BROADCAST_FILES", 0)
    shuffled = sorted(tuple(r) for r in incremental.site_stats_upsert(spark, odd, str(tmp_path / "s")).collect())
    assert broadcast == shuffled and broadcast
