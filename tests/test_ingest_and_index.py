"""The stored record table and the record index over small archives."""

import datetime
import gzip
import os

import pytest

from crawltally.sources import  record_index
from tests.archives import record, write_archive

WHEN = datetime.datetime(2026, 9, 1)


def texts(prefix, n):
    """Made-up pages for the tests; some hold what looks like a record."""
    return [(f"http://{prefix}.example/{i}", f"{prefix} page {i}\r\n\r\nWARC/1.0\r\n" * (i % 3)) for i in range(n)]


def archive(path, pages, compression, **more):
    write_archive(str(path), [record(url, "text/plain", text.encode(), **more) for url, text in pages], compression)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    archive(folder / "a.warc.wet", texts("a", 5), "none", extra=["X-One: 1", "x-two:  b c", "X-One: again"])
    archive(folder / "b.warc.wet.gz", texts("b", 7), "gzip-per-record", lower_names=True)
    archive(folder / "c.warc.wet.gz", texts("c", 6), "gzip-whole-file")
    (folder / "empty.warc.wet").write_bytes(b"")
    archive(folder / "_hidden.warc.wet", texts("h", 1), "none")
    return folder


def pages_in(df):
    return sorted((r.url, bytes(r.payload).decode()) for r in df.collect())


def test_single_records_are_read_by_their_range(spark, inbox, tmp_path):
    index = record_index.write_index(spark, str(inbox), str(tmp_path / "index"))
    assert "payload" not in index.columns
    assert pages_in(record_index.with_payloads(index)) == sorted(texts("a", 5) + texts("b", 7) + texts("c", 6))
    rows = {r.url: r for r in index.collect()}
    for prefix, count in (("a", 5), ("b", 7)):
        spans = sorted((rows[f"http://{prefix}.example/{i}"].offset, rows[f"http://{prefix}.example/{i}"].length) for i in range(count))
        ends = [offset + length for offset, length in spans]
        assert [0, *ends[:-1]] == [offset for offset, _ in spans]
        assert ends[-1] == os.path.getsize(rows[f"http://{prefix}.example/0"].path.removeprefix("file:"))
    assert {(rows[f"http://c.example/{i}"].offset, rows[f"http://c.example/{i}"].member_pos) for i in range(6)} == {(0, i) for i in range(6)}

    # Nothing but the range is read: the rest of the archive is overwritten.
    one = rows["http://b.example/4"]
    path = inbox / "b.warc.wet.gz"
    data = path.read_bytes()
    path.write_bytes(b"\xff" * one.offset + data[one.offset : one.offset + one.length] + b"\xff" * 999)
    found = record_index.with_payloads(record_index.find_records(spark, str(tmp_path / "index"), one.url)).collect()
    assert [bytes(r.payload).decode() for r in found] == [dict(texts("b", 7))[one.url]]
