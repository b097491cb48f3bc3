"""The archive reader: framing by length, compression, odd headers and
errors that name the file."""

from __future__ import annotations

import os

import gzip

import pytest

from crawltally.sources.warc import read_record_headers, read_warc
from tests.archives import SAMPLE_RECORDS, record, write_archive, write_sample_archives


def rows(df):
    return sorted(((r.file, r.url, r.mime, r.content_length, bytes(r.payload)) for r in df.collect()), key=repr)


EXPECTED = sorted(((f, u, m, n, p.encode("utf-8")) for f, u, m, n, p in SAMPLE_RECORDS), key=repr)


@pytest.mark.parametrize("compression", ["none", "gzip-per-record", "gzip-whole-file"])
def test_sample_archives_in_every_compression(spark, tmp_path, compression):
    folder = write_sample_archives(str(tmp_path / "in"), compression, compression)
    assert rows(read_warc(spark, folder)) == EXPECTED


def test_headers_only_skips_payloads(spark, tmp_path):
    folder = write_sample_archives(str(tmp_path / "in"))
    df = read_record_headers(spark, folder)
    assert df.columns == ["file", "url", "mime", "content_length"]
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted((e[:4] for e in EXPECTED), key=repr)


def test_payload_that_looks_like_a_record_stays_whole(spark, tmp_path):
    payload = b"first\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nlast"
    path = str(tmp_path / "x.warc")
    write_archive(path, [record("http://x.example/", "text/plain", payload),
                         record("http://y.example/", "text/plain", b"y")])
    got = read_warc(spark, path).collect()
    assert [bytes(r.payload) for r in got] == [payload, b"y"]


def test_lower_case_header_names_missing_type_and_bad_bytes(spark, tmp_path):
    path = str(tmp_path / "x.warc.wet")
    write_archive(path, [record("http://x.example/", "text/plain", b"a\xffb", lower_names=True),
                         record("http://y.example/", None, b"no type"),
                         record(None, "text/plain", b"no url")])
    got = read_warc(spark, path).collect()
    assert [(r.url, r.mime, r.content_length) for r in got] == [
        ("http://x.example/", "text/plain", 3), ("http://y.example/", None, 7), (None, "text/plain", 6)]
    assert bytes(got[0].payload) == b"a\xffb"


def test_repeated_records_and_hidden_or_empty_files(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    rec = record("http://x.example/", "text/plain", b"same")
    write_archive(str(folder / "a.warc"), [rec, rec])
    write_archive(str(folder / "_SUCCESS"), [rec])
    write_archive(str(folder / ".hidden.warc"), [rec])
    (folder / "empty.warc.wet.gz").write_bytes(b"")
    assert len(read_warc(spark, str(folder)).collect()) == 2


@pytest.mark.parametrize("reader", [read_warc, read_record_headers])
@pytest.mark.parametrize("damage", ["truncated", "no-length", "bad-length", "bad-header", "not-warc"])
def test_malformed_archive_fails_naming_the_file(spark, tmp_path, damage, reader):
    # Archives damaged on purpose for this test.
    good = record("http://x.example/", "text/plain", b"hello")
    if damage == "truncated":
        data = good[:-8]
    elif damage == "no-length":
        data = good.replace(b"Content-Length: 5\r\n", b"")
    elif damage == "bad-length":
        data = good.replace(b"Content-Length: 5", b"Content-Length: five")
    elif damage == "bad-header":
        data = good.replace(b"Content-Type: text/plain", b"Content-Type text/plain")
    else:
        data = b"GARBAGE\r\n" + good
    path = tmp_path / "broken-archive.warc"
    path.write_bytes(data)
    with pytest.raises(Exception) as info:
        reader(spark, str(path)).collect()
    assert "broken-archive.warc" in str(info.value)


def test_glob_and_list_of_paths(spark, tmp_path):
    folder = write_sample_archives(str(tmp_path / "in"))
    assert len(read_warc(spark, os.path.join(folder, "*.warc.wet")).collect()) == 4
    assert len(read_warc(spark, [os.path.join(folder, "a.warc.wet.gz")]).collect()) == 5


def test_balanced_read_gives_the_same_records(spark, tmp_path):
    folder = write_sample_archives(str(tmp_path / "in"))
    balanced = read_warc(spark, folder, balance=True)
    assert "REBALANCE" in balanced._jdf.queryExecution().executedPlan().toString().upper()
    assert rows(balanced) == EXPECTED


@pytest.mark.parametrize("reader", [read_warc, read_record_headers])
@pytest.mark.parametrize("damage", ["cut", "checksum"])
def test_damaged_gzip_fails_naming_the_file(spark, tmp_path, damage, reader):
    # Archives damaged on purpose for this test.
    data = bytearray(gzip.compress(record("http://x.example/", "text/plain", b"hello " * 500)))
    if damage == "cut":
        del data[-30:]
    else:
        data[-8] ^= 255
    (tmp_path / "broken-archive.warc.gz").write_bytes(bytes(data))
    with pytest.raises(Exception, match="broken-archive.warc.gz: damaged gzip data"):
        reader(spark, str(tmp_path)).collect()
