"""Text readers, sinks and the three batch jobs, byte for byte."""

from __future__ import annotations

import gzip
import os

import pytest

from crawltally.operators import distinctive_words
from crawltally.plans.jobs import job_site_stats, job_top_words, job_word_count
from crawltally.sinks.text import read_numbered_lines, write_tsv
from tests.archives import (
    SAMPLE_SITE_STATS,
    SAMPLE_SITE_STATS_LEGACY,
    SAMPLE_TOP_WORDS,
    read_output,
    record,
    write_archive,
    write_sample_archives,
)

# A made-up text with CRLF, LF and CR line ends, an empty line, a multi-byte
# letter and no final terminator.
MIXED_ENDINGS_TEXT = "the cat\r\nThe café,\tthe\n\nend\rcat"
MIXED_ENDINGS_OFFSETS = [(0, "the cat"), (9, "The café,\tthe"), (24, ""), (25, "end"), (29, "cat")]
MIXED_ENDINGS_WORD_COUNT = "The\t1\ncafé,\t1\ncat\t2\nend\t1\nthe\t2\n"


@pytest.fixture
def mixed_endings_folder(tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "mixed.txt").write_bytes(MIXED_ENDINGS_TEXT.encode("utf-8"))
    return str(folder)


def test_job_word_count_mixed_endings(spark, mixed_endings_folder, tmp_path):
    out = str(tmp_path / "out")
    job_word_count(spark, mixed_endings_folder, out)
    assert read_output(out) == MIXED_ENDINGS_WORD_COUNT
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    numbered = sorted((r.line_no, r.line) for r in read_numbered_lines(spark, out).collect())
    assert numbered == list(enumerate(MIXED_ENDINGS_WORD_COUNT.splitlines()))


def test_numbered_lines_without_broadcast(spark, tmp_path, monkeypatch):
    from crawltally.sinks import text as sinks
    out = str(tmp_path / "out")
    # Several part files, numbered over their concatenation in name order.
    spark.createDataFrame([(f"line {i}",) for i in range(50)], "value string").repartition(6).write.text(out)
    expected = [line for part in sorted(os.listdir(out)) if part.startswith("part-")
                for line in open(os.path.join(out, part), encoding="utf-8").read().splitlines()]
    monkeypatch.setattr(sinks, "MAX_BROADCAST_SPLITS", 0)
    numbered = sorted((r.line_no, r.line) for r in read_numbered_lines(spark, out).collect())
    assert numbered == list(enumerate(expected))


def test_existing_output_folder_is_refused_and_untouched(spark, mixed_endings_folder, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    (out / "keep.txt").write_text("mine")
    with pytest.raises(Exception):
        job_word_count(spark, mixed_endings_folder, str(out))
    assert sorted(os.listdir(out)) == ["keep.txt"]


@pytest.mark.parametrize("legacy,expected", [(False, SAMPLE_SITE_STATS), (True, SAMPLE_SITE_STATS_LEGACY)])
def test_job_site_stats_sample(spark, tmp_path, legacy, expected):
    folder = write_sample_archives(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    job_site_stats(spark, folder, out, legacy_mean=legacy)
    assert read_output(out) == expected


def test_job_top_words_sample(spark, tmp_path):
    folder = write_sample_archives(str(tmp_path / "in"), "gzip-whole-file", "gzip-per-record")
    out = str(tmp_path / "out")
    job_top_words(spark, folder, out)
    assert read_output(out) == SAMPLE_TOP_WORDS


def test_bad_url_raises_naming_file_or_is_dropped(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    write_archive(str(folder / "bad-urls.warc"), [
        record("http://ok.example/", "text/plain", b"fine words"),
        record("no-scheme.example/x", "text/plain", b"lost"),
        record(None, "application/warc-fields", b"info")])
    with pytest.raises(Exception) as info:
        job_site_stats(spark, str(folder), str(tmp_path / "out1"))
    assert "bad-urls.warc" in str(info.value)
    job_site_stats(spark, str(folder), str(tmp_path / "out2"), on_bad_url="drop")
    assert read_output(str(tmp_path / "out2")) == "ok.example\t1\t10\n"


def test_tsv_sink_writes_values_as_is(spark, tmp_path):
    df = spark.createDataFrame([('a"b', 1), ("c,d\\e", 22), ("ü", 3)], "word string, word_count bigint")
    out = str(tmp_path / "tsv")
    write_tsv(df.orderBy("word"), out, ["word", "word_count"])
    assert read_output(out) == 'a"b\t1\nc,d\\e\t22\nü\t3\n'


def test_distinctive_words_are_rare_elsewhere(spark):
    counts = spark.createDataFrame(
        [("x", "the", 9), ("x", "ant", 2), ("x", "bee", 2), ("x", "cat", 2), ("y", "the", 5), ("y", "cat", 1), ("z", "the", 1)],
        "host string, word string, word_count bigint")
    # 2 ln 3, 2 ln 3 and 1 ln 1.5; "the" is at every host, so z has no rows.
    assert [tuple(r) for r in distinctive_words(counts, 2).orderBy("host", "rank").collect()] == [
        ("x", 1, "ant", 2, 2.197225), ("x", 2, "bee", 2, 2.197225), ("y", 1, "cat", 1, 0.405465)]
    assert distinctive_words(counts.limit(0), 2).isEmpty()
