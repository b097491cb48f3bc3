"""Physical plans: pushdown, pruning, partial top-k, one scan per report,
and no Python in the table queries."""

from __future__ import annotations

import pytest

from crawltally.operators import page_word_counts
from crawltally.plans import corpus, crawl

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["site_page_count", "site_avg_size", "site_word_counts", "top_words_per_site",
                                  "site_report", "site_vocabulary_size", "archive_word_count", "global_top_words",
                                  "latin_words", "bad_url_records"])
def test_crawl_queries_push_the_mime_filter_and_stay_in_the_jvm(spark, sf001, name):
    text = plan(getattr(crawl, name)(spark, sf001))
    assert "EqualTo(mime,text/plain)" in text
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["word_count", "tokenize_whitespace", "text_latin_word_count",
                                  "corpus_token_totals"])
def test_corpus_queries_stay_in_the_jvm(spark, sf001, name):
    assert not any(node in plan(getattr(corpus, name)(spark, sf001)) for node in PYTHON_NODES)


def test_page_statistics_never_read_payloads(spark, sf001):
    for name in ("site_page_count", "site_avg_size", "site_distinct_urls", "file_site_stats"):
        text = plan(getattr(crawl, name)(spark, sf001))
        assert "payload" not in text.split("ReadSchema:")[1], name


def test_top_k_is_trimmed_before_the_shuffle(spark, sf001):
    for df in (crawl.top_words_per_site(spark, sf001), crawl.site_report(spark, sf001)):
        text = plan(df)
        assert "WindowGroupLimit" in text and "Partial" in text


def test_report_scans_the_records_once(spark, sf001):
    assert plan(crawl.site_report(spark, sf001)).count("FileScan parquet") == 1


def test_word_totals_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(crawl.site_word_counts(spark, sf001))
    assert "partial_count" in text
    assert "hashpartitioning(host" in text and "word" in text.split("hashpartitioning(host")[1].split(")")[0]


TOKEN_QUERIES = [(corpus, "word_count"), (corpus, "corpus_token_totals"), (corpus, "text_latin_word_count"),
                 (crawl, "site_word_counts"), (crawl, "page_word_counts"), (crawl, "top_words_per_site"),
                 (crawl, "site_report"), (crawl, "archive_word_count"), (crawl, "global_top_words"),
                 (crawl, "site_vocabulary_size")]


@pytest.mark.parametrize("mod,name", TOKEN_QUERIES, ids=[n for _, n in TOKEN_QUERIES])
def test_texts_are_split_once_per_text_not_per_token(spark, sf001, mod, name):
    text = plan(getattr(mod, name)(spark, sf001))
    nodes = text.splitlines()
    # No filter splits the texts (an inferred non-empty filter would split
    # every text a second time) ...
    assert not any("Filter" in n and "split(" in n for n in nodes)
    # ... and nothing above the explode splits them (that would run once per token).
    generate = next(i for i, n in enumerate(nodes) if "Generate" in n)
    assert not any("split(" in n for n in nodes[:generate])


@pytest.mark.parametrize("name", ["payload_text", "strip_punctuation", "lowercase", "split_whitespace",
                                  "filter_latin_tokens", "latin_words"])
def test_payloads_of_unique_records_are_not_shuffled(spark, sf001, name, tmp_path):
    records = spark.read.parquet(f"{sf001}/crawl_records.parquet").dropDuplicates(["record_id"])
    records.repartition(16).write.option("maxRecordsPerFile", 50).parquet(str(tmp_path / "crawl_records.parquet"))
    spark.conf.set("spark.sql.files.openCostInBytes", 128 << 20)  # a partition for each file
    try:
        assert "Exchange" not in plan(getattr(crawl, name)(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_words_are_counted_within_their_own_row(spark):
    """Made-up pages.  Counting by ``groupBy`` would hold the words of all pages in a partition."""
    rows = [(str(i), "text/plain", f"Cat dog cat {i} !".encode()) for i in range(3)] + [("none", "text/plain", b"1 2"), ("null", "text/plain", None)]
    counts = page_word_counts(spark.createDataFrame(rows, "record_id string, mime string, payload binary"))
    assert "Aggregate" not in plan(counts)
    assert sorted(map(tuple, counts.collect())) == [(str(i), word, n) for i in range(3) for word, n in (("cat", 2), ("dog", 1))]
