"""Invariants that hold whatever the data: totals add up, and input layout
changes no aggregate."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawltally import operators as ops
from crawltally.plans import corpus, crawl
from crawltally.plans.tables import crawl_records, text_files


def test_word_counts_add_up_to_token_totals(spark, sf001):
    totals = corpus.corpus_token_totals(spark, sf001).first()
    counts = corpus.word_count(spark, sf001).agg(F.sum("word_count").alias("t"), F.count("*").alias("d")).first()
    assert (totals.tokens, totals.distinct_tokens) == (counts.t, counts.d)
    assert totals.files == text_files(spark, sf001).count()


def test_page_counts_add_up_to_counted_records(spark, sf001):
    pages = ops.counted_pages(crawl_records(spark, sf001), "drop")
    assert crawl.site_page_count(spark, sf001).agg(F.sum("page_count")).first()[0] == pages.count()
    bad = crawl.bad_url_records(spark, sf001).count()
    plain = crawl.filter_plain_text(spark, sf001).count()
    assert pages.count() + bad == plain


def test_vocabulary_agrees_with_word_totals(spark, sf001):
    voc = {r.host: (r.distinct_words, r.total_words) for r in crawl.site_vocabulary_size(spark, sf001).collect()}
    per_host = (crawl.site_word_counts(spark, sf001).groupBy("host")
                .agg(F.count("*").alias("d"), F.sum("word_count").alias("t")).collect())
    for r in per_host:
        assert voc[r.host] == (r.d, r.t)
    assert all(v == (0, 0) for h, v in voc.items() if h not in {r.host for r in per_host})


def test_partitioning_changes_no_aggregate(spark, sf001):
    records = crawl_records(spark, sf001)
    results = []
    for layout in (records.coalesce(1), records.repartition(13), records.repartition(5, "url")):
        pages = ops.counted_pages(layout, "drop")
        results.append((
            sorted(tuple(r) for r in ops.site_stats(pages).collect()),
            sorted(tuple(r) for r in ops.site_avg_size_legacy(pages).collect()),
            sorted(tuple(r) for r in ops.site_report(pages).select("host", F.to_json("top_words")).collect()),
        ))
    assert results[0] == results[1] == results[2]


def test_legacy_mean_differs_from_true_mean_only_by_file_split(spark):
    rows = [("f1", "http://a.example/1", "text/plain", 17), ("f1", "http://a.example/2", "text/plain", 22),
            ("f2", "http://a.example/3", "text/plain", 13)]
    df = spark.createDataFrame(rows, "file string, url string, mime string, content_length bigint")
    pages = ops.counted_pages(df, "drop")
    assert ops.site_stats(pages).first().avg_size == 17
    assert ops.site_avg_size_legacy(pages).first().avg_size == 10


def test_positions_are_dense_and_ordered(spark, sf001):
    rows = crawl.sites_by_page_count(spark, sf001).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.page_count, r.host.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_page_size_quantiles_against_exact_ranks(spark, sf001):
    sizes = {}
    for r in ops.counted_pages(crawl_records(spark, sf001), "drop").select("host", "content_length").collect():
        sizes.setdefault(r.host, []).append(r.content_length)
    rows = crawl.site_page_size_quantiles(spark, sf001).collect()
    assert {r.host for r in rows} == set(sizes)
    for r in rows:
        values = sorted(sizes[r.host])
        n = len(values)
        assert (r.page_count, r.min_size, r.max_size) == (n, values[0], values[-1])
        for q, got in ((0.5, r.median_size), (0.9, r.p90_size)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (r.host, got)
            target = q * n
            assert min(abs(i + 1 - target) for i in ranks) <= max(1.0, n / 10_000) + 1


def test_word_page_frequency_is_at_most_occurrences(spark, sf001):
    freq = {(r.host, r.word): r.pages for r in crawl.site_word_page_frequency(spark, sf001).collect()}
    occ = {(r.host, r.word): r.word_count for r in crawl.site_word_counts(spark, sf001).collect()}
    pages = dict(tuple(r) for r in crawl.site_page_count(spark, sf001).collect())
    assert set(freq) == set(occ)
    assert all(1 <= freq[k] <= occ[k] and freq[k] <= pages[k[0]] for k in freq)


def test_corpus_totals_count_every_file_even_without_a_body(spark):
    bodies = [("a.txt", "one two\r\nthree\rone\n"), ("b.txt", ""), ("c.txt", None), ("d.txt", "\ufeffone  x"),
              ("e.txt", "\n\n")]
    totals = ops.corpus_token_totals(spark.createDataFrame(bodies, "file string, body string")).first()
    # 3 + 0 + 0 + 1 + 2 lines; tokens one two three one one x.
    assert tuple(totals) == (5, 6, 6, 4)
