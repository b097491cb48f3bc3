"""Approximate operators against brute-force counts, with sketches small
enough that they really lose words."""

from __future__ import annotations

import random
from collections import Counter

from crawltally.operators import approx


def _word(i: int) -> str:
    return "".join(chr(97 + int(digit)) for digit in str(i))


def test_top_words_of_skewed_flat_and_tiny_hosts(spark):
    rng = random.Random(7)
    # Made-up hosts: one with a few very common words, one whose words are all
    # equally rare, and one with fewer words than asked for.
    texts = {"hot": [_word(int(rng.paretovariate(0.6)) % 5000) for _ in range(20000)],
             "flat": [_word(i) for i in range(3000)], "tiny": ["x", "y", "x"]}
    rows = [(host, " ".join(words[i::7]).encode()) for host, words in texts.items() for i in range(7)]
    pages = spark.createDataFrame(rows, "host string, payload binary").repartition(7)
    tracked, got = 96, {}
    for r in approx.approx_top_words(pages, 5, tracked).orderBy("host", "rank").collect():
        got.setdefault(r.host, []).append((r.rank, r.word, r.est_count))
    assert got["tiny"] == [(1, "x", 2), (2, "y", 1)]
    assert got["flat"] == [(i + 1, w, 1) for i, w in enumerate(sorted(texts["flat"])[:5])]
    counts, error = Counter(texts["hot"]), 2.7 / tracked * 20000
    fifth = counts.most_common(5)[-1][1]
    assert [rank for rank, *_ in got["hot"]] == [1, 2, 3, 4, 5]
    assert all(abs(n - counts[w]) <= error and counts[w] >= fifth - 2 * error for _, w, n in got["hot"])


def test_approx_top_words_bounds(spark, sf001):
    from crawltally.plans import crawl
    exact = {}
    for r in crawl.site_word_counts(spark, sf001).collect():
        exact.setdefault(r.host, {})[r.word] = r.word_count
    pages = crawl._pages(spark, sf001)
    for tracked in (12, 10_000):
        rows = approx.approx_top_words(pages, 5, tracked).collect()
        by_host = {}
        for r in rows:
            by_host.setdefault(r.host, []).append(r)
        assert set(by_host) == set(exact)
        for host, words in exact.items():
            n = sum(words.values())
            c5 = sorted(words.values(), reverse=True)[min(4, len(words) - 1)]
            got = sorted(by_host[host], key=lambda r: r.rank)
            assert [r.rank for r in got] == list(range(1, min(5, len(words)) + 1))
            assert len({r.word for r in got}) == len(got)
            for r in got:
                c = words[r.word]
                assert abs(r.est_count - c) <= n * 2.7 / tracked
                assert c >= c5 - 2 * n * 2.7 / tracked


def test_approx_vocabulary_and_frequent_words(spark, sf001):
    from crawltally.plans import crawl
    exact = {r.host: r.distinct_words for r in crawl.site_vocabulary_size(spark, sf001).collect()}
    est = {r.host: r.approx_distinct_words for r in crawl.approx_site_vocabulary_size(spark, sf001).collect()}
    assert set(est) == set(exact)
    for h, e in exact.items():
        assert abs(est[h] - e) <= 0.1 * e + 2
        assert (est[h] == 0) == (e == 0)
    counts = {r.word: r.word_count for r in crawl.archive_latin_word_count(spark, sf001).collect()}
    total = sum(counts.values())
    freq = {r.word: r.est_count for r in crawl.approx_frequent_words(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(freq)
    assert all(counts[w] >= 0.0009 * total and abs(freq[w] - counts[w]) <= 0.0001 * total for w in freq)
