"""Approximate per-site and corpus-wide word statistics with stated error.

* Distinct words per host: theta sketches (``theta_sketch_agg``), built
  per task and merged, exact up to 4096 distinct words and within about
  1.6% relative standard error above.  No (host, word) shuffle.
* Frequent words: frequent-item sketches (``approx_top_k``), built per task and
  merged.  One that tracks m words misses each count by at most 2.7 / m of all
  occurrences.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawltally.functions import payload_text
from crawltally.operators.counts import host_word_rows, latin_word_rows, site_word_counts
from crawltally.operators.ranking import top_words
from crawltally.session import checkpoint_dir

THETA_LG_NOM_ENTRIES = 12  # 4096 entries: exact below, ~1.6% RSE above
MAX_BROADCAST_HOSTS = 500_000


def approx_site_vocabulary_size(pages: DataFrame) -> DataFrame:
    """(host, approx_distinct_words); 0 exactly for a host without words."""
    rows = host_word_rows(pages)
    return (rows.groupBy("host")
            .agg(F.theta_sketch_agg("word", THETA_LG_NOM_ENTRIES).alias("sk"))
            .select("host", F.theta_sketch_estimate("sk").cast("bigint").alias("approx_distinct_words")))


def approx_top_words(pages: DataFrame, k: int = 5, tracked: int = 10_000) -> DataFrame:
    """(host, rank, word, est_count): k words per host estimated to be the
    most frequent, with estimates within 2.7 / ``tracked`` of the host's words.

    A sketch names only words that it can tell from rare ones.  Hosts for which
    it names fewer than k, because they have few words or only rare ones, are
    counted exactly."""
    words = latin_word_rows(pages, payload_text("payload"), "host")
    checkpoint_dir(pages.sparkSession)
    found = words.groupBy("host").agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")).checkpoint()
    order = Window.partitionBy("host").orderBy(F.col("est_count").desc(), "word")
    top = (found.where(F.size("top") >= k).select("host", F.inline("top").alias("word", "est_count"))
           .select("host", F.row_number().over(order).alias("rank"), "word", "est_count"))
    short = found.where(F.size("top") < k).select("host")
    few = short.count()
    if not few:
        return top
    if few <= MAX_BROADCAST_HOSTS:
        short = F.broadcast(short)
    exact = top_words(site_word_counts(pages.join(short, "host", "left_semi")), k)
    return top.unionByName(exact.withColumnRenamed("word_count", "est_count"))


def approx_frequent_words(texts: DataFrame, phi: float = 0.001, tracked: int = 49_000) -> DataFrame:
    """(word, est_count) for every word whose share of all words may reach
    ``phi``.  With error e = 2.7 / ``tracked``: every word with count >= phi*N
    is reported, none below (phi - e)*N is, and estimates are within e*N."""
    most = math.ceil(1 / (phi - 2.7 / tracked))
    found = latin_word_rows(texts, "text").agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return (found.select("n", F.inline("top").alias("word", "est_count"))
            .where(F.col("est_count") >= phi * F.col("n")).select("word", "est_count"))
