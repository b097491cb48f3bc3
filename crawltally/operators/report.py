"""Per-host report: page count, mean size and top words, from one pass.

Each page contributes one *stats row* (word null, carrying its byte length)
plus one row per Latin word.  A single aggregation keyed by (host, word)
then yields the page statistics in the null-word group and the word totals
in the others, so the records are scanned and shuffled once.  A ranking
window per host, limited to 1 + k rows and trimmed per task before its
shuffle, picks the stats row and the k best words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawltally.functions import is_latin_token, latin_word_candidates, payload_text

TOP_WORDS_SCHEMA = "array<struct<word:string,word_count:bigint>>"


def site_report(pages: DataFrame, k: int = 5) -> DataFrame:
    """(host, page_count, avg_size, top_words) for counted pages.

    ``top_words`` holds up to k structs (word, word_count), highest count
    first, ties to the smaller word; it is empty for a host without Latin
    words."""
    tokens = F.concat(F.array(F.lit(None).cast("string")),
                      latin_word_candidates(payload_text("payload")))
    rows = (pages.select("host", "content_length", F.explode(tokens).alias("word"))
                 .where(F.col("word").isNull() | is_latin_token("word")))
    per_word = (rows.groupBy("host", "word")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(F.col("word").isNull(), F.col("content_length")))
                      .cast("bigint").alias("bytes")))
    w = Window.partitionBy("host").orderBy(F.col("word").isNull().desc(),
                                           F.col("n").desc(), F.col("word").asc())
    best = per_word.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k + 1)
    stats = F.col("word").isNull()
    grouped = best.groupBy("host").agg(
        F.max(F.when(stats, F.col("n"))).alias("page_count"),
        F.max(F.when(stats, F.col("bytes"))).alias("total_bytes"),
        F.array_sort(F.collect_list(F.when(~stats, F.struct(
            F.col("rank"), F.col("word"), F.col("n").alias("word_count"))))).alias("ranked"))
    return grouped.select(
        "host",
        F.col("page_count").cast("bigint").alias("page_count"),
        F.expr("total_bytes div page_count").alias("avg_size"),
        F.transform("ranked", lambda s: F.struct(s["word"].alias("word"),
                                                 s["word_count"].alias("word_count")))
         .cast(TOP_WORDS_SCHEMA).alias("top_words"))


def report_blocks(report: DataFrame) -> DataFrame:
    """One text block per host: 'host<TAB>', then 'word<TAB>count' per top
    word, each line ending in LF.  Writing the block as one text row adds the
    final LF, which makes the blank line that closes it."""
    lines = F.transform("top_words", lambda s: F.concat(s["word"], F.lit("\t"),
                                                        s["word_count"].cast("string"), F.lit("\n")))
    return report.select(
        "host",
        F.concat(F.col("host"), F.lit("\t\n"), F.array_join(lines, "")).alias("value"))
