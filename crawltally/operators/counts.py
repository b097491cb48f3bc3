"""Aggregations: token counts, per-site page statistics and word totals.

All of them are plain ``groupBy().agg()`` plans, so Spark aggregates
partially before every shuffle: a hot host or a very common word is reduced
to one row per map task before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawltally.functions import (
    drop_bom,
    is_latin_token,
    latin_word_candidates,
    latin_words,
    line_count,
    payload_text,
    tokenize_whitespace,
    value_counts,
)
from crawltally.operators.records import filter_plain_text, is_plain_text, unique_payloads, unique_records


def _count() -> Column:
    return F.count(F.lit(1))


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_rows(df: DataFrame, text: Column | str, *keys: str, out: str = "word") -> DataFrame:
    """One row per raw token of ``text``, carrying ``keys``."""
    return df.select(*keys, F.explode(tokenize_whitespace(_text(text))).alias(out))


def latin_word_rows(df: DataFrame, text: Column | str, *keys: str, out: str = "word") -> DataFrame:
    """One row per Latin word of ``text``, carrying ``keys``.

    The token array is exploded first and the Latin test filters rows, which
    keeps the whole pipeline inside generated code."""
    return (df.select(*keys, F.explode(latin_word_candidates(_text(text))).alias(out))
              .where(is_latin_token(out)))


def word_count(df: DataFrame, text: Column | str = "line") -> DataFrame:
    """(word, word_count): occurrences of each raw token of ``text``."""
    return token_rows(df, text).groupBy("word").agg(_count().alias("word_count"))


def latin_word_count(df: DataFrame, text: Column | str) -> DataFrame:
    """(word, word_count): occurrences of each Latin word of ``text``."""
    return latin_word_rows(df, text).groupBy("word").agg(_count().alias("word_count"))


def text_file_word_count(text_files: DataFrame) -> DataFrame:
    """Raw token counts over text bodies, a leading U+FEFF dropped."""
    return word_count(text_files, drop_bom("body"))


def text_file_latin_word_count(text_files: DataFrame) -> DataFrame:
    """Latin word counts over text bodies, a leading U+FEFF dropped."""
    return latin_word_count(text_files, drop_bom("body"))


def archive_word_count(records: DataFrame) -> DataFrame:
    """Raw token counts over plain-text payloads; URLs are not consulted."""
    return word_count(filter_plain_text(records), payload_text("payload"))


def archive_latin_word_count(records: DataFrame) -> DataFrame:
    """Latin word counts over all plain-text payloads, whatever the URL."""
    return latin_word_count(filter_plain_text(records), payload_text("payload"))


def site_stats(pages: DataFrame) -> DataFrame:
    """(host, page_count, total_bytes, avg_size) over counted pages; the mean
    is the truncated true mean, with 64-bit sums."""
    return (pages.groupBy("host")
            .agg(_count().alias("page_count"),
                 F.sum("content_length").cast("bigint").alias("total_bytes"))
            .withColumn("avg_size", F.expr("total_bytes div page_count")))


def site_page_count(pages: DataFrame) -> DataFrame:
    return pages.groupBy("host").agg(_count().alias("page_count"))


def site_avg_size(pages: DataFrame) -> DataFrame:
    return site_stats(pages).select("host", "avg_size")


def file_site_stats(pages: DataFrame) -> DataFrame:
    """Per (file, host): page_count, total_bytes and truncated mean: the
    partial figures of a per-file combine step."""
    return (pages.groupBy("file", "host")
            .agg(_count().alias("page_count"),
                 F.sum("content_length").cast("bigint").alias("total_bytes"))
            .withColumn("avg_size", F.expr("total_bytes div page_count")))


def site_avg_size_legacy(pages: DataFrame) -> DataFrame:
    """The older per-host figure: the sum of per-file truncated means over the
    host's total page count.  Kept only to reconcile with earlier reports;
    ``site_stats`` gives the true mean."""
    return (file_site_stats(pages)
            .groupBy("host")
            .agg(F.sum("page_count").cast("bigint").alias("page_count"),
                 F.sum("avg_size").cast("bigint").alias("mean_sum"))
            .select("host", "page_count",
                    F.expr("mean_sum div page_count").alias("avg_size")))


def site_distinct_urls(pages: DataFrame) -> DataFrame:
    """Per host: rows, distinct record ids and distinct URL strings."""
    return (pages.groupBy("host")
            .agg(_count().alias("page_count"),
                 F.countDistinct("record_id").alias("distinct_records"),
                 F.countDistinct("url").alias("distinct_urls")))


def site_word_counts(pages: DataFrame) -> DataFrame:
    """(host, word, word_count): Latin word occurrences per host, repeated
    pages counting again.  The shuffle is keyed by (host, word), so a host
    with most of the pages still spreads over all reducers."""
    return (latin_word_rows(pages, payload_text("payload"), "host")
            .groupBy("host", "word").agg(_count().alias("word_count")))


def host_word_rows(pages: DataFrame) -> DataFrame:
    """(host, word) with word null for tokens that are not Latin words; a page
    with no token at all yields one null row, so every host survives."""
    tok = F.explode_outer(latin_word_candidates(payload_text("payload"))).alias("tok")
    return (pages.select("host", tok)
            .select("host", F.when(is_latin_token("tok"), F.col("tok")).alias("word")))


def site_word_page_frequency(pages: DataFrame) -> DataFrame:
    """(host, word, pages): how many of the host's counted pages contain the
    word at least once, repeated pages counting again.  Unlike occurrence
    counts, a word repeated within one page counts once for it."""
    words = F.array_distinct(latin_words(payload_text("payload")))
    return (pages.select("host", F.explode(words).alias("word"))
            .groupBy("host", "word").agg(_count().alias("pages")))


def site_languages(pages: DataFrame) -> DataFrame:
    """(host, language, page_count, avg_size): plain-text pages by the value of
    their WARC-Identified-Content-Language header, its name in any case and its
    value as written; the first one that isn't null, else null."""
    found = F.filter("headers", lambda h: (F.lower(h["name"]) == "warc-identified-content-language") & h["value"].isNotNull())
    return (pages.select("host", F.get(found, F.lit(0))["value"].alias("language"), "content_length")
            .groupBy("host", "language").agg(_count().alias("page_count"), F.sum("content_length").alias("bytes"))
            .select("host", "language", "page_count", F.expr("bytes div page_count").alias("avg_size")))


def file_arrival_delay(files: DataFrame, records: DataFrame, watermark_hours: int = 24) -> DataFrame:
    """Per archive file, how late it and its records came.

    ``newest`` is the latest fetch time in files that arrived strictly before.
    ``late_records`` are older than that by more than the watermark, so a stream
    with this watermark could drop them; ``needed_watermark_us`` is the smallest
    watermark that would keep them all."""
    spans = records.groupBy("file").agg(_count().alias("records"), F.max("warc_date").alias("last"), F.min("warc_date").alias("first"))
    arrived = F.unix_micros("arrived_at")
    before = Window.orderBy(arrived).rangeBetween(Window.unboundedPreceding, -1)  # one row for each file
    known = (files.select("file", "arrived_at", "created_at").join(spans, "file", "left")
             .withColumn("newest", F.max("last").over(before)))
    limit = F.col("newest") - F.expr(f"interval {watermark_hours} hours")
    late = (records.select("file", "warc_date").join(known.select("file", limit.alias("oldest")), "file")
            .where("warc_date < oldest").groupBy("file").agg(_count().alias("late_records")))
    needed = F.greatest(F.unix_micros("newest") - F.unix_micros("first"), F.lit(0))
    return known.join(late, "file", "left").select(
        "file", "arrived_at", (arrived - F.unix_micros("created_at")).alias("delay_us"),
        F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("late_records", F.lit(0)).alias("late_records"),
        F.coalesce(needed, F.lit(0)).alias("needed_watermark_us"))


def site_page_size_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host: page_count, smallest, median, 90th percentile and largest
    declared page size.  The two percentiles are approximate: each is a
    size whose rank is within page_count / accuracy of the exact rank."""
    quantiles = F.percentile_approx("content_length", [0.5, 0.9], accuracy)
    return (pages.groupBy("host")
            .agg(_count().alias("page_count"), F.min("content_length").alias("min_size"),
                 quantiles.alias("q"), F.max("content_length").alias("max_size"))
            .select("host", "page_count", "min_size", F.col("q")[0].alias("median_size"),
                    F.col("q")[1].alias("p90_size"), "max_size"))


def site_vocabulary_size(pages: DataFrame) -> DataFrame:
    """Per host: distinct Latin words and word occurrences; 0 and 0 for a host
    whose pages hold no Latin word."""
    per_word = host_word_rows(pages).groupBy("host", "word").agg(_count().alias("n"))
    return (per_word.groupBy("host")
            .agg(F.count("word").alias("distinct_words"),
                 F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("n"))), F.lit(0))
                  .cast("bigint").alias("total_words")))


def page_word_counts(records: DataFrame) -> DataFrame:
    """(record_id, word, word_count) for each distinct plain-text record.

    A record's words are counted within its own row, after copies of it are
    removed, so no word is shuffled or held with those of other records."""
    plain = unique_payloads(filter_plain_text(records).select("record_id", "payload"))
    counts = value_counts(latin_word_candidates(payload_text("payload")))
    # A plain explode lets the optimizer infer a non-empty filter that splits every text a second time.
    return (plain.select("record_id", F.explode_outer(counts).alias("found"))
            .select("record_id", F.col("found.value").alias("word"), F.col("found.count").alias("word_count"))
            .where(is_latin_token("word")))


def mime_type_counts(records: DataFrame) -> DataFrame:
    """Per exact MIME value (null its own row): records, bytes, and whether
    the text/plain filter keeps it."""
    return (records.groupBy("mime")
            .agg(_count().alias("records"),
                 F.sum("content_length").cast("bigint").alias("bytes"))
            .withColumn("kept", is_plain_text("mime")))


def file_record_counts(archive_files: DataFrame, records: DataFrame) -> DataFrame:
    """Per archive file, empty files included: records, plain-text records and
    bytes.  Records are reduced to one row per file before the join."""
    per_file = (records.groupBy("file")
                .agg(_count().alias("records"),
                     F.sum(is_plain_text("mime").cast("bigint")).alias("plain_text_records"),
                     F.sum("content_length").cast("bigint").alias("bytes")))
    joined = archive_files.select("file", "arrived_at").join(per_file, "file", "left")
    return joined.select(
        "file", "arrived_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("records", "plain_text_records", "bytes")])


def corpus_token_totals(text_files: DataFrame) -> DataFrame:
    """One row: files, lines, raw tokens and distinct raw tokens, from one
    pass over the bodies.  Each body contributes one null-token row that
    carries its line count, plus one row per raw token; a single aggregation
    by token then yields the file and line totals in the null group and the
    token counts in the others."""
    body = drop_bom("body")
    # Count lines and split tokens once per body, below the explode; in the
    # same select the line count would be evaluated again for every token.
    per_body = text_files.select(
        line_count(body).alias("lines"),
        F.concat(F.array(F.lit(None).cast("string")), tokenize_whitespace(body)).alias("words"))
    # The array always holds the null file row, so explode_outer yields the
    # same rows; a plain explode lets the optimizer infer a non-empty filter
    # that tokenises every body a second time, ahead of the scan's spread.
    rows = per_body.select("lines", F.explode_outer("words").alias("word"))
    per_word = rows.groupBy("word").agg(
        _count().alias("n"), F.sum(F.when(F.col("word").isNull(), F.col("lines"))).alias("lines"))
    is_file = F.col("word").isNull()
    return per_word.agg(
        F.coalesce(F.sum(F.when(is_file, F.col("n"))), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.sum(F.when(is_file, F.col("lines"))), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~is_file, F.col("n"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_tokens"))
