"""Merging each day's newly arrived archive files into stored tables.

A batch is every record of the archive files whose ``arrived_at`` falls on
one UTC date and which no earlier merge held.  Every batch has a partition of
its own in the stored table.  The files of each merge are listed beside the
table once its batches are stored, so merging a day again changes nothing, a
file listed after its day was merged is still added, and the stored table
always equals a full recount of the files merged.  A merge that stops early is
done again under the same number and writes over what it left.

All pending days are aggregated in one pass over the records, so a backfill
of many days reads and tokenises them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally import operators as ops
from crawltally.functions import payload_text
from crawltally.session import read_or_empty
from crawltally.streaming.store import StoredTable, latest_page_table, latest_rows, site_stats_table, site_word_table

_MICROS_PER_DAY = 86_400_000_000
# Most archive files whose (file, arrival_date) rows are broadcast to the join.
MAX_BROADCAST_FILES = 500_000
MERGES = "merges"  # the source that merged batches are stored under


def arrival_dates(archive_files: DataFrame) -> DataFrame:
    """(file, arrival_date): the UTC date (yyyy-MM-dd) each archive file arrived."""
    day = F.floor(F.unix_micros("arrived_at") / F.lit(_MICROS_PER_DAY)).cast("int")
    return archive_files.select("file", F.date_from_unix_date(day).cast("string").alias("arrival_date"))


def merge_by_arrival_date(spark: SparkSession, records: DataFrame, archive_files: DataFrame,
                          table: StoredTable, per_day) -> list[str]:
    """Merge the records of all files not merged yet, by arrival date and in
    date order, into ``table``.  ``per_day(pages)`` aggregates counted pages (which carry an
    ``arrival_date`` column) by arrival_date and the table's keys.  Returns
    the dates merged by this call."""
    listed = f"{table.path}/_files"  # readers of the table pass over names that begin with an underscore
    merged = read_or_empty(spark, listed, "file string, merge bigint")
    merge = merged.agg(F.coalesce(F.max("merge") + 1, F.lit(0))).first()[0]
    pending_files = arrival_dates(archive_files).join(merged, "file", "left_anti")
    # One small row per distinct date: the merge schedule, not data.
    pending = [r.arrival_date for r in pending_files.select("arrival_date").distinct().orderBy("arrival_date").collect()]
    if not pending:
        return []
    # Files listed while the merge runs must wait for the next one.
    pending_files.write.mode("overwrite").parquet(f"{table.path}/_pending")
    pending_files = spark.read.schema("file string, arrival_date string").parquet(f"{table.path}/_pending")
    # One short row per archive file: broadcast it when its count proves it
    # small, so records (a single file may hold a large share of them) are
    # not shuffled by file.  Past the bound the join shuffles, and adaptive
    # execution splits a skewed file's partition.
    if pending_files.count() <= MAX_BROADCAST_FILES:
        tagged = records.join(F.broadcast(pending_files), "file")
    else:
        tagged = records.join(pending_files, "file")
    batch = F.concat_ws(".", "arrival_date", F.lit(merge))
    table.write(per_day(ops.counted_pages(tagged, "drop")).withColumn("batch", batch).hint("rebalance", "batch"), MERGES)
    pending_files.select("file").write.mode("overwrite").parquet(f"{listed}/merge={merge}")
    return pending


def _daily_site_stats(pages: DataFrame) -> DataFrame:
    return (pages.groupBy("arrival_date", "host")
            .agg(F.count(F.lit(1)).alias("page_count"),
                 F.sum("content_length").cast("bigint").alias("total_bytes")))


def _daily_site_word_counts(pages: DataFrame) -> DataFrame:
    return (ops.latin_word_rows(pages, payload_text("payload"), "arrival_date", "host")
            .groupBy("arrival_date", "host", "word").agg(F.count(F.lit(1)).alias("word_count")))


def merge_site_stats(spark: SparkSession, records: DataFrame, archive_files: DataFrame,
                     table_path: str) -> list[str]:
    return merge_by_arrival_date(spark, records, archive_files, site_stats_table(spark, table_path),
                                 _daily_site_stats)


def merge_site_word_counts(spark: SparkSession, records: DataFrame, archive_files: DataFrame,
                           table_path: str) -> list[str]:
    records = ops.spread(records.select("file", "mime", "url", "payload"))
    return merge_by_arrival_date(spark, records, archive_files, site_word_table(spark, table_path),
                                 _daily_site_word_counts)


def _daily_latest_pages(pages: DataFrame) -> DataFrame:
    fetches = pages.select("arrival_date", "url", "host", "record_id", "warc_date", "content_length", "payload")
    return latest_rows(fetches, ["arrival_date", "url"], ["warc_date", "record_id"])


def merge_latest_pages(spark: SparkSession, records: DataFrame, archive_files: DataFrame,
                       table_path: str) -> list[str]:
    """Merge each URL's latest fetch; at equal times the greater record id
    counts as later, and an older fetch that arrives late replaces nothing."""
    return merge_by_arrival_date(spark, records, archive_files, latest_page_table(spark, table_path),
                                 _daily_latest_pages)
