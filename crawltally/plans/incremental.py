"""Stored per-host and per-URL tables merged one arrival day at a time.

Each query merges the crawl records day by day (by the arrival date of
their archive file) into a stored table and returns the table after the
last day.  Merging is exact and idempotent, so the result equals a full
recount; see ``crawltally.streaming.upsert``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawltally.plans.crawl import SITE_WORD_COUNTS_SQL
from crawltally.plans.sql_fragments import PAGES_CTE
from crawltally.plans.tables import archive_files, crawl_records
from crawltally.session import new_work_path
from crawltally.streaming.store import latest_page_table, site_stats_table, site_word_table, with_avg_size
from crawltally.streaming.upsert import merge_latest_pages, merge_site_stats, merge_site_word_counts


def site_stats_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Per-host statistics merged day by day by arrival date into a stored table."""
    path = table_path or new_work_path(spark, "site-stats-table")
    merge_site_stats(spark, crawl_records(spark, tables_dir), archive_files(spark, tables_dir), path)
    return with_avg_size(site_stats_table(spark, path).read())


SITE_STATS_UPSERT_SQL = (f"WITH {PAGES_CTE} SELECT host, count(*) AS page_count, "
                         f"CAST(sum(content_length) AS BIGINT) AS total_bytes, "
                         f"CAST(sum(content_length) // count(*) AS BIGINT) AS avg_size FROM pages GROUP BY host")


def site_word_counts_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Per-host word totals merged day by day by arrival date into a stored table."""
    path = table_path or new_work_path(spark, "site-word-table")
    merge_site_word_counts(spark, crawl_records(spark, tables_dir), archive_files(spark, tables_dir), path)
    return site_word_table(spark, path).read()


SITE_WORD_COUNTS_UPSERT_SQL = SITE_WORD_COUNTS_SQL


def latest_pages_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Each URL's latest fetch, merged day by day by arrival date into a stored
    table, so that site figures can leave out repeated fetches."""
    path = table_path or new_work_path(spark, "latest-page-table")
    merge_latest_pages(spark, crawl_records(spark, tables_dir), archive_files(spark, tables_dir), path)
    return latest_page_table(spark, path).read()


LATEST_PAGES_UPSERT_SQL = f"""
WITH {PAGES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY warc_date DESC, record_id DESC) AS n FROM pages)
SELECT url, host, record_id, warc_date, content_length, payload FROM r WHERE n = 1
"""
