"""Queries that write reports with the package's sinks and read them back.

The written lines come back numbered in file-name order, which is what a
reader of the output folder sees.  Output folders are new folders under the
session's shared checkpoint folder unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawltally import operators as ops
from crawltally.plans.crawl import SITE_REPORT_SQL, TOP_WORDS_K
from crawltally.plans.corpus import WORD_COUNT_SQL
from crawltally.plans.tables import crawl_records, text_files
from crawltally.session import new_work_path
from crawltally.sinks.text import read_numbered_lines, write_top_words_report, write_tsv


def tsv_sink(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Word counts of the text files written as 'word<TAB>count' lines in
    word byte order, read back as (line_no, line)."""
    out = output_path or new_work_path(spark, "tsv-sink")
    counts = ops.text_file_word_count(text_files(spark, tables_dir)).orderBy("word")
    write_tsv(counts, out, ["word", "word_count"])
    return read_numbered_lines(spark, out)


TSV_SINK_SQL = (f"WITH c AS ({WORD_COUNT_SQL}) SELECT row_number() OVER (ORDER BY word) - 1 AS line_no, "
                f"word || chr(9) || CAST(word_count AS VARCHAR) AS line FROM c")


def top_words_report_sink(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The per-host report of the crawl records written as host blocks,
    read back as (line_no, line)."""
    out = output_path or new_work_path(spark, "top-words-report")
    pages = ops.counted_pages(crawl_records(spark, tables_dir), "drop")
    write_top_words_report(ops.site_report(pages, TOP_WORDS_K), out)
    return read_numbered_lines(spark, out)


def report_lines_sql(report_sql: str) -> str:
    """Lines of the host-block report of a (host, top_words) result."""
    return f"""
WITH rep AS ({report_sql}),
blocks AS (SELECT host, [host || chr(9)]
                 || list_transform(top_words, lambda t: t.word || chr(9) || CAST(t.word_count AS VARCHAR))
                 || [''] AS lines FROM rep),
l AS (SELECT host, unnest(lines) AS line, unnest(range(len(lines))) AS i FROM blocks)
SELECT row_number() OVER (ORDER BY host, i) - 1 AS line_no, line FROM l
"""


TOP_WORDS_REPORT_SINK_SQL = report_lines_sql(SITE_REPORT_SQL)
