"""Text sinks and their numbered read-back.

Sinks write UTF-8 text part files with Spark's text writer into a folder
that must not exist: Spark's default save mode refuses an existing folder,
even an empty one, before any task runs.  A finished folder is marked with
``_SUCCESS``.  Written order is the DataFrame's order: part files follow the
partitions, so a globally sorted DataFrame reads back sorted when its part
files are concatenated in name order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawltally.operators.report import report_blocks
from crawltally.session import checkpoint_dir

# Most input splits whose offsets are broadcast when numbering lines.
MAX_BROADCAST_SPLITS = 500_000


def write_lines(df: DataFrame, value: str, path: str) -> None:
    df.select(F.col(value).alias("value")).write.mode("errorifexists").text(path)


def tsv_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One 'a<TAB>b<TAB>…' value per row: no header, quoting or escaping."""
    parts = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit("\t"))
        parts.append(F.col(c).cast("string"))
    return df.select(F.concat(*parts).alias("value"))


def write_tsv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write the rows as tab-separated lines in the DataFrame's order."""
    write_lines(tsv_lines(df, columns), "value", path)


def write_top_words_report(report: DataFrame, path: str) -> None:
    """Write one block per host, ascending by host: 'host<TAB>', up to k
    'word<TAB>count' lines, a blank line.  A block is one text row, so it
    is never split across part files."""
    blocks = report_blocks(report).orderBy("host")
    write_lines(blocks, "value", path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line): the lines of a folder of part files read back in order,
    numbered from 0 over the files concatenated in name order.

    Only LF ends a line.  Each input split is numbered by its offset (a small
    per-split table) plus the row's index within the split, so no task ever
    holds the whole output.  The split table is written once to the shared
    checkpoint folder and broadcast when its row count proves it small, so
    the lines are not shuffled; past the bound the join shuffles."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_name").alias("_f"),
                     F.col("_metadata.file_block_start").alias("_b"),
                     F.monotonically_increasing_id().alias("_m"),
                     F.col("value").alias("line")))
    splits = lines.groupBy("_f", "_b").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    order = Window.orderBy("_f", "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_f", "_b", "_m0",
                            F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_o"))
    checkpoint_dir(spark)
    offsets = offsets.checkpoint(eager=True)
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = lines.join(offsets, ["_f", "_b"])
    return numbered.select((F.col("_o") + F.col("_m") - F.col("_m0")).cast("bigint").alias("line_no"), "line")
