"""Ordering, top-k and explicit positions.

Top-k per group is a ``row_number`` window with a constant limit, which
Spark plans as ``WindowGroupLimit``: each map task keeps only its k best
rows per group before the shuffle, so a group holding most of the data sends
at most k rows per task.

Explicit positions over a global order avoid the single-task window
``row_number().over(Window.orderBy(...))``: the data is range-partitioned by
the sort, written once to the shared checkpoint folder (so that both passes
below see exactly the same partitions), and each row's position is its
partition's offset plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawltally.session import checkpoint_dir

# Partition offsets are broadcast only below this many partitions; the table
# has one small row per partition, so this bounds it to a few megabytes.
MAX_BROADCAST_PARTITIONS = 100_000

_ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``, with 1-based ranks that
    have no gaps and are never shared."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_words(word_counts: DataFrame, k: int, group: Sequence[str] = ("host",),
              count_col: str = "word_count") -> DataFrame:
    """The k most frequent words per group, count descending, ties to the
    smaller word (UTF-8 byte order, which is code point order)."""
    ranked = top_k_per_group(word_counts, list(group),
                             [F.col(count_col).desc(), F.col("word").asc()], k)
    return ranked.select(*group, "rank", "word", count_col)


def distinctive_words(word_counts: DataFrame, k: int) -> DataFrame:
    """(host, rank, word, word_count, score): the k words that set each host
    apart from the others.

    ``word_counts`` has one row per host and word.  The score is the word's
    count at the host times ln(hosts / hosts with the word), rounded to six
    decimals; ties go to the smaller word.  Words of every host are left out.
    The counts are checkpointed, as three steps read them."""
    checkpoint_dir(word_counts.sparkSession)
    counts = word_counts.checkpoint()
    hosts = counts.select("host").distinct().count()
    known = counts.groupBy("word").agg(F.count(F.lit(1)).alias("hosts")).where(F.col("hosts") < hosts)
    score = F.round(F.col("word_count") * F.log(F.lit(hosts) / F.col("hosts")), 6)
    scored = counts.join(known, "word").select("host", "word", "word_count", score.alias("score"))
    top = top_k_per_group(scored, ["host"], [F.col("score").desc(), F.col("word").asc()], k)
    return top.select("host", "rank", "word", "word_count", "score")


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under ``order`` with ranks 1..k.  The limit is taken
    per partition first (TakeOrderedAndProject), so only k rows per task
    reach the final merge."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add a 1-based position following ``order`` over the whole DataFrame.

    Distributed: range-partitioned sort, a checkpoint to the shared folder,
    then per-partition offsets.  No task ever holds more than its own
    partition."""
    spark: SparkSession = df.sparkSession
    checkpoint_dir(spark)  # make sure a shared checkpoint folder is set
    ordered = df.orderBy(*order).checkpoint(eager=True)
    mask = (1 << _ROW_INDEX_BITS) - 1
    indexed = (ordered
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(mask))))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    if ordered.rdd.getNumPartitions() <= MAX_BROADCAST_PARTITIONS:
        offsets = F.broadcast(offsets)
    out = indexed.join(offsets, "_pid")
    return out.select((F.col("_offset") + F.col("_idx") + 1).cast("bigint").alias(pos_col),
                      *[c for c in df.columns])
