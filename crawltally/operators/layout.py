"""Input layout.

Text work (decoding, punctuation removal, tokenising) runs in the scan's
tasks.  A large input has far more scan partitions than the cluster has
cores, so the work spreads by itself.  A small input stored in few Parquet
row groups or files would run on a handful of cores; ``spread`` then
redistributes its rows round-robin over all cores.  On large inputs it
changes nothing and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the
    cluster's default parallelism), repartitioned only when it has fewer."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
