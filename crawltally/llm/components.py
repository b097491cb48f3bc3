"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.session import new_work_path


SALTS = 8  # parts into which the neighbours of every node are dealt


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back, so that
    later steps neither repeat its work nor depend on an executor's disk."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) links; the root is the
    smallest node of its component.

    Each round links every node's larger neighbours and itself to its smallest
    neighbour, alternating between both directions, until only stars are left.
    The number of rounds grows with the logarithm of the component size.
    """
    def summary(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    def with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
        # A node can have a large share of all edges, so several tasks take its neighbours.
        dealt = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        return edges.withColumn("salt", F.pmod(F.xxhash64("root"), F.lit(SALTS)).cast("int")).join(dealt, ["node", "salt"])

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = summary(edges)
    while True:
        # Every node's neighbours, larger ones included, move to the smallest.
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = (with_least(both.where("root > node"), least)
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        # Smaller neighbours, and the node itself, move to the smallest.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (with_least(large, least).where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        after = stored(small.unionByName(least.select("node", F.col("least").alias("root"))).distinct(), "links")
        edges, now = after, summary(after)
        if now == before:
            break
        before = now
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())
