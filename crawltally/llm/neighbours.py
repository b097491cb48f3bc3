"""Nearest neighbours by learned partitions.

A sample of the vectors is linked to its nearest neighbours, and that graph is
cut into parts of equal size with few links between them.  A small classifier
learns which part a vector's neighbours are in.  Every vector is stored in its
most probable part; a query visits its several most probable ones, where all
vectors are compared exactly.

Nearness is the inner product.  So that long vectors count as near, as they
should, vectors are compared in one more dimension that fills up their length
to the longest one's; queries have 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 10_000  # vectors that the parts and the classifier are fitted to, at most
PARTS = 32  # at least; more for large tables
RECALL = 0.92  # share of neighbours that a query's visits should find in the sample
BLOCK = 20_000  # vectors or queries that one task compares at a time


def neighbour_graph(x: np.ndarray, links: int = 16) -> np.ndarray:
    """The numbers of each vector's nearest others."""
    links, out = min(links, len(x) - 1), []
    for start in range(0, len(x), 100):
        near = x[start : start + 100] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        out.append(np.argpartition(near, len(x) - links, axis=1)[:, len(x) - links :].copy())
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 5) -> np.ndarray:
    """A part for each vertex.  Halving: values that start at random and move
    to the mean of their neighbours' show the graph's weakest cut, and their
    median splits it evenly.  Then vertices move to where most of their
    neighbours are, as long as there is room."""
    n, rng = len(graph), np.random.default_rng(0)
    part = np.zeros(n, int)
    step = 1
    while step < parts:
        value = rng.normal(size=n)
        for _ in range(60):
            same = part[graph] == part[:, None]
            value = value + (value[graph] * same).sum(1) / np.maximum(same.sum(1), 1)
            means = np.bincount(part, value, step) / np.maximum(np.bincount(part, minlength=step), 1)
            value -= means[part]
            value /= np.abs(value).max() + 1e-12
        order = np.lexsort((value, part))
        sizes = np.bincount(part, minlength=step)
        place = np.empty(n, int)
        place[order] = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part, step = 2 * part + (place >= (sizes[part] + 1) // 2), 2 * step
    room = int(1.1 * n / step) + 1
    sizes = np.bincount(part, minlength=step)
    for _ in range(rounds):
        for vertex in rng.permutation(n):
            votes = np.bincount(part[graph[vertex]], minlength=step)
            best = int(np.argmax(votes))
            if votes[best] > votes[part[vertex]] and sizes[best] < room:
                sizes[part[vertex]] -= 1
                sizes[best] += 1
                part[vertex] = best
    return part


def fit_router(x: np.ndarray, graph: np.ndarray, part: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a softmax classifier from a vector to the parts of its
    neighbours and its own."""
    parts = int(part.max()) + 1
    goal = np.eye(parts)[part]
    for near in graph.T:
        goal[np.arange(len(goal)), part[near]] += 1
    goal /= 1 + graph.shape[1]
    weights, speed = np.zeros((x.shape[1], parts)), 0.0
    for _ in range(rounds):
        scores = x @ weights
        chance = np.exp(scores - scores.max(1, keepdims=True))
        slope = x.T @ (chance / chance.sum(1, keepdims=True) - goal) / len(x)
        speed = 0.9 * speed - 20 * slope
        weights = weights + speed
    return weights


def parts_for(vectors: int, sample: int) -> int:
    """A power of 2 near a quarter of the table's square root: with more vectors
    parts become both more and larger.  Each has at least 20 vectors of the sample."""
    parts = PARTS
    while parts * 6 < vectors**0.5 and 40 * parts <= sample:
        parts *= 2
    return parts


def visits_for(near: np.ndarray, home: np.ndarray, chances: np.ndarray, recall: float = RECALL) -> int:
    """How many of its most probable parts a query must visit to find that share
    of its neighbours.  ``near`` numbers the neighbours of queries that the parts
    weren't fitted to, ``home`` gives each vector's part."""
    place = np.argsort(np.argsort(-chances, axis=1, kind="stable"), axis=1)
    return int(np.quantile(np.take_along_axis(place, home[near], 1), recall, method="higher")) + 1


def _rows(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of the vectors that take part: those of the most common length
    without null or infinite components that aren't all 0."""
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    whole = rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("v", lambda x: x != 0))
    length = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("v") == (length.n if length else 0))


def compare(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, id, score) of each query's k nearest among ``x`` but itself."""
    for start in range(0, len(queries), step := max(1, (1 << 22) // len(x))):
        some, names = queries[start : start + step], query_ids[start : start + step]
        near = some @ x.T
        near[names[:, None] == ids[None, :]] = -np.inf
        least = -np.partition(-near, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
        for query, name, row, limit in zip(some, names, near, least, strict=True):
            # Products of a matrix can differ in the last bits between equal vectors.
            found = np.flatnonzero((row >= limit - 1e-9 * max(1.0, abs(limit) if np.isfinite(limit) else 1.0)) & np.isfinite(row))
            scores = (x[found] * query).sum(1)
            for i in np.lexsort((ids[found], -scores))[:k]:
                yield int(name), int(ids[found[i]]), float(scores[i])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            sample: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, id, score): for each query its k nearest vectors found,
    other than the row with its own key; ties go to the smaller key.

    Vectors that are null, zero, of an unusual length, or hold a null or
    non-finite component take no part, nor do rows without a key.  Rows
    that are repeated count once.  Other columns are ignored.  Fewer than 640
    vectors make a single part, so the result is exact.
    """
    spark = vectors.sparkSession
    rows, asked = _rows(vectors, key, vector).dropDuplicates(["id"]), _rows(queries, key, vector).dropDuplicates(["id"])
    longest, total = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), F.count("id")).first()
    few = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toArrow().column(0).combine_chunks()
    result = "query_id long, id long, score double"
    if not len(few):
        return spark.createDataFrame([], result).selectExpr("query_id", "1 as rank", "id", "score")

    def routed(v: np.ndarray, stored: bool) -> np.ndarray:
        if not stored:
            v = v / np.sqrt((v * v).sum(1, keepdims=True))
            return np.c_[v, np.zeros(len(v)), np.ones(len(v))]
        v = v / np.sqrt(longest)
        return np.c_[v, np.sqrt(np.maximum(0, 1 - (v * v).sum(1))), np.ones(len(v))]

    some = few.flatten().to_numpy().reshape(len(few), -1)
    if len(some) < 20 * PARTS:
        weights, visited = np.zeros((some.shape[1] + 2, 1)), 1
    else:
        # A tenth of the sample shows how many parts a query must visit.
        asking = np.arange(len(some)) % 10 == 0
        held, some = some[asking], some[~asking]
        x = routed(some, True)
        graph = neighbour_graph(x[:, :-1])
        weights = fit_router(x, graph, balanced_parts(graph, parts_for(total, len(some))))
        near = np.argsort(-(held @ some.T), axis=1)[:, :k]
        visited = visits_for(near, np.argmax(x @ weights, axis=1), routed(held, False) @ weights, recall)
    shipped = spark.sparkContext.broadcast(weights)

    def route(stored: bool, take: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    v = np.array(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                    best = np.argsort(-(routed(v, stored) @ shipped.value), axis=1, kind="stable")[:, :take]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(best), pa.list_(pa.int64()))], ["id", "v", "parts"])
        return run

    schema = "id long, v array<double>, parts array<long>"
    placed = rows.mapInArrow(route(True, 1), schema).select("id", "v", F.explode("parts").alias("part"))
    visits = asked.mapInArrow(route(False, visited), schema).select("id", "v", F.explode("parts").alias("part"))
    # Large parts are compared in blocks: every block of queries meets every block of vectors.
    counts = [dict(df.groupBy("part").count().collect()) for df in (placed, visits)]
    blocks, rounds = (F.create_map(*[F.lit(n) for part in range(weights.shape[1]) for n in (part, -(-count.get(part, 1) // BLOCK))]) for count in counts)
    blocks, rounds = blocks[F.col("part")], rounds[F.col("part")]
    dealt = F.xxhash64("id")
    placed = (placed.withColumn("block", F.pmod(dealt, blocks).cast("int"))
              .withColumn("round", F.explode(F.sequence(F.lit(0), rounds - 1))))
    visits = (visits.withColumn("round", F.pmod(dealt, rounds).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if some.empty or block.empty:
            return pd.DataFrame(columns=["query_id", "id", "score"])
        found = compare(np.stack(some.v), some.id.to_numpy(), np.stack(block.v), block.id.to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    keys = ["part", "block", "round"]
    found = visits.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
