"""Near-duplicate texts by Order MinHash.

Texts are compared as sequences of five-word shingles, each labelled with the
number of times it has occurred before.  For each of many hash orders a sketch
takes the few shingles with the smallest hashes and keeps them in the order of
the text, so texts share a sketch only if they share those shingles in the same
order: the chance follows their edit similarity, not just their common words.
Pairs with a common sketch are verified by aligning their shingles within the
band that the wanted similarity allows.

Similarity is (aligned shingles) / (shingles of both texts - aligned shingles),
so it is 1 for equal texts and sinks with every word changed, moved, added or
left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.llm.components import components, stored
from crawltally.llm.words import mix, rows_of, shingle_hashes

SIMILARITY = 0.8

# (hash orders, shingles in each sketch, longest text in shingles that gets
# them).  At similarity 0.8 a pair shares none of 40 sketches of 5 with a chance
# of 1 in 5 million; sketches of 2 serve texts too short for the others.
SKETCHES = ((40, 5, None), (12, 2, 60))


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Tell repeated shingles apart by how often each occurred before."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    fresh = np.r_[True, ranked[1:] != ranked[:-1]]
    if fresh.all():
        return shingles
    index = np.arange(len(ranked))
    seen = index - np.maximum.accumulate(np.where(fresh, index, 0))
    out = np.empty_like(shingles)
    out[order] = np.where(seen > 0, mix(ranked + seen.astype(np.uint64)), ranked)
    return out


def order_sketches(shingles: np.ndarray, plan=SKETCHES) -> np.ndarray:
    """The text's sketches, one 64-bit hash for each hash order."""
    n, out = len(shingles), []
    if not n:
        return np.empty(0, np.uint64)
    for family, (orders, take, longest) in enumerate(plan):
        if n < take and family < len(plan) - 1 or longest and n > longest:
            continue
        masks = mix(np.arange(1, orders + 1, dtype=np.uint64) + np.uint64(1000 * family))
        take, step = min(take, n), max(1, (1 << 20) // n)  # bounds the memory of long texts
        for some in (masks[i : i + step] for i in range(0, orders, step)):
            scrambled = (shingles ^ some[:, None]) * np.uint64(0x9E3779B97F4A7C15)
            least = np.argpartition(scrambled, take - 1, axis=1)[:, :take]
            kept, sketch = shingles[np.sort(least, axis=1)], some.copy()
            for i in range(take):
                sketch = mix(sketch + kept[:, i])
            out.append(sketch)
    return np.concatenate(out)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Similarity of two shingle sequences, 0.0 if it is below ``least``.

    Only alignments within the band around the diagonal that ``least`` allows
    are tried.  The rows of the alignment table are bit sets held in integers,
    so that one row takes a few operations.
    """
    if len(a) > len(b):
        a, b = b, a
    need = least / (1 + least) * (len(a) + len(b))  # aligned shingles
    if not len(a) or len(a) < need - 1e-9:
        return 0.0
    band = int(len(b) - need + 1e-9)
    places: dict[int, int] = {}
    for i, shingle in enumerate(a.tolist()):
        places[shingle] = places.get(shingle, 0) | 1 << i
    full, window = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    row = full  # a zero bit marks each step up in the number aligned
    for j, shingle in enumerate(b.tolist()):
        if match := places.get(shingle, 0):
            match &= window << j - band if j >= band else window >> band - j
            kept = row & match
            row = (row + kept | row - kept) & full
    aligned = len(a) - row.bit_count()
    value = aligned / (len(a) + len(b) - aligned)
    return value if value >= least - 1e-12 else 0.0


def sketch_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, copy, sketches) of each row; ``copy`` identifies the words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches):
            copies, sketches = [], []
            for value in texts:
                shingles = shingle_hashes((value or b"").split())
                ends = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                both = (np.bitwise_xor.reduce(mix(shingles + ends * np.uint64(k))) for k in (2, 3))
                copies.append(b"".join(x.tobytes() for x in both) + len(shingles).to_bytes(8, "little"))
                sketches.append(order_sketches(label_occurrences(shingles)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(copies, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                ["id", "copy", "sketches"])

    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(run, "id long, copy binary, sketches array<long>"))


def verify(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The (a, b) pairs whose texts are alike, with their similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for firsts, seconds, ones, others in rows_of(batches, 64):
            known: dict[int, np.ndarray] = {}
            values = []
            for a, b, one, other in zip(firsts, seconds, ones, others, strict=True):
                for node, value in ((a, one), (b, other)):
                    if node not in known:
                        known[node] = shingle_hashes(value.split())
                values.append(aligned_similarity(known[a], known[b], least))
            yield pa.RecordBatch.from_arrays([pa.array(firsts), pa.array(seconds), pa.array(values)], ["a", "b", "similarity"])

    sides = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("one")), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b"))
    return (sides.select("a", "b", "one", "other")
            .mapInArrow(run, "a long, b long, similarity double").where("similarity > 0"))


def still_apart(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, root): the texts, with their class, of all sketches in which three
    or more texts form several classes.  Two texts have been compared."""
    classed = (shared.join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("sketch", "id", F.coalesce("root", "id").alias("root")))
    mixed = (classed.groupBy("sketch").agg(F.count("*").alias("texts"), F.min("root").alias("least"), F.max("root").alias("most"))
             .where("texts > 2 and least <> most").select("sketch"))
    return classed.join(mixed, "sketch", "left_semi").select("id", "root").distinct()


def rare_meetings(texts: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) pairs of (id, root, text) rows in different classes that can
    be alike by their rarest shingles.

    With all shingles in one order, two texts of n and m shingles that share c
    or more of them share one within the first n - c + 1 of the one and the
    first m - c + 1 of the other.  Rare shingles come first in that order, so
    texts seldom meet by what many have in common.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, roots, values in rows_of(batches, 64):
            shingles = [label_occurrences(shingle_hashes(value.split())).view(np.int64) for value in values]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(roots), pa.array(shingles, pa.list_(pa.int64()))], ["id", "root", "shingles"])

    each = (texts.select("id", "root", "text").mapInArrow(run, "id long, root long, shingles array<long>")
            .select("id", "root", F.size("shingles").alias("length"), F.explode("shingles").alias("shingle")))
    each = stored(each, "shingles")
    common = each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = (each.join(common, "shingle").groupBy("id", "root", "length")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
              # Shingles of no other text come first.
              .select("id", "root", "length", (F.col("length") - F.size("common") + 1).alias("first"), F.posexplode("common"))
              .select("id", "root", "length", (F.col("first") + F.col("pos")).alias("place"), F.col("col.shingle").alias("shingle"))
              .where(F.col("place") <= F.col("length") * (1 - similarity) + 1 + 1e-6))
    ranked = stored(ranked, "rarest")
    other = ranked.select("shingle", *[F.col(x).alias(f"other_{x}") for x in ("id", "root", "length", "place")])
    spare = 1 - (F.col("length") + F.col("other_length")) * (similarity / (1 + similarity)) + 1e-6
    return (ranked.join(other, "shingle")
            .where((F.col("id") < F.col("other_id")) & (F.col("root") != F.col("other_root"))
                   & (F.col("place") <= F.col("length") + spare) & (F.col("other_place") <= F.col("other_length") + spare))
            .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(key, class_id) for every row: the smallest key of those that its text
    is linked to, directly or through others, by similarity.

    Equal texts are found first, and one of each goes on.  Texts that share a
    sketch are compared with that sketch's most central text, the one sharing
    the most sketches with others, rather than all with all.  Texts that this
    leaves in different classes are compared with each other where their
    rarest shingles allow them to be alike, which misses no link.

    Texts without words (null, empty, blank) are left alone, each its own
    class.  Texts that differ in white space only are equal.  Rows with the
    same key share a row; rows without a key are left out, as nothing could
    refer to them.
    """
    docs = docs.where(F.col(key).isNotNull())
    sketched = stored(sketch_table(docs, key, text), "sketches")
    firsts = stored(sketched.where(F.size("sketches") > 0).groupBy("copy").agg(F.min("id").alias("first")), "firsts")
    members = (sketched.join(firsts.select(F.col("first").alias("id"), "copy"), ["id", "copy"], "left_semi")
               .select("id", F.explode(F.array_distinct("sketches")).alias("sketch")).distinct())
    sizes = members.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(sizes, "sketch")
    degrees = shared.groupBy("id").agg(F.sum("size").alias("degree"))
    shared = stored(shared.select("sketch", "id").join(degrees, "id"), "shared")

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).join(
        shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = stored(texts, "texts")
    centre = shared.groupBy("sketch").agg(F.max_by("id", F.struct("degree", -F.col("id"))).alias("other"))
    pairs = (shared.join(centre, "sketch").where("id <> other")
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    links = stored(verify(pairs, texts, similarity).select("a", "b"), "alike")
    roots = stored(components(links), "roots")
    apart = stored(still_apart(shared, roots), "apart")
    met = rare_meetings(texts.join(apart, "id"), similarity).join(pairs, ["a", "b"], "left_anti")
    more = stored(verify(met, texts, similarity).select("a", "b"), "alike")
    if not more.isEmpty():
        roots = stored(components(links.unionByName(more)), "roots")
    classes = firsts.select("copy", "first").join(roots.withColumnRenamed("node", "first"), "first", "left")
    return (sketched.select("id", "copy").distinct().join(classes, "copy", "left")
            .groupBy("id").agg(F.min(F.coalesce("root", "first", "id")).alias("class_id"))
            .withColumnRenamed("id", key))
