"""A Merkle manifest: hash trees that prove which rows a dataset holds.

Every row is a leaf.  Eight neighbouring nodes at a time are hashed into one
until a single one remains, so a changed, added or missing row changes the
root, and a row is proven by the few nodes beside its path.

Trees are stored in blocks, aligned subtrees of a fixed height, whose roots
are the leaves of the next layer of blocks.  A block keeps its nodes in van
Emde Boas order: the upper half of its levels first, then one after the other
the trees below it, each laid out the same way.  A path then crosses few pages
or cache lines whatever their size.  Addresses follow from a node's level and
number; nothing points to anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.llm.components import stored
from crawltally.operators.ranking import with_position

FAN = 8  # nodes hashed into one
HEIGHT = 3  # levels of a block above its leaves
SALTS = 16  # tasks that number the leaves of a tree, however large it is
STEPS = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of the values as lowercase hex: each is its size in bytes, a
    colon and itself, or a hyphen if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def tree_size(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, numbers: np.ndarray) -> np.ndarray:
    """Where a tree of ``levels`` levels keeps the nodes with these numbers at
    ``depth``, counted from the root's 0."""
    if levels == 1:
        return np.zeros_like(numbers)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, numbers)
    width = FAN ** (depth - upper)
    return tree_size(upper) + numbers // width * tree_size(levels - upper) + address(levels - upper, depth - upper, numbers % width)


def _counts(leaves: int, alone: bool) -> list[int]:
    """Nodes on each level of a block, from its leaves up to its root."""
    counts = [leaves]
    while counts[-1] > 1 if alone else len(counts) <= HEIGHT:
        counts.append(-(-counts[-1] // FAN))
    return counts


def build_block(leaves: list[str], alone: bool) -> list[str | None]:
    """A block's nodes in their stored order, its root first.  A block that is
    alone in its tree ends where one node remains."""
    counts = _counts(len(leaves), alone)
    nodes = np.full(tree_size(len(counts)), None, object)
    level = leaves
    for above, count in enumerate(counts):
        nodes[address(len(counts), len(counts) - 1 - above, np.arange(count))] = level
        level = [sha256("".join(level[i : i + FAN]).encode()).hexdigest() for i in range(0, count, FAN)]
    return nodes.tolist()


def siblings(nodes: list[str | None], leaves: int, alone: bool) -> list[list[dict]]:
    """For each leaf of a block, the nodes left and right of its path, level
    by level."""
    counts, stored_nodes, levels = _counts(leaves, alone), np.array(nodes, object), []
    for above, count in enumerate(counts[:-1]):
        level = stored_nodes[address(len(counts), len(counts) - 1 - above, np.arange(count))].tolist()
        levels.append([{"left": "".join(level[i - i % FAN : i]), "right": "".join(level[i + 1 : i - i % FAN + FAN])} for i in range(count)])
    return [[level[i // FAN**above] for above, level in enumerate(levels)] for i in range(leaves)]


def placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """(tree, place, total, leaf, row) from (tree, leaf, row): the number of each
    leaf in its tree, from 0, and how many there are."""
    numbered = with_position(rows, [F.col("tree"), *order, F.col("leaf")])
    trees = (numbered.groupBy("tree").agg(F.min("pos").alias("start"), F.count("*").alias("total"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    numbered = numbered.withColumn("salt", (F.col("pos") % SALTS).cast("int"))
    return numbered.join(trees, ["tree", "salt"]).select("tree", (F.col("pos") - F.col("start")).alias("place"), "total", "leaf", "row")


def build_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, layer by layer, and (tree, root)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            built = [build_block(x, alone) for x, alone in zip(batch.column("leaves").to_pylist(), batch.column("alone").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("tree", "block", "total", "alone", "rows")), pa.array(built, pa.list_(pa.string())), pa.array([x[0] for x in built], pa.string())],
                ["tree", "block", "total", "alone", "rows", "nodes", "root"])

    layers, size = [], FAN**HEIGHT
    while True:
        kind = leaves.schema["row"].dataType.simpleString()
        blocks = (leaves.groupBy("tree", F.floor(F.col("place") / size).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("members"), F.max("total").alias("total"))
                  .select("tree", "block", F.ceil(F.col("total") / size).alias("total"), (F.col("total") <= size).alias("alone"),
                          F.col("members.leaf").alias("leaves"), F.col("members.row").alias("rows")))
        layers.append(stored(blocks.mapInArrow(run, f"tree string, block long, total long, alone boolean, rows array<{kind}>, nodes array<string>, root string"), "blocks"))
        leaves = layers[-1].where("not alone").select("tree", F.col("block").alias("place"), "total", F.col("root").alias("leaf"), F.struct("block").alias("row"))
        if leaves.isEmpty():
            break
    roots = [blocks.where("alone").select("tree", "root") for blocks in layers]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return layers, roots[0]


def prove(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, place, root, steps, row) for every leaf of the trees: the root of
    its tree, and the steps from the leaf to it and on through ``above``, the
    (tree, steps) from each tree's root upwards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, block, alone, rows, nodes, root, steps = (column[i] for column in batch.columns)
                n, higher = len(rows), steps.as_py()
                steps = [own + higher for own in siblings(nodes.as_py(), n, alone.as_py())]
                first = block.as_py() * FAN**HEIGHT
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree.as_py()] * n, pa.string()), pa.array(range(first, first + n), pa.int64()), pa.array([root.as_py()] * n, pa.string()),
                     pa.array(steps, pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))), rows.values],
                    ["tree", "place", "root", "steps", "row"])

    found = None
    for blocks in reversed(layers):
        higher = blocks.where("alone").select("tree", "block", F.col("root").alias("top")).join(above, "tree")
        if found is not None:
            higher = higher.unionByName(found.select("tree", F.col("place").alias("block"), F.col("root").alias("top"), "steps"))
        kind = blocks.schema["rows"].dataType.elementType.simpleString()
        found = (blocks.drop("root").join(higher, ["tree", "block"]).select("tree", "block", "alone", "rows", "nodes", "top", "steps")
                 .mapInArrow(run, f"tree string, place long, root string, steps {STEPS}, row {kind}"))
    return found


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the steps of its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def manifest(docs: DataFrame, key: str = "doc_id", group: str = "lang", columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
             carried: tuple[str, ...] = ()) -> DataFrame:
    """One row for each row of ``docs``: its key, the ``carried`` columns, its
    ``leaf`` over ``columns``, the ``subroot`` of its group, the ``root`` of all
    groups, and ``steps``, the proof that leads from the leaf to the root.

    A group's leaves stand in ascending order of their keys, null first, and
    repeated keys in the order of their leaves; groups are ordered by name,
    null first.  Null values count as such, not as empty.  An empty table
    gives no rows.  Columns not named are ignored.
    """
    # An equals sign before each name keeps null apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    row = F.struct(F.col(key).alias("key"), *[F.col(name).alias(f"carried_{i}") for i, name in enumerate(carried)])
    rows = docs.select(tree.alias("tree"), digest(*[F.col(name) for name in columns]).alias("leaf"), row.alias("row"))
    rows = rows.withColumn("row", F.col("row").withField("leaf", F.col("leaf")))
    layers, subroots = build_trees(placed(rows, [F.col("row.key").asc_nulls_first()]))
    top = placed(subroots.select(F.lit("").alias("tree"), F.col("root").alias("leaf"), F.struct(F.col("tree").alias("name")).alias("row")), [F.col("row.name")])
    top_layers, roots = build_trees(top)
    nothing = roots.select("tree", F.array().cast(STEPS).alias("steps"))
    above = prove(top_layers, nothing).select(F.col("row.name").alias("tree"), "steps")
    found = prove(layers, stored(above, "groups"))
    root = roots.first()
    return found.select(F.col("row.key").alias(key), *[F.col(f"row.carried_{i}").alias(name) for i, name in enumerate(carried)], F.col("row.leaf").alias("leaf"),
                        F.col("root").alias("subroot"), F.lit(root.root if root else None).cast("string").alias("root"), "steps")
