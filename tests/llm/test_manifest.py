"""Merkle manifests against trees built level by level in plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawltally.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_an_address_of_its_own(levels):
    places = np.concatenate([manifest.address(levels, depth, np.arange(8**depth)) for depth in range(levels)])
    assert sorted(places.tolist()) == list(range(manifest.tree_size(levels)))
    if levels == 4:  # each tree below the upper half is stored in one piece
        assert sorted(manifest.address(4, 2, np.array([9])).tolist() + manifest.address(4, 3, np.arange(72, 80)).tolist()) == list(range(90, 99))


def test_roots_and_proofs(spark):
    sizes = {"en": 600, "de": 65, "fr": 8, "x": 1, None: 9, "": 2}
    rows = [(i, f"s{i % 3}", lang, None if i % 7 == 0 else i, f"Text É{i}" if i % 5 else None) for i, lang in enumerate(name for name, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf int, root int").repartition(7)
    found = manifest.manifest(docs, carried=("text",))
    altered = F.when(F.col("doc_id") % 2 == 0, F.lit("0" * 64)).otherwise(F.col("leaf"))
    found = {r.doc_id: r for r in found.withColumn("again", manifest.fold(F.col("leaf"), F.col("steps"))).withColumn("changed", manifest.fold(altered, F.col("steps"))).collect()}
    leaves = {r[0]: plain_leaf(*r) for r in rows}
    subroots = {lang: plain_root([leaves[r[0]] for r in rows if r[2] == lang]) for lang in sizes}
    root = plain_root([subroots[lang] for lang in (None, "", "de", "en", "fr", "x")])
    assert len(found) == len(rows)
    for r in rows:
        got = found[r[0]]
        assert (got.text, got.leaf, got.subroot, got.root, got.again) == (r[4], leaves[r[0]], subroots[r[2]], root, root)
        assert (got.changed == root) == (r[0] % 2 == 1)
    assert len(found[0].steps) == 4 + 1 and len(found[0].steps[0].right) == 7 * 64


def test_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, None)], "doc_id long, text string")
    found = manifest.manifest(docs.withColumn("lang", F.lit(None).cast("string")), columns=("doc_id", "text")).collect()
    leaves = [plain_leaf(None, None), *sorted([plain_leaf(1, "a"), plain_leaf(1, "a"), plain_leaf(1, "b")])]
    assert {r.root for r in found} == {plain_root(leaves)} and sorted(r.leaf for r in found) == sorted(leaves)


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.manifest(docs).count() == 0
