"""Near-duplicate classes against all pairs compared."""

import itertools
import random

import numpy as np

from crawltally.llm.components import components
from crawltally.llm.near_dups import aligned_similarity, label_occurrences, near_duplicates, rare_meetings
from crawltally.llm.words import shingle_hashes


def similarity(a: list, b: list) -> float:
    """Aligned items over all items, by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_banded_alignment_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(600):
        a = [rng.randrange(30) for _ in range(rng.randint(1, 40))]
        b = [x for x in a if rng.random() > 0.06]
        for _ in range(rng.randint(0, 2)):
            b.insert(rng.randint(0, len(b)), 99)
        if b:
            exact, got = similarity(a, b), aligned_similarity(np.array(a), np.array(b))
            assert abs(got - (exact if exact >= 0.8 - 1e-12 else 0)) < 1e-12


def test_repeated_shingles_are_labelled_apart():
    labelled = label_occurrences(np.array([5, 7, 5, 5, 7], np.uint64)).tolist()
    assert labelled[:2] == [5, 7] and len(set(labelled)) == 5
    assert label_occurrences(np.array([5, 5, 9], np.uint64)).tolist()[1] == labelled[2]


def edited(rng, words, share):
    return [f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def classes_of_all_pairs(texts):
    """The smallest index linked to each text, every two texts compared."""
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    shingles = [shingle_hashes(t.encode().split()) for t in texts]
    for i, j in itertools.combinations(range(len(texts)), 2):
        if aligned_similarity(shingles[i], shingles[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in range(len(texts))}


def test_alike_texts_meet_among_many_that_are_less_alike(spark):
    rng = random.Random(9)
    page = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(120):
        copy = edited(rng, page, rng.choice([0.015, 0.025, 0.035]))
        texts += [" ".join(copy), " ".join(edited(rng, copy, 0.01))]
    rng.shuffle(texts)
    wanted = classes_of_all_pairs(texts)
    assert 20 < len(set(wanted.values())) < 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == wanted


def test_no_pair_alike_is_missed_by_its_rarest_shingles(spark):
    rng = random.Random(10)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.choice([5, 9, 40, 150]))]
        texts += [" ".join(edited(rng, words, 0.015)[rng.choice([0, 0, 1, 6]) :]) or "x" for _ in range(8)]
    met = rare_meetings(spark.createDataFrame([(i, i, t.encode()) for i, t in enumerate(texts)], "id long, root long, text binary"), 0.8)
    met = {(r.a, r.b) for r in met.collect()}
    shingles = [shingle_hashes(t.encode().split()) for t in texts]
    alike = {(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if aligned_similarity(shingles[i], shingles[j])}
    assert len(alike) > 50 and alike <= met and len(met) < 3 * len(alike)


def test_classes_join_all_linked_texts(spark):
    rng = random.Random(3)
    texts = []
    for group in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 30, 90, 300]))]
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.004, 0.01, 0.015, 0.03)]
    texts += ["shared passage " * 3 + f"own {i} words {i} follow {i}" for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == classes_of_all_pairs(texts)


def test_odd_rows(spark):
    long = " ".join(f"v{i}" for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "same few words"), (5, "same  few\nwords"), (5, "same few words"), (None, "same few words"), (8, long), (9, long + " more")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, id int, sketches int")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 8: 8, 9: 8}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, 40), (40, 45), (45, 50), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 31)} | {40: 40, 45: 40, 50: 40}
