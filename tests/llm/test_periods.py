"""Runs of repeated words against every period tried at every place."""

import random

import pytest

from crawltally.llm import periods


def plain_runs(words):
    """All runs as (start, length, period), by comparing the text with itself
    at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(12, 2 * period):
                found.setdefault((start, i - start + period), period)
            i = max(i, start + 1) if i > start else i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_rest(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng):
    """Words with periods inside periods, changed here and there."""
    words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randint(0, 12))
    for _ in range(rng.randint(1, 5)):
        words = words * rng.choice([1, 1, 2, 2, 3, 7]) + rng.choices("abxyz", k=rng.choice([0, 0, 1, 2, 9]))
        if words and rng.random() < 0.5:
            words = words[rng.randrange(len(words)) // 3 :]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "c"
    return words[:900]


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_those_of_all_distances(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng) for _ in range(250)]
    texts += [list("a" * n + "b" + "a" * n + "b" + "a" * (n + rng.randint(0, 3))) for n in (30, 61, 150)]
    texts += [list(("ba" * n) + ("ab" * n)) for n in (9, 40, 100)]
    for words, (runs, longest, rest) in zip(texts, periods.search([" ".join(words).encode() for words in texts]), strict=True):
        got, wanted = [(r["start"], r["length"], r["period"]) for r in runs], plain_runs(words)
        assert got == wanted, " ".join(words)
        assert rest == plain_rest(words, wanted)
        assert longest == (None if not got else min(range(len(got)), key=lambda i: (-got[i][1], got[i])))


def test_odd_rows(spark):
    verse = " ".join(f"w{i}" for i in range(40_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one\ttwo\n" * 6 + "é"), (4, "one two " * 5), (None, "a " * 12), (7, f"{verse} {verse}"), (8, "a " * 200_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int").repartition(2)
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.longest, r.collapsed) for r in periods.find_runs(docs).collect()), key=lambda r: (r[0], len(r[1])))
    assert got == [(0, [(0, 12, 1)], 0, "a"), (1, [], None, ""), (2, [], None, ""), (3, [], None, ""), (4, [], None, "one two " * 4 + "one two"),
                   (4, [(0, 12, 2)], 0, "one two é"), (7, [(0, 80_000, 40_000)], 0, verse), (8, [(0, 200_000, 1)], 0, "a")]
    assert periods.find_runs(docs.limit(0)).count() == 0
