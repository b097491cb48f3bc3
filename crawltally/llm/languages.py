"""The language of a text by the order of its most frequent letter groups.

A profile lists a language's most frequent groups of one to three letters, most
frequent first; white space and other characters count as one word border.
A text gets such a list of its own.  Its distance to a language is the sum of
how many places each of its groups stands from where the profile has it, and
the nearest language wins.  The order says enough: counts, which depend on a
text's length, aren't compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.llm.words import rows_of
from crawltally.operators.ranking import top_k_per_group

PROFILE = 400  # groups in each profile
UNKNOWN = "und"
BORDER = ord(" ")
SLICE = 1 << 20  # characters counted at a time


def letter_table() -> np.ndarray:
    """For each code point its lowercase letter, or a border."""
    table = np.full(0x110000, BORDER, np.uint32)
    for i in range(len(table)):
        if (letter := chr(i)).isalpha():
            table[i] = ord(letter.lower()[0])
    return table


def merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(groups, counts) with each group once, in ascending order."""
    if len(counts) == 1:
        return counts[0]
    groups, many = (np.concatenate(x) for x in zip(*counts, strict=True))
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    return groups[first], np.add.reduceat(many[order], first)


def letter_groups(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """(groups, counts) of a text, None if it has no letter.  A group is held
    as one integer, 21 bits for each letter."""
    codes = table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.concatenate([[BORDER], codes, [BORDER]])
    codes = codes[np.r_[True, (codes[1:] != BORDER) | (codes[:-1] != BORDER)]].astype(np.int64)
    if len(codes) < 2:
        return None
    counts = []
    for start in range(0, len(codes), SLICE):
        a, b, c = (codes[start + i : start + i + SLICE] for i in range(3))
        groups = np.sort(np.concatenate([a[a != BORDER], a[: len(b)] << 21 | b, (a[: len(c)] << 42 | b[: len(c)] << 21 | c)[b[: len(c)] != BORDER]]))
        if len(groups):
            first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            counts.append((groups[first], np.diff(np.r_[first, len(groups)])))
    return merged(counts)


def profiles(labelled: DataFrame, lang: str = "lang", text: str = "text", size: int = PROFILE) -> DataFrame:
    """(lang, rank, letters): each language's most frequent groups over all
    rows that have a text and a language; equally frequent ones by code point."""
    table = labelled.sparkSession.sparkContext.broadcast(letter_table())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for names, texts in rows_of(batches, 512):
            for name in set(names):
                own = [letter_groups(value, table.value) for value, other in zip(texts, names, strict=True) if other == name]
                if own := [x for x in (known.get(name), *own) if x]:
                    known[name] = merged(own)
        for name, (groups, counts) in known.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(groups), pa.string()), pa.array(groups), pa.array(counts)], ["lang", "letters", "times"])

    given = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = given.mapInArrow(run, "lang string, letters long, times long").groupBy("lang", "letters").agg(F.sum("times").alias("times"))
    return top_k_per_group(counts, ["lang"], [F.col("times").desc(), F.col("letters").asc()], size).select("lang", "rank", "letters")


def identify(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", size: int = PROFILE) -> DataFrame:
    """(key, lang_pred, score) for each row of ``docs``, by profiles learned
    from all of ``labelled``.

    ``score`` is 1 for a text whose groups all stand where the profile has
    them and 0 for one that shares none with it.  Of equally near languages
    the first by name wins.  A text without letters, null included, is "und",
    as is every text if nothing was labelled.  Rows with equal keys are judged
    one by one; other columns are ignored.  The profiles, a few thousand bytes
    for each language, are sent to all tasks.
    """
    spark = docs.sparkSession
    learned = sorted(map(tuple, profiles(labelled, lang, text, size).collect()))
    names = sorted({name for name, _, _ in learned})
    groups = np.array(sorted({letters for _, _, letters in learned}), np.int64)
    places = np.full((len(names), len(groups) + 1), -1, np.int64)  # the last for groups of no profile
    for name, rank, letters in learned:
        places[names.index(name), np.searchsorted(groups, letters)] = rank - 1
    shipped = spark.sparkContext.broadcast((letter_table(), names, groups, places))

    def judge(value: str | None) -> tuple[str, float]:
        table, names, groups, places = shipped.value
        found = letter_groups(value or "", table)
        if found is None or not names:
            return UNKNOWN, 0.0
        own, counts = found
        own = own[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(groups, own)
        at[groups[np.minimum(at, len(groups) - 1)] != own] = len(groups)
        there = places[:, at]
        distance = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(1)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (size * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in rows_of(batches):
            found, scores = zip(*map(judge, texts), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType
    return (docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, "key string, lang_pred string, score double")
            .withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key))
