"""Runs of repeated words: stretches of text that repeat with a fixed period.

Inside a run of period q every word equals the one q words on.  Short periods
are found by comparing the text with itself at every short distance.  For
longer ones the text is cut into blocks of several lengths (scales), and a block
counts where its hash is the least among those that start within a window
before or after it.  Inside a run the same blocks count in every period, so
equal ones stand a period apart.  Such pairs are the seeds of runs; each is
extended as far as the text keeps repeating.

Many texts are searched together, one after the other in one array; a mark of
its own after each text keeps runs from crossing into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.llm.words import mix, rows_of

LEAST_WORDS = 12  # in a run, besides two whole periods
SHORTEST_BLOCK = 4  # blocks of b words find periods of 3 b to 6 b - 1 words
BATCH_WORDS = 1 << 17  # words searched together, more only for a single text
RUN = "struct<start:long,length:long,period:long>"


def block_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all blocks of 1, 2, 4, ... up to ``longest`` words, by the
    place where they start."""
    hashes, size = [mix(words.astype(np.uint64) + np.uint64(1))], 1
    while 2 * size <= min(longest, len(words)):
        last = hashes[-1]
        hashes.append(mix(mix(last[:-size]) + last[size:]))
        size *= 2
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The places of values that are the least of the ``width`` that start or
    end with them."""
    n = len(values)
    padded = np.full(-(-(n + width) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    since = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(since[: n], upto[width - 1 : n + width - 1])  # of the window that starts at each place
    found = values == least
    found[width - 1 :] |= values[width - 1 :] == least[: n - width + 1]
    return np.flatnonzero(found)


def seeds(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of equal block hashes 3 to 6 block lengths apart.

    Blocks that return within half their length lie in a run of a short
    period, one of a chain of equal ones.  A longer run that reaches into such
    chains also has a pair with one of the first or last two of a chain, so
    pairs within and between the insides of chains aren't needed.
    """
    at = window_minima(values, size)
    at = at[np.argsort(values[at], kind="stable")]
    fresh = np.r_[True, values[at[1:]] != values[at[:-1]]] if len(at) else np.empty(0, bool)
    order = np.cumsum(fresh) * (len(values) + 7 * size) + at  # ascends; other hashes are out of reach
    begins = np.r_[True, np.diff(order) > size // 2] if len(at) else fresh
    ends = np.r_[begins[1:], True] if len(at) else fresh
    edge = begins | ends
    edge[1:] |= begins[:-1]
    edge[:-1] |= ends[1:]
    edges, firsts, distances = order[edge], [], []
    for side in (1, -1):
        low, high = (edges + 3 * size, edges + 6 * size) if side == 1 else (edges - 6 * size + 1, edges - 3 * size + 1)
        start, stop = np.searchsorted(order, low), np.searchsorted(order, high)
        many = stop - start
        one = np.repeat(np.flatnonzero(edge), many)
        other = np.arange(len(one)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(start, many)
        firsts.append(at[one] if side == 1 else at[other])
        distances.append(np.abs(at[other] - at[one]))
    return np.concatenate(firsts), np.concatenate(distances)


def extend(hashes: list[np.ndarray], place: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the stretch around each place in which all words equal
    those at the distance; ``end`` is that of the later copy."""
    ahead, behind = np.zeros((2, len(place)), np.int64)
    for level in range(len(hashes) - 1, -1, -1):
        values, size = hashes[level], 1 << level
        while True:  # at most once for all levels but the longest
            a = place + ahead
            b, fits = a + distance, a + distance < len(values)
            same = fits & (values[np.where(fits, a, 0)] == values[np.where(fits, b, 0)])
            ahead += same * size
            if level < len(hashes) - 1 or not same.any():
                break
        while True:
            a = place - behind - size
            fits = a >= 0
            same = fits & (values[np.where(fits, a, 0)] == values[np.where(fits, a + distance, 0)])
            behind += same * size
            if level < len(hashes) - 1 or not same.any():
                break
    return place - behind, place + ahead + distance


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs in texts laid end to end, longest text
    first, each followed by a word of its own.  ``lengths`` counts that too."""
    ends, longest = np.cumsum(lengths), int(lengths.max(initial=0)) - 1
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(3 * SHORTEST_BLOCK, longest // 2 + 1)):
        same = np.r_[False, words[period:] == words[:-period], False]
        turns = np.flatnonzero(same[1:] != same[:-1])
        start, end = turns[::2], turns[1::2] + period
        found.append(np.column_stack([start, end, np.full(len(start), period)])[end - start >= max(LEAST_WORDS, 2 * period)])
    if longest >= 6 * SHORTEST_BLOCK:
        hashes, size = block_hashes(words, longest), SHORTEST_BLOCK
        while 6 * size <= longest:
            reach = ends[np.searchsorted(-lengths, -6 * size, "left") - 1]  # texts long enough for such periods
            values = hashes[size.bit_length() - 1]
            place, period = seeds(values[: reach], size)
            start, end = extend(hashes, place, period)
            found.append(np.column_stack([start, end, period])[end - start >= 2 * period])
            size *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The multiples of a run's period give the same stretch.
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)]] if len(runs) else runs


def search(texts: list[bytes]) -> Iterator[tuple[list[dict], int | None, str]]:
    """For each text its runs, the number of the longest, and the words outside
    the repeats."""
    split = [text.split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    known, fresh = {}, count()
    numbers = [np.fromiter(map(known.setdefault, [*split[i], (i,)], fresh), np.int64) for i in order]
    lengths = np.array([len(x) for x in numbers], np.int64)
    runs, starts = runs_of(np.concatenate(numbers), lengths), np.cumsum(lengths) - lengths
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text_of = np.searchsorted(starts, runs[:, 0], "right") - 1
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    out = [None] * len(texts)
    for k, i in enumerate(order):
        own, words = runs[bounds[k] : bounds[k + 1]] - [starts[k], starts[k], 0], split[i]
        if len(own):
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, own[:, 0] + own[:, 2], 1)
            np.add.at(cover, own[:, 1], -1)
            words = [words[j] for j in np.flatnonzero(np.cumsum(cover)[:-1] == 0).tolist()]
        size = own[:, 1] - own[:, 0]
        listed = [{"start": a, "length": b, "period": c} for a, b, c in zip(own[:, 0].tolist(), size.tolist(), own[:, 2].tolist(), strict=True)]
        out[i] = listed, int(size.argmax()) if listed else None, b" ".join(words).decode("utf-8", "replace")
    yield from out


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key, ``runs``, the number
    ``longest`` of the longest one in that list, and ``collapsed``, the text
    with only the first period of each run.

    A run is a longest possible stretch of words, numbered from 0, that repeats
    with a smallest period, at least twice and for 12 words or more.  Runs are
    ordered by start, then period; of equally long ones the first counts as
    the longest, null if there is none.  Words are joined by single spaces.  A
    null text has no words.  Rows with equal keys are searched one by one; other
    columns are ignored.
    """
    def parts(texts: list[bytes]) -> Iterator[slice]:
        start, size = 0, 0
        for i, value in enumerate(texts):
            more = len(value) // 4
            if i > start and size + more > BATCH_WORDS:
                yield slice(start, i)
                start, size = i, 0
            size += more
        yield slice(start, len(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in rows_of(batches, 2048):
            texts = [value or b"" for value in values]
            for part in parts(texts):
                columns = zip(*search(texts[part]), strict=True)
                kinds = [pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")])), pa.int32(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(keys[part], pa.string()), *map(pa.array, columns, kinds)], ["key", "runs", "longest", "collapsed"])

    kind = docs.schema[key].dataType
    return (docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(run, f"key string, runs array<{RUN}>, longest int, collapsed string")
            .withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key))
