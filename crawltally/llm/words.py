"""Words of a text and their hashes, for task-side code.

A word is a run of characters other than ASCII white space.  Texts are handled
as UTF-8 bytes, whose ``split`` follows exactly that rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def rows_of(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[list[list]]:
    """Columns of ``rows`` rows at a time as Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(start, rows).columns]


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    values = np.empty(len(words), object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(words: list[bytes], size: int = 5) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring words; a shorter text is
    one shingle, a text without words has none."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i : len(hashes) - size + 1 + i])
    return out
