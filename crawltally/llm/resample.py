"""Quality filtering by importance resampling.

Two generative models of text are compared: one of good documents, fitted to a
labelled sample, and one of the raw corpus, fitted to all of it.  Both draw
words and word pairs, hashed into a fixed number of buckets.  A document's
weight is the ratio of its probabilities under the two; adding Gumbel noise to
the logarithm and taking the k highest draws k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.llm.components import stored
from crawltally.llm.words import hash_words, mix, rows_of

BUCKETS = 2_000
PRIOR = 200  # pseudo-counts a bucket that pull the good model towards the raw one
LABELLED = 20_000  # good documents that the good model is fitted to, at most
LEAST_WEIGHT = 0.01  # documents below this weight don't count towards the sample's size

TOKENS = re.compile(r"\w+|[^\w\s]+")


def features(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of the text's words and word pairs.  Runs of punctuation are
    words; a word equal to the one before it is written as a ditto mark, so
    that repetition is a feature of its own."""
    tokens = TOKENS.findall(text.lower())
    if not tokens:
        return np.empty(0, np.int64)
    words = hash_words(tokens)
    words[1:] = np.where(words[1:] == words[:-1], np.uint64(0), words[1:])
    pairs = mix(words[:-1] + np.uint64(1)) + words[1:]
    return (mix(np.concatenate([words, pairs])) % np.uint64(buckets)).astype(np.int64)


def bucket_counts(docs: DataFrame, text: str, good: str, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, raw, good): occurrences over all texts and over good ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, buckets), np.int64)
        for texts, flags in rows_of(batches):
            for value, flag in zip(texts, flags, strict=True):
                counts = np.bincount(features(value or "", buckets), minlength=buckets)
                totals[0] += counts
                if flag:
                    totals[1] += counts
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, totals[:, seen])], ["bucket", "raw", "good"])

    parts = docs.select(text, good).mapInArrow(run, "bucket long, raw long, good long")
    return parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS, prior: float = PRIOR) -> np.ndarray:
    """Per bucket, the logarithm of its probability in good text over that in
    raw text.  Reads one row for each of the fixed number of buckets."""
    raw, good = np.zeros(buckets), np.zeros(buckets)
    for bucket, n, m in counts.collect():
        raw[bucket], good[bucket] = n, m
    if not raw.sum() or not good.sum():
        return np.zeros(buckets)
    share = (raw + 1) / (raw.sum() + buckets)
    strength = prior * buckets
    return np.log((good + strength * share) / (good.sum() + strength) / share)


def kth_largest(scores: DataFrame, column: str, k: int, bins: int = 1024, few: int = 10_000) -> float:
    """The k-th largest value (k from 1), by narrowing down the range that
    holds it; no more than ``few`` values ever reach the driver."""
    values = scores.select(F.col(column).alias("x"))
    while True:
        low, high, n = values.agg(F.min("x"), F.max("x"), F.count("x")).first()
        if low == high:
            return low
        if n <= few:
            return sorted((x for x, in values.collect()), reverse=True)[k - 1]
        part = F.least(F.floor((F.col("x") - low) / (high - low) * bins), F.lit(bins - 1))
        for chosen, count in sorted(values.groupBy(part.alias("part")).count().collect(), reverse=True):
            if k <= count:
                break
            k -= count
        values = values.where(part == chosen)


def importance_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      good: str = "quality = 1", k: int | None = None, labelled: int = LABELLED,
                      seed: int = 7) -> DataFrame:
    """(key, log_weight, sample_key) of the k documents drawn.

    ``good`` is the condition on ``labels`` for documents worth imitating.  At
    most ``labelled`` of them, spread by a hash of their key, are used to fit
    the good model; the raw model and the weights cover every document.  By
    default k is the number of documents that the good model finds at least
    a hundredth as likely as the raw model does.

    The noise depends on the key and ``seed`` alone, so reruns agree.  A text
    without words has weight 1.  Rows that share a key are drawn with their
    heaviest; rows without a key are left out.  Without labels, or with k at
    least the number of documents, all documents are drawn.
    """
    docs = docs.where(F.col(key).isNotNull())
    chosen = (labels.where(good).where(F.col(key).isNotNull()).select(F.col(key).alias("label")).distinct()
              .orderBy(F.xxhash64("label", F.lit(seed)), "label").limit(labelled))
    marked = (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), F.col("id") == F.col("label"), "left")
              .select("text", F.col("label").isNotNull().alias("good")))
    ratios = log_ratios(bucket_counts(marked, "text", "good"))
    shipped = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in rows_of(batches):
            weights = [float(shipped.value[features(value or "")].sum()) for value in texts]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(weights)], ["id", "log_weight"])

    # 52 bits of the hash, moved off zero, make a number between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed + 1)), 12) + F.lit(0.5)) / F.lit(2.0**52)
    weighed = stored(
        docs.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text"))
        .mapInArrow(weigh, "id string, log_weight double")
        .groupBy("id").agg(F.max("log_weight").alias("log_weight"))
        .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    if k is None:
        k = weighed.where(F.col("log_weight") >= math.log(LEAST_WEIGHT)).count()
    drawn = weighed.where(F.col("sample_key") >= kth_largest(weighed, "sample_key", k)) if 0 < k < weighed.count() else weighed.limit(0) if k <= 0 else weighed
    return drawn.withColumn("id", F.col("id").cast(docs.schema[key].dataType)).withColumnRenamed("id", key)
