"""From crawled documents to token ids for training, in five stages.

Each stage gets the documents that the one before it kept and returns the table
in the same form, except the last, which adds the ids.  ``run`` applies them in
order and stores every stage's result in the shared working folder, so that a
lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.llm import bpe, mixing, near_dups, resample, secrets
from crawltally.llm.components import stored
from crawltally.llm.queries import tokenizer_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def sample_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn by their likeness to text labelled good.
    Documents without an id can't be drawn."""
    drawn = resample.importance_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of
    near-duplicates; documents that share an id are one."""
    classes = near_dups.near_duplicates(docs)
    kept = docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
    return kept.select(COLUMNS).dropDuplicates(["doc_id"])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; no document is dropped."""
    found = secrets.scan_secrets(docs.select(COLUMNS))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The parts of documents that the mix takes, one row for each: a document
    can be there in part, or more than once.  Documents without words aren't
    taken."""
    mixed = mixing.Mix(docs).texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ids of each text, and check that they decode to it."""
    decoded = bpe.round_trip(docs, tokenizer_path("byte_bpe_50k.json"))
    exact = F.assert_true(F.col("decoded") == F.coalesce("text", F.lit("")), "a text was changed by encoding")
    return decoded.where(exact.isNull()).drop("decoded")


STAGES = [
    ("quality classifier", sample_good_text),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage applied to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
