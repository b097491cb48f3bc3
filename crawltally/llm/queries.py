"""The operators of this package applied to whole tables.

Each function takes the folder that holds the tables as Parquet and returns one
row for each document, query or finding.  Long outputs such as token ids are
summed up as digests, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.llm import bpe, id_store, languages, licenses, line_rules, mixing, near_dups, neighbours, resample, secrets
from crawltally.operators.layout import spread
from crawltally.session import new_work_path


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(f"{sf_dir}/{name}.parquet"))


def tokenizer_path(name: str) -> str:
    """A vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn by how much more likely they are as good text."""
    return resample.importance_sample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    vocabulary = tokenizer_path("byte_bpe_50k.json")
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(documents, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the smallest doc_id among its near-duplicates."""
    return near_dups.near_duplicates(table(spark, sf_dir, "documents"))


def line_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line-rule counts and verdict of each document."""
    return line_rules.clean_lines(table(spark, sf_dir, "documents")).drop("cleaned")


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to a store, read them back by key, and sum
    up what the files hold."""
    folder = new_work_path(spark, "token-store")
    id_store.write_store(table(spark, sf_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return id_store.read_store(spark, folder).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of each document: counts and digest of the known forms, and
    the spans of all."""
    found = secrets.scan_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind, *_ in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(F.col("known_secrets")), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.Mix(table(spark, sf_dir, "documents")).taken().select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, sf_dir, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences whose notices stand in each document."""
    return licenses.find_licenses(table(spark, sf_dir, "documents"))


def language_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that aren't
    held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = table(spark, sf_dir, "documents")
    return languages.identify(documents, documents.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
