"""Queries over the plain-text corpus table (one row per text file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally import functions as fn
from crawltally import operators as ops
from crawltally.plans.sql_fragments import (
    drop_bom_sql,
    latin_words_sql,
    raw_tokens_sql,
)
from crawltally.plans.tables import text_files as read_text_files


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text file table, spread over all cores before tokenising."""
    return ops.spread(read_text_files(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, word_count) of raw tokens over every text file body."""
    return ops.text_file_word_count(text_files(spark, tables_dir))


_RAW_COUNTS_CTE = (f"w AS (SELECT unnest({raw_tokens_sql(drop_bom_sql('body'))}) AS word FROM text_files), "
                   f"c AS (SELECT word, count(*) AS word_count FROM w GROUP BY word)")

WORD_COUNT_SQL = f"WITH {_RAW_COUNTS_CTE} SELECT word, word_count FROM c"


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, pos, token): the raw tokens of each body, in order."""
    bodies = text_files(spark, tables_dir)
    return bodies.select("file", F.posexplode(fn.tokenize_whitespace(fn.drop_bom("body"))).alias("pos", "token"))


TOKENIZE_WHITESPACE_SQL = (f"WITH t AS (SELECT file, {raw_tokens_sql(drop_bom_sql('body'))} AS a FROM text_files) "
                           f"SELECT file, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS token FROM t")


def corpus_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: text files, lines, raw tokens and distinct raw tokens."""
    return ops.corpus_token_totals(text_files(spark, tables_dir))


CORPUS_TOKEN_TOTALS_SQL = f"""
WITH {_RAW_COUNTS_CTE},
b AS (SELECT {drop_bom_sql('body')} AS body FROM text_files),
l AS (SELECT count(*) AS files,
             CAST(coalesce(sum(len(string_split_regex(body, '\\r\\n|\\r|\\n')) - 1
                  + CASE WHEN regexp_matches(body, '[^\\r\\n]$') THEN 1 ELSE 0 END), 0) AS BIGINT) AS lines
      FROM b)
SELECT l.files, l.lines, CAST(coalesce((SELECT sum(word_count) FROM c), 0) AS BIGINT) AS tokens,
       (SELECT count(*) FROM c) AS distinct_tokens
FROM l
"""


def text_latin_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latin word counts over the text files, with the top-words tokeniser."""
    return ops.text_file_latin_word_count(text_files(spark, tables_dir))


TEXT_LATIN_WORD_COUNT_SQL = (f"WITH w AS (SELECT unnest({latin_words_sql(drop_bom_sql('body'))}) AS word "
                             f"FROM text_files) SELECT word, count(*) AS word_count FROM w GROUP BY word")


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count output with an explicit 1-based position in ascending UTF-8
    byte order of the word."""
    counts = ops.text_file_word_count(text_files(spark, tables_dir))
    return ops.with_position(counts, [F.col("word").asc()])


SORT_BY_KEY_SQL = (f"WITH {_RAW_COUNTS_CTE} SELECT row_number() OVER (ORDER BY word) AS pos, word, word_count "
                   f"FROM c")
