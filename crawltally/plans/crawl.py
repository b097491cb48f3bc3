"""Queries over the crawl record table.

Each function takes a session and a tables folder and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally import functions as fn
from crawltally import operators as ops
from crawltally.operators import approx
from crawltally.plans.sql_fragments import (
    HOST_SQL,
    PAGES_CTE,
    TEXTS_CTE,
    latin_filter_sql,
    latin_words_sql,
    payload_text_sql,
    raw_tokens_sql,
    split_whitespace_sql,
    strip_punctuation_sql,
)
from crawltally.plans.tables import archive_files, crawl_records

TOP_WORDS_K = 5
TOP_SITES_K = 10
GLOBAL_TOP_WORDS_K = 25


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.counted_pages(crawl_records(spark, tables_dir), on_bad_url="drop")


def _page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted pages, spread over all cores before their text is tokenised."""
    return ops.spread(_pages(spark, tables_dir).select("host", "content_length", "payload"))


def _plain_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.spread(ops.filter_plain_text(crawl_records(spark, tables_dir)).select("payload"))


# ---------------------------------------------------------------- filters

def filter_plain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose MIME type is exactly text/plain, all columns."""
    return ops.filter_plain_text(crawl_records(spark, tables_dir))


FILTER_PLAIN_TEXT_SQL = "SELECT * FROM crawl_records WHERE mime = 'text/plain'"


def url_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct URL value (null included) with its host."""
    urls = crawl_records(spark, tables_dir).select("url").distinct()
    return urls.select("url", fn.url_host("url").alias("host"))


URL_HOST_SQL = f"SELECT url, {HOST_SQL} AS host FROM (SELECT DISTINCT url FROM crawl_records)"


def bad_url_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text records without a usable host."""
    return ops.bad_url_records(crawl_records(spark, tables_dir))


BAD_URL_RECORDS_SQL = (f"SELECT record_id, file, url, content_length FROM crawl_records "
                       f"WHERE mime = 'text/plain' AND ({HOST_SQL}) IS NULL")


def mime_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per exact MIME value, and whether the text/plain filter keeps it."""
    return ops.mime_type_counts(crawl_records(spark, tables_dir))


MIME_TYPE_COUNTS_SQL = ("SELECT mime, count(*) AS records, CAST(sum(content_length) AS BIGINT) AS bytes, "
                        "coalesce(mime = 'text/plain', false) AS kept FROM crawl_records GROUP BY mime")


def file_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file, empty files included: records, plain-text records and bytes."""
    return ops.file_record_counts(archive_files(spark, tables_dir), crawl_records(spark, tables_dir))


FILE_RECORD_COUNTS_SQL = """
SELECT a.file, a.arrived_at,
       coalesce(r.records, 0) AS records,
       coalesce(r.plain_text_records, 0) AS plain_text_records,
       coalesce(r.bytes, 0) AS bytes
FROM archive_files a LEFT JOIN (
  SELECT file, count(*) AS records,
         CAST(sum(CASE WHEN mime = 'text/plain' THEN 1 ELSE 0 END) AS BIGINT) AS plain_text_records,
         CAST(sum(content_length) AS BIGINT) AS bytes
  FROM crawl_records GROUP BY file) r ON a.file = r.file
"""

# ---------------------------------------------------------------- text of records


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, text) for every distinct record, payload decoded as UTF-8."""
    recs = ops.unique_payloads(crawl_records(spark, tables_dir).select("record_id", "payload"))
    return recs.select("record_id", fn.payload_text("payload").alias("text"))


PAYLOAD_TEXT_SQL = (f"SELECT record_id, {payload_text_sql()} AS text FROM "
                    f"(SELECT DISTINCT record_id, payload FROM crawl_records)")


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, text) of distinct plain-text records with Unicode punctuation deleted."""
    texts = ops.record_texts(crawl_records(spark, tables_dir))
    return texts.select("record_id", fn.strip_punctuation("text").alias("text"))


STRIP_PUNCTUATION_SQL = f"WITH {TEXTS_CTE} SELECT record_id, {strip_punctuation_sql('text')} AS text FROM texts"


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, text) of distinct plain-text records, lower-cased without locale."""
    texts = ops.record_texts(crawl_records(spark, tables_dir))
    return texts.select("record_id", fn.lowercase("text").alias("text"))



def _positions(texts: DataFrame, tokens, name: str) -> DataFrame:
    return texts.select("record_id", F.posexplode(tokens).alias("pos", name))


def split_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, pos, token): plain-text payloads split on ASCII white space."""
    texts = ops.record_texts(crawl_records(spark, tables_dir))
    return _positions(texts, fn.split_whitespace("text"), "token")


def _unnest_sql(list_sql: str, name: str) -> str:
    return (f"WITH {TEXTS_CTE}, t AS (SELECT record_id, {list_sql} AS a FROM texts) "
            f"SELECT record_id, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS {name} FROM t")


SPLIT_WHITESPACE_SQL = _unnest_sql(split_whitespace_sql("text"), "token")


def filter_latin_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, pos, token): the white-space tokens wholly of Latin script."""
    texts = ops.record_texts(crawl_records(spark, tables_dir))
    return _positions(texts, fn.filter_latin_tokens(fn.split_whitespace("text")), "token")


FILTER_LATIN_TOKENS_SQL = _unnest_sql(latin_filter_sql(split_whitespace_sql("text")), "token")


def latin_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, pos, word): the Latin words the top-words job counts, in order."""
    texts = ops.record_texts(crawl_records(spark, tables_dir))
    return _positions(texts, fn.latin_words("text"), "word")


LATIN_WORDS_SQL = _unnest_sql(latin_words_sql("text"), "word")

# ---------------------------------------------------------------- site statistics


def site_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text pages per host, repeated records and URLs counting again."""
    return ops.site_page_count(_pages(spark, tables_dir))


SITE_PAGE_COUNT_SQL = f"WITH {PAGES_CTE} SELECT host, count(*) AS page_count FROM pages GROUP BY host"


def site_avg_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean declared page size in bytes per host."""
    return ops.site_avg_size(_pages(spark, tables_dir))


SITE_AVG_SIZE_SQL = (f"WITH {PAGES_CTE} SELECT host, CAST(sum(content_length) // count(*) AS BIGINT) AS avg_size "
                     f"FROM pages GROUP BY host")


def file_site_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file and host: pages, bytes and truncated mean size."""
    return ops.file_site_stats(_pages(spark, tables_dir))


FILE_SITE_STATS_SQL = (f"WITH {PAGES_CTE} SELECT file, host, count(*) AS page_count, "
                       f"CAST(sum(content_length) AS BIGINT) AS total_bytes, "
                       f"CAST(sum(content_length) // count(*) AS BIGINT) AS avg_size FROM pages GROUP BY file, host")


def site_avg_size_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older per-host mean (sum of per-file means over pages), for reconciling old reports."""
    return ops.site_avg_size_legacy(_pages(spark, tables_dir))


SITE_AVG_SIZE_LEGACY_SQL = f"""
WITH {PAGES_CTE},
per_file AS (SELECT file, host, count(*) AS n, sum(content_length) // count(*) AS m FROM pages GROUP BY file, host)
SELECT host, CAST(sum(n) AS BIGINT) AS page_count, CAST(sum(m) // sum(n) AS BIGINT) AS avg_size
FROM per_file GROUP BY host
"""


def site_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: pages, distinct record ids and distinct URLs."""
    return ops.site_distinct_urls(_pages(spark, tables_dir))


SITE_DISTINCT_URLS_SQL = (f"WITH {PAGES_CTE} SELECT host, count(*) AS page_count, "
                          f"count(DISTINCT record_id) AS distinct_records, count(DISTINCT url) AS distinct_urls "
                          f"FROM pages GROUP BY host")


def sites_by_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hosts with a 1-based position, most pages first, ties by host."""
    stats = ops.site_stats(_pages(spark, tables_dir)).select("host", "page_count", "avg_size")
    return ops.with_position(stats, [F.col("page_count").desc(), F.col("host").asc()])


SITES_BY_PAGE_COUNT_SQL = f"""
WITH {PAGES_CTE},
s AS (SELECT host, count(*) AS page_count, CAST(sum(content_length) // count(*) AS BIGINT) AS avg_size
      FROM pages GROUP BY host)
SELECT row_number() OVER (ORDER BY page_count DESC, host) AS pos, host, page_count, avg_size FROM s
"""


def top_sites_by_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts with the most plain-text pages."""
    stats = ops.site_stats(_pages(spark, tables_dir)).select("host", "page_count", "avg_size")
    top = ops.global_top_k(stats, [F.col("page_count").desc(), F.col("host").asc()], TOP_SITES_K)
    return top.select(F.col("rank").cast("int"), "host", "page_count", "avg_size")


TOP_SITES_BY_PAGE_COUNT_SQL = f"""
WITH {PAGES_CTE},
s AS (SELECT host, count(*) AS page_count, CAST(sum(content_length) // count(*) AS BIGINT) AS avg_size
      FROM pages GROUP BY host),
r AS (SELECT CAST(row_number() OVER (ORDER BY page_count DESC, host) AS INTEGER) AS rank, host, page_count, avg_size FROM s)
SELECT * FROM r WHERE rank <= {TOP_SITES_K}
"""

# ---------------------------------------------------------------- words

_PAGE_WORDS_CTE = (f"{PAGES_CTE}, pw AS (SELECT host, unnest({latin_words_sql(payload_text_sql())}) AS word "
                   f"FROM pages)")
_SITE_WORD_COUNTS_CTE = f"{_PAGE_WORDS_CTE}, swc AS (SELECT host, word, count(*) AS word_count FROM pw GROUP BY host, word)"


def site_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and Latin word, its occurrences over the host's pages."""
    return ops.site_word_counts(_page_texts(spark, tables_dir))


SITE_WORD_COUNTS_SQL = f"WITH {_SITE_WORD_COUNTS_CTE} SELECT host, word, word_count FROM swc"


def site_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: distinct Latin words and word occurrences (0 and 0 without words)."""
    return ops.site_vocabulary_size(_page_texts(spark, tables_dir))


SITE_VOCABULARY_SIZE_SQL = f"""
WITH {_SITE_WORD_COUNTS_CTE},
hosts AS (SELECT DISTINCT host FROM pages),
v AS (SELECT host, count(*) AS distinct_words, CAST(sum(word_count) AS BIGINT) AS total_words FROM swc GROUP BY host)
SELECT h.host, coalesce(v.distinct_words, 0) AS distinct_words, coalesce(v.total_words, 0) AS total_words
FROM hosts h LEFT JOIN v ON h.host = v.host
"""


def site_word_page_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and Latin word, the number of pages containing the word."""
    return ops.site_word_page_frequency(_page_texts(spark, tables_dir))


SITE_WORD_PAGE_FREQUENCY_SQL = (f"WITH {PAGES_CTE}, pw AS (SELECT host, unnest(list_distinct("
                                f"{latin_words_sql(payload_text_sql())})) AS word FROM pages) "
                                f"SELECT host, word, count(*) AS pages FROM pw GROUP BY host, word")


def site_top_words_by_page_frequency(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The k Latin words found on the most pages of each host, ties to the
    smaller word: a word repeated on a few pages doesn't lead."""
    top = ops.top_words(site_word_page_frequency(spark, tables_dir), k, count_col="pages")
    return top.select("host", F.col("rank").cast("int"), "word", F.col("pages").alias("page_frequency"))


SITE_TOP_WORDS_BY_PAGE_FREQUENCY_SQL = f"""
WITH f AS ({SITE_WORD_PAGE_FREQUENCY_SQL}),
r AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY pages DESC, word) AS INTEGER) AS rank, word, pages FROM f)
SELECT * FROM r WHERE rank <= {TOP_WORDS_K}
"""


def site_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and identified language, plain-text pages and their mean size."""
    return ops.site_languages(_pages(spark, tables_dir))


SITE_LANGUAGES_SQL = f"""
WITH {PAGES_CTE},
l AS (SELECT host, content_length, list_filter(headers, lambda h: lower(h.name) = 'warc-identified-content-language'
             AND h.value IS NOT NULL)[1].value AS language FROM pages)
SELECT host, language, count(*) AS page_count, CAST(sum(content_length) // count(*) AS BIGINT) AS avg_size
FROM l GROUP BY host, language
"""


def file_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file, its delay and late records, to size stream triggers
    and watermarks."""
    return ops.file_arrival_delay(archive_files(spark, tables_dir), crawl_records(spark, tables_dir))


FILE_ARRIVAL_DELAY_SQL = """
WITH n AS (SELECT a.file, a.arrived_at, a.created_at,
                  (SELECT max(r.warc_date) FROM crawl_records r JOIN archive_files b ON r.file = b.file
                   WHERE b.arrived_at < a.arrived_at) AS newest
           FROM archive_files a)
SELECT n.file, n.arrived_at, epoch_us(n.arrived_at) - epoch_us(n.created_at) AS delay_us, count(r.file) AS records,
       count(*) FILTER (WHERE r.warc_date < n.newest - INTERVAL 24 HOURS) AS late_records,
       coalesce(greatest(epoch_us(n.newest) - epoch_us(min(r.warc_date)), 0), 0) AS needed_watermark_us
FROM n LEFT JOIN crawl_records r ON r.file = n.file GROUP BY n.file, n.arrived_at, n.created_at, n.newest
"""


def site_page_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, page count and the spread of page sizes: smallest, median,
    90th percentile and largest."""
    return ops.site_page_size_quantiles(_pages(spark, tables_dir))


def top_words_per_site(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The k most frequent Latin words of each host, ties to the smaller word."""
    top = ops.top_words(ops.site_word_counts(_page_texts(spark, tables_dir)), k)
    return top.select("host", F.col("rank").cast("int"), "word", "word_count")


TOP_WORDS_PER_SITE_SQL = f"""
WITH {_SITE_WORD_COUNTS_CTE},
r AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY word_count DESC, word) AS INTEGER) AS rank,
             word, word_count FROM swc)
SELECT * FROM r WHERE rank <= {TOP_WORDS_K}
"""


def site_distinctive_words(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The k Latin words that set each host apart: frequent there, and found
    at few other hosts."""
    return ops.distinctive_words(ops.site_word_counts(_page_texts(spark, tables_dir)), k)


SITE_DISTINCTIVE_WORDS_SQL = f"""
WITH {_SITE_WORD_COUNTS_CTE},
h AS (SELECT word, count(*) AS hosts FROM swc GROUP BY word),
n AS (SELECT count(DISTINCT host) AS hosts FROM swc),
s AS (SELECT swc.host, swc.word, word_count, round(word_count * ln(n.hosts / h.hosts), 6) AS score
      FROM swc JOIN h ON swc.word = h.word, n WHERE h.hosts < n.hosts),
r AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY score DESC, word) AS INTEGER) AS rank,
             word, word_count, score FROM s)
SELECT * FROM r WHERE rank <= {TOP_WORDS_K}
"""


def site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: page count, mean size and top five Latin words, from one pass."""
    return ops.site_report(_page_texts(spark, tables_dir), TOP_WORDS_K)


SITE_REPORT_SQL = f"""
WITH {_SITE_WORD_COUNTS_CTE},
s AS (SELECT host, count(*) AS page_count, CAST(sum(content_length) // count(*) AS BIGINT) AS avg_size
      FROM pages GROUP BY host),
r AS (SELECT host, word, word_count,
             row_number() OVER (PARTITION BY host ORDER BY word_count DESC, word) AS rank FROM swc),
t AS (SELECT host, list({{'word': word, 'word_count': word_count}} ORDER BY rank) AS top_words
      FROM r WHERE rank <= {TOP_WORDS_K} GROUP BY host)
SELECT s.host, s.page_count, s.avg_size,
       coalesce(t.top_words, CAST([] AS STRUCT(word VARCHAR, word_count BIGINT)[])) AS top_words
FROM s LEFT JOIN t ON s.host = t.host
"""


def page_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct plain-text record, the term frequencies of its Latin words."""
    return ops.page_word_counts(crawl_records(spark, tables_dir))


PAGE_WORD_COUNTS_SQL = (f"WITH {TEXTS_CTE}, w AS (SELECT record_id, unnest({latin_words_sql('text')}) AS word "
                        f"FROM texts) SELECT record_id, word, count(*) AS word_count FROM w GROUP BY record_id, word")


def archive_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw token counts over all plain-text payloads, whatever their URL."""
    return ops.word_count(_plain_records(spark, tables_dir), fn.payload_text("payload"))


ARCHIVE_WORD_COUNT_SQL = (f"WITH w AS (SELECT unnest({raw_tokens_sql(payload_text_sql())}) AS word FROM crawl_records "
                          f"WHERE mime = 'text/plain') SELECT word, count(*) AS word_count FROM w GROUP BY word")

_ARCHIVE_LATIN_CTE = (f"w AS (SELECT unnest({latin_words_sql(payload_text_sql())}) AS word FROM crawl_records "
                      f"WHERE mime = 'text/plain'), c AS (SELECT word, count(*) AS word_count FROM w GROUP BY word)")


def archive_latin_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latin word counts over all plain-text payloads, whatever their URL."""
    return ops.latin_word_count(_plain_records(spark, tables_dir), fn.payload_text("payload"))


ARCHIVE_LATIN_WORD_COUNT_SQL = f"WITH {_ARCHIVE_LATIN_CTE} SELECT word, word_count FROM c"


def global_top_words(spark: SparkSession, tables_dir: str, k: int = GLOBAL_TOP_WORDS_K) -> DataFrame:
    """The 25 most frequent Latin words over all plain-text payloads."""
    counts = ops.latin_word_count(_plain_records(spark, tables_dir), fn.payload_text("payload"))
    top = ops.global_top_k(counts, [F.col("word_count").desc(), F.col("word").asc()], k)
    return top.select(F.col("rank").cast("int"), "word", "word_count")


GLOBAL_TOP_WORDS_SQL = f"""
WITH {_ARCHIVE_LATIN_CTE},
r AS (SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count FROM c)
SELECT * FROM r WHERE rank <= {GLOBAL_TOP_WORDS_K}
"""

# ---------------------------------------------------------------- approximate


def approx_site_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, an estimate of its distinct Latin words (theta sketch)."""
    return approx.approx_site_vocabulary_size(_page_texts(spark, tables_dir))


def approx_top_words_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, five words estimated to be the most frequent."""
    return approx.approx_top_words(_page_texts(spark, tables_dir), TOP_WORDS_K)


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latin words making up at least 0.1% of all plain-text words."""
    return approx.approx_frequent_words(_plain_records(spark, tables_dir).select(
        fn.payload_text("payload").alias("text")))
