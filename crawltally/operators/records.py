"""Archive record filters and projections.

Every site statistic counts the same *pages*: records whose Content-Type is
exactly ``text/plain`` and whose URL yields a host.  The MIME test comes
first, so a record of another type never has its URL parsed and can never
fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawltally.functions import extract_host, has_host, payload_text
from crawltally.operators.layout import spread

PLAIN_TEXT = "text/plain"

BAD_URL_POLICIES = ("raise", "drop")
# Most record ids, or other short keys, that are broadcast.
MAX_BROADCAST_IDS = 500_000


def is_plain_text(mime: Column | str = "mime") -> Column:
    """True only for a Content-Type of exactly 'text/plain' (case, spaces and
    parameters matter); false for null."""
    c = F.col(mime) if isinstance(mime, str) else mime
    return F.coalesce(c == F.lit(PLAIN_TEXT), F.lit(False))


def filter_plain_text(records: DataFrame) -> DataFrame:
    """Keep the records whose MIME type is exactly text/plain, all columns
    unchanged.  The equality is pushed down to Parquet scans."""
    return records.where(F.col("mime") == F.lit(PLAIN_TEXT))


def counted_pages(records: DataFrame, on_bad_url: str = "drop") -> DataFrame:
    """Plain-text records with a ``host`` column: the pages site statistics
    count.

    ``on_bad_url='drop'`` skips records whose URL yields no host;
    ``'raise'`` fails the Spark job with a message naming the record's file.
    """
    if on_bad_url not in BAD_URL_POLICIES:
        raise ValueError(f"on_bad_url must be one of {BAD_URL_POLICIES}, got {on_bad_url!r}")
    plain = filter_plain_text(records)
    if on_bad_url == "drop":
        # Filter on the cheap scheme test and extract the host once.
        return plain.where(has_host("url")).withColumn("host", extract_host("url"))
    message = F.concat(
        F.lit("plain-text record without a usable host (url="),
        F.coalesce(F.col("url"), F.lit("null")),
        F.lit(") in archive file "),
        F.coalesce(F.col("file"), F.lit("?")))
    return plain.withColumn("host", F.when(F.coalesce(has_host("url"), F.lit(False)), extract_host("url"))
                            .otherwise(F.raise_error(message)))


def bad_url_records(records: DataFrame) -> DataFrame:
    """Plain-text records without a usable host: those the site jobs fail on
    (``on_bad_url='raise'``) or skip (``'drop'``).  Repeated rows stay."""
    return (filter_plain_text(records)
            .where(~F.coalesce(has_host("url"), F.lit(False)))
            .select("record_id", "file", "url", "content_length"))


def record_headers(records: DataFrame) -> DataFrame:
    """File, URL, MIME type and declared length, without the payload."""
    return records.select("file", "url", "mime", "content_length")


def unique_records(records: DataFrame) -> DataFrame:
    """One row per record id.  Rows that share a record id are copies, so
    any one of them stands for the record; copies in the same partition are
    dropped before the shuffle."""
    return records.dropDuplicates(["record_id"])


def broadcast_few(keys: DataFrame) -> DataFrame:
    """``keys``, short rows to join with, broadcast if they are few enough.
    They are read to count them, so they should be stored or checkpointed."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_IDS else keys


def unique_payloads(records: DataFrame) -> DataFrame:
    """As ``unique_records``, for records with payloads: only those of repeated
    records are shuffled.

    The repeated ids are found first, from ids alone.  Where they are few enough
    to broadcast, records that occur once pass straight through."""
    records = spread(records)
    repeated = records.groupBy(F.col("record_id").alias("repeated_id")).count().where("count > 1").select("repeated_id")
    found = repeated.count()
    if not found:
        return records
    if found > MAX_BROADCAST_IDS:
        return unique_records(records)
    same = F.col("record_id").eqNullSafe(F.col("repeated_id"))
    copies = unique_records(records.join(F.broadcast(repeated), same, "left_semi"))
    return records.join(F.broadcast(repeated), same, "left_anti").unionByName(copies)


def record_texts(records: DataFrame) -> DataFrame:
    """(record_id, text) of the distinct plain-text records, payloads decoded
    as UTF-8 with bad bytes replaced."""
    plain = filter_plain_text(records).select("record_id", "payload")
    return unique_payloads(plain).select("record_id", payload_text("payload").alias("text"))


def with_payloads(wanted: DataFrame, records: DataFrame) -> DataFrame:
    """``wanted``, one row per record id, with each record's payload.

    Only the payloads of wanted records are shuffled, where their ids are few
    enough to broadcast.  ``wanted`` is read several times, so it should be
    stored or checkpointed."""
    ids = broadcast_few(wanted.select("record_id"))
    found = records.select("record_id", "payload").join(ids, "record_id", "left_semi")
    return wanted.join(unique_records(found), "record_id")
