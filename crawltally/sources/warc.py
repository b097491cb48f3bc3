"""WARC/WET archive reader.

``read_warc(spark, path)`` returns one row per archive record::

    file STRING, url STRING, mime STRING, content_length BIGINT, payload BINARY

Each archive file is read whole by one task (records cannot be located in
the middle of a gzip stream), and Spark packs files into tasks by size.
Records are framed by their declared Content-Length.  A truncated record, a
missing or non-numeric length or a malformed header fails the job with a
message naming the file.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from crawltally.sources import framing
from crawltally.sources.files import balance_after_read, list_files

RECORD_SCHEMA = "file string, url string, mime string, content_length bigint, payload binary"
HEADER_SCHEMA = "file string, url string, mime string, content_length bigint"


def parse_archives(files: DataFrame, payload: bool = True, mime: list[str] | None = None,
                   balance: bool | None = False) -> DataFrame:
    """Records of the archive files listed in the ``path`` column of
    ``files`` (a batch DataFrame, or a micro-batch of a stream).

    ``balance=None`` spreads the records over the cluster when one archive
    dominates the listing (it needs the ``length`` column); True always
    does, False never."""
    body = functools.partial(framing.record_batches, with_payload=payload,
                             mime_filter=None if mime is None else tuple(mime))
    records = files.select("path").mapInArrow(body, RECORD_SCHEMA if payload else HEADER_SCHEMA)
    if balance is False:
        return records
    return balance_after_read(records, files, balance)


def read_warc(spark: SparkSession, path: str | list[str], payload: bool = True,
              mime: list[str] | None = None, balance: bool | None = None) -> DataFrame:
    """Read archive files into one row per record.

    ``payload=False`` skips payload bytes without decoding or returning them
    (the header-only read).  ``mime`` keeps only records whose Content-Type
    is one of the given values exactly; it is applied while parsing, before
    any row reaches the JVM.  When one archive is far larger than its share
    of the input (``balance=None``, the default, checks the file sizes), the
    records are spread over the cluster after parsing."""
    return parse_archives(list_files(spark, path), payload=payload, mime=mime,
                          balance=balance if payload else False)


def read_record_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """file, url, mime, content_length of every record; payloads skipped."""
    return read_warc(spark, path, payload=False)
