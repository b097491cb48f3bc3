"""An index of archive records by their byte ranges.

With it a single page is read without reading the rest of its archive: look up
its URL with ``find_records``, then read the ranges found with ``with_payloads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawltally.session import checkpoint_dir
from crawltally.sources import ranges
from crawltally.sources.files import list_files
from crawltally.sources.ingest import rows_in_tasks

INDEX_SCHEMA = ("path string, file string, offset bigint, length bigint, member_pos bigint, record_id string, "
                "url string, warc_date timestamp, mime string, content_length bigint")


def write_index(spark: SparkSession, archives: str | list[str], index: str) -> DataFrame:
    """Index every record of the archives and store the index under ``index``;
    returns it.

    ``offset`` and ``length`` give the bytes of the file to read for a record:
    the record itself, or the gzip member that holds it, where ``member_pos``
    counts the records before it.  Rows are sorted by URL, so that a look-up
    skips most of the index."""
    rows = rows_in_tasks(list_files(spark, archives).select("path"), ranges.index_batches, INDEX_SCHEMA)
    checkpoint_dir(spark)  # make sure a shared folder is set
    # Sorting reads its input twice; the archives are read once.
    rows.checkpoint().repartitionByRange("url", "path", "offset").sortWithinPartitions("url", "path", "offset").write.parquet(index)
    return stored_index(spark, index)


def stored_index(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def find_records(spark: SparkSession, index: str, url: str) -> DataFrame:
    """The index rows of a URL, as written in the archives."""
    return stored_index(spark, index).where(F.col("url") == url)


def with_payloads(rows: DataFrame) -> DataFrame:
    """Index rows with the ``payload`` of each, read through its range alone.
    A range that several rows share is read once."""
    together = rows.select(*[name.split()[0] for name in INDEX_SCHEMA.split(", ")]).repartition("path", "offset").sortWithinPartitions("path", "offset", "member_pos")
    return rows_in_tasks(together, ranges.payload_batches, f"{INDEX_SCHEMA}, payload binary")
