"""Resolving "not modified" revisits in web archives.

A crawler that is told that a page hasn't changed stores a revisit record
without content.  Its content is that of the latest full response captured
before it under the same canonical URL, provided that their validators (ETag,
or else Last-Modified) don't contradict each other.  The revisit's own headers
then replace the response's, except those that describe the content or the
connection.

The records are sorted by URL and time across the cluster and cut into even
parts, so that a URL with a large share of all records spans many parts; what a
part needs from those before it is the latest response of one URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawltally.llm.components import stored

# Headers that a "not modified" answer may not change: they belong to the stored content or to the connection.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "etag",
    "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]
HEADERS = "array<struct<name:string,value:string>>"


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, user, "www.",
    default port, fragment, tracking parameters or final slash, and the host
    in lower case."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://([^/?#@]*@)?|#.*$", "")
    host = F.regexp_extract(rest, r"^[^/?]*", 0)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    path = F.regexp_replace(path, r"(?i)(?<=[?&])(utm_[a-z]+|fbclid|gclid|jsessionid|phpsessid)=[^&]*(&|$)", "")
    return F.concat(F.regexp_replace(F.lower(host), r"^www\d*\.|:(80|443)$", ""), F.regexp_replace(path, r"[/?&]+$", ""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, its name in any case."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merge_headers(response: Column, revisit: Column) -> Column:
    """The response's headers, those that the revisit may change replaced."""
    new = F.filter(revisit, lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(response, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit record: record_id, url, warc_date, outcome,
    refers_to, refers_to_date and headers.

    ``records`` has record_id, url, warc_type, warc_date, status and headers,
    an array of (name, value); other columns are ignored.  Full responses are
    of type "response" with status 200.  Outcomes:

    * ``resolved``: refers_to names the latest response strictly before the
      revisit (at equal times the greater record_id), and headers are merged.
    * ``changed``: that response has another ETag or Last-Modified.
    * ``missing``: there is none, or the revisit has no URL or date.

    Unless resolved, headers are the revisit's own.  Null headers are none, a
    header without a name or value is left out, and repeated revisits each
    have a row.
    """
    full = (F.col("warc_type") == "response") & (F.col("status") == 200)
    clean = F.filter(F.coalesce(F.col("headers").cast(HEADERS), F.array().cast(HEADERS)), lambda h: h["name"].isNotNull() & h["value"].isNotNull())
    # At equal times revisits stand before responses, which aren't earlier.
    events = (records.where((F.col("warc_type") == "revisit") | full & F.col("url").isNotNull() & F.col("warc_date").isNotNull())
              .select(F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("page"), F.col("warc_date").alias("at"),
                      (F.col("warc_type") == "response").alias("full"), F.col("record_id").alias("id"), "url", clean.alias("headers")))
    order = ["page", "at", "full", "id"]
    parts = stored(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "captures")

    response = F.when(F.col("full"), F.struct("page", "at", "id", "headers"))
    ends = parts.groupBy("part").agg(F.min("page").alias("first_page"), F.max("page").alias("last_page"),
                                     F.max_by(response, F.when(F.col("full"), F.struct("page", "at", "id"))).alias("latest"))
    ends = ends.withColumn("latest", F.when(F.col("latest.page") == F.col("last_page"), F.col("latest")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    carried = ends.select("part", "first_page", F.last("latest", ignorenulls=True).over(before).alias("carried"))

    inside = Window.partitionBy("part", "page").orderBy("at", "full", "id").rowsBetween(Window.unboundedPreceding, -1)
    found = (parts.withColumn("source", F.last(response, ignorenulls=True).over(inside)).where("not full")
             .join(F.broadcast(carried), "part")
             .withColumn("source", F.coalesce("source", F.when(F.col("carried.page") == F.col("page"), F.col("carried")))))
    found = found.withColumn("source", F.when(F.col("url").isNotNull() & F.col("at").isNotNull(), F.col("source")))

    def tags(name: str) -> tuple[Column, Column]:
        return tuple(F.regexp_replace(header(h, name), r"^W/", "") for h in (F.col("headers"), F.col("source.headers")))

    (etag, old_etag), (date, old_date) = tags("etag"), tags("last-modified")
    same = F.coalesce(etag == old_etag, date == old_date, F.lit(True))
    outcome = F.when(F.col("source").isNull(), "missing").when(same, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        F.col("id").alias("record_id"), "url", F.col("at").alias("warc_date"), "outcome",
        F.when(resolved, F.col("source.id")).alias("refers_to"), F.when(resolved, F.col("source.at")).alias("refers_to_date"),
        F.when(resolved, merge_headers(F.col("source.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
