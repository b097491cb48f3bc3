"""Command line for the incremental jobs.

    python -m crawltally.streaming word-count  INPUT TABLE CHECKPOINT [--once] [--trigger 1m] [--max-files N]
    python -m crawltally.streaming site-stats  INPUT TABLE CHECKPOINT [...]
    python -m crawltally.streaming site-words  INPUT TABLE CHECKPOINT [...]
    python -m crawltally.streaming fetch-rates INPUT TABLE CHECKPOINT [...]
    python -m crawltally.streaming merge-site-stats RECORDS ARCHIVE_FILES TABLE
    python -m crawltally.streaming merge-site-words RECORDS ARCHIVE_FILES TABLE
    python -m crawltally.streaming merge-latest-pages RECORDS ARCHIVE_FILES TABLE
    python -m crawltally.streaming export word-count|site-stats|top-words TABLE OUTPUT

The streams watch INPUT for new text files or archives and keep TABLE
current; CHECKPOINT records their progress, so a restarted stream resumes
where it stopped.  ``--once`` processes what has arrived and exits.  The
merges add each arrival day of the Parquet tables RECORDS (crawl records)
and ARCHIVE_FILES into TABLE.  ``export`` writes a stored table's current
content as tab-separated lines sorted by key (top words: host blocks).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from crawltally.session import build_session
from crawltally.sinks.text import write_top_words_report, write_tsv
from crawltally.streaming import jobs as streams
from crawltally.streaming.fetch_rates import stream_fetch_rates
from crawltally.streaming.upsert import merge_latest_pages, merge_site_stats, merge_site_word_counts

STREAMS = {
    "word-count": streams.stream_word_count,
    "site-stats": streams.stream_site_stats,
    "site-words": streams.stream_site_word_counts,
    "fetch-rates": stream_fetch_rates,
}

MERGES = {
    "merge-site-stats": merge_site_stats,
    "merge-site-words": merge_site_word_counts,
    "merge-latest-pages": merge_latest_pages,
}


def export(spark, kind: str, table: str, output: str) -> None:
    if kind == "word-count":
        write_tsv(streams.current_word_counts(spark, table).orderBy("word"), output, ["word", "word_count"])
    elif kind == "site-stats":
        write_tsv(streams.current_site_stats(spark, table).orderBy("host"), output,
                  ["host", "page_count", "avg_size"])
    else:
        top = streams.current_top_words(spark, table)
        report = top.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "word_count")))
                                         .alias("ranked"))
        write_top_words_report(report.select("host", F.transform("ranked", lambda s: F.struct(
            s["word"].alias("word"), s["word_count"].alias("word_count"))).alias("top_words")), output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crawltally.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in STREAMS:
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("table")
        p.add_argument("checkpoint")
        p.add_argument("--once", action="store_true")
        p.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '1 minute'")
        p.add_argument("--max-files", type=int, default=None)
    for name in MERGES:
        p = sub.add_parser(name)
        p.add_argument("records")
        p.add_argument("archive_files")
        p.add_argument("table")
    p = sub.add_parser("export")
    p.add_argument("kind", choices=["word-count", "site-stats", "top-words"])
    p.add_argument("table")
    p.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session()
    try:
        if args.command in STREAMS:
            query = STREAMS[args.command](spark, args.input, args.table, args.checkpoint,
                                          available_now=args.once, processing_time=args.trigger,
                                          max_files_per_trigger=args.max_files)
            if not args.once:
                query.awaitTermination()
        elif args.command in MERGES:
            days = MERGES[args.command](spark, spark.read.parquet(args.records),
                                        spark.read.parquet(args.archive_files), args.table)
            print(f"merged {len(days)} arrival day(s): {', '.join(days) or 'none'}")
        else:
            export(spark, args.kind, args.table, args.output)
    except Exception as exc:  # report and exit non-zero like any batch tool
        print(f"crawltally {args.command} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

