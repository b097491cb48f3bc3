"""End-to-end batch jobs: folders in, sorted text reports out.

Run with ``spark-submit --py-files crawltally.zip crawltally/plans/jobs.py``
or ``python -m crawltally.plans.jobs``::

    word-count  INPUT OUTPUT                 token<TAB>count, by token
    site-stats  INPUT OUTPUT [--legacy-mean] host<TAB>pages<TAB>mean size, by host
    top-words   INPUT OUTPUT [--k 5]         host blocks of top Latin words

``INPUT`` is a file, folder or glob; ``OUTPUT`` must not exist.  The archive
jobs take ``--on-bad-url raise|drop`` for plain-text records whose URL yields
no host: ``raise`` (the default) fails the job naming the archive file,
``drop`` skips them.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crawltally import operators as ops
from crawltally.sinks.text import write_top_words_report, write_tsv
from crawltally.sources.text import read_text
from crawltally.sources.warc import read_warc


def job_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Raw token counts of a folder of text files, sorted by token bytes."""
    counts = ops.word_count(read_text(spark, input_path, balance=None), "line")
    write_tsv(counts.orderBy("word"), output_path, ["word", "word_count"])


def job_site_stats(spark: SparkSession, input_path: str, output_path: str,
                   on_bad_url: str = "raise", legacy_mean: bool = False) -> None:
    """Per host: plain-text page count and truncated mean declared size,
    sorted by host.  ``legacy_mean`` prints the older figure (sum of per-file
    means over total pages) to reconcile with earlier output."""
    records = read_warc(spark, input_path, payload=False, mime=[ops.PLAIN_TEXT])
    pages = ops.counted_pages(records, on_bad_url)
    stats = ops.site_avg_size_legacy(pages) if legacy_mean else ops.site_stats(pages)
    write_tsv(stats.orderBy("host"), output_path, ["host", "page_count", "avg_size"])


def job_top_words(spark: SparkSession, input_path: str, output_path: str,
                  on_bad_url: str = "raise", k: int = 5) -> None:
    """Per host, the k most frequent Latin words of its plain-text pages,
    written as host blocks sorted by host."""
    records = read_warc(spark, input_path, payload=True, mime=[ops.PLAIN_TEXT])
    pages = ops.counted_pages(records, on_bad_url)
    write_top_words_report(ops.site_report(pages, k), output_path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crawltally", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count")
    ss = sub.add_parser("site-stats")
    tw = sub.add_parser("top-words")
    for p in (wc, ss, tw):
        p.add_argument("input")
        p.add_argument("output")
    for p in (ss, tw):
        p.add_argument("--on-bad-url", choices=ops.records.BAD_URL_POLICIES, default="raise")
    ss.add_argument("--legacy-mean", action="store_true")
    tw.add_argument("--k", type=int, default=5)
    args = parser.parse_args(argv)

    from crawltally.session import build_session
    spark = build_session()
    try:
        if args.job == "word-count":
            job_word_count(spark, args.input, args.output)
        elif args.job == "site-stats":
            job_site_stats(spark, args.input, args.output, args.on_bad_url, args.legacy_mean)
        else:
            job_top_words(spark, args.input, args.output, args.on_bad_url, args.k)
    except Exception as exc:  # report and exit non-zero like any batch tool
        print(f"crawltally {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
