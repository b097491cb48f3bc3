"""Builders of small WARC files for the tests."""

from __future__ import annotations

import gzip
import os

# Made-up records for the tests.  Rows: file, url, mime, content_length,
# payload.  They cover a record with no URL, near-miss MIME types, a host in
# two files, a port, host case, a tie at rank five and hosts without words.
SAMPLE_RECORDS = [
    ("a.warc.wet.gz", None, "application/warc-fields", 17, "software: samples"),
    ("a.warc.wet.gz", "http://a.example/1", "text/plain", 17, "The cat, the DOG!"),
    ("a.warc.wet.gz", "http://a.example:8080/2", "text/plain", 22, "the café don't e-mail"),
    ("a.warc.wet.gz", "http://a.example/3", "text/html", 11, "<p>skip</p>"),
    ("a.warc.wet.gz", "http://b.example/", "text/plain", 16, "привет 123"),
    ("b.warc.wet", "https://a.example/4", "text/plain", 13, "cat zebra ant"),
    ("b.warc.wet", "http://a.example/5", "text/plain; charset=utf-8", 4, "skip"),
    ("b.warc.wet", "http://A.example/", "text/plain", 3, "one"),
    ("b.warc.wet", "http://c.example/", "text/plain", 0, ""),
]

SAMPLE_SITE_STATS = "A.example\t1\t3\na.example\t3\t17\nb.example\t1\t16\nc.example\t1\t0\n"
SAMPLE_SITE_STATS_LEGACY = "A.example\t1\t3\na.example\t3\t10\nb.example\t1\t16\nc.example\t1\t0\n"
SAMPLE_TOP_WORDS = ("A.example\t\none\t1\n\na.example\t\nthe\t3\ncat\t2\nant\t1\ncafé\t1\ndog\t1\n\n"
                "b.example\t\n\nc.example\t\n\n")


def record(url, mime, payload: bytes, *, lower_names: bool = False, length: int | None = None,
           extra: list[str] | None = None) -> bytes:
    def name(n):
        return n.lower() if lower_names else n
    lines = ["WARC/1.0", f"{name('WARC-Type')}: conversion"]
    if url is not None:
        lines.append(f"{name('WARC-Target-URI')}: {url}")
    lines.append(f"{name('WARC-Date')}: 2026-09-01T00:00:00Z")
    if mime is not None:
        lines.append(f"{name('Content-Type')}: {mime}")
    lines.extend(extra or [])
    lines.append(f"{name('Content-Length')}: {len(payload) if length is None else length}")
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8") + payload + b"\r\n\r\n"


def write_archive(path: str, records: list[bytes], compression: str = "none") -> None:
    if compression == "gzip-per-record":
        data = b"".join(gzip.compress(r) for r in records)
    elif compression == "gzip-whole-file":
        data = gzip.compress(b"".join(records))
    else:
        data = b"".join(records)
    with open(path, "wb") as fh:
        fh.write(data)


def write_sample_archives(folder: str, compression_a: str = "gzip-per-record", compression_b: str = "none") -> str:
    os.makedirs(folder, exist_ok=True)
    for file, compression in (("a.warc.wet.gz", compression_a), ("b.warc.wet", compression_b)):
        recs = [record(url, mime, payload.encode("utf-8"))
                for f, url, mime, _, payload in SAMPLE_RECORDS if f == file]
        write_archive(os.path.join(folder, file), recs, compression)
    return folder


def read_output(folder: str) -> str:
    """Part files concatenated in name order."""
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    return "".join(open(os.path.join(folder, n), encoding="utf-8").read() for n in names)
