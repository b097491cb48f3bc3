"""Line-first cleaning of web text.

Each line is judged on its own: symbol noise, navigation menus and boilerplate
phrases are removed before the document is judged, so that a good article
isn't lost for its page's menu.  A document is then rejected when too much of
it was removed, or when it is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.llm.words import rows_of

MOST_LOST = 0.5  # share of a document's words that may be removed
SEPARATORS = {b"|", b"/", b">", b"*", "›".encode(), "»".encode(), "·".encode(), "•".encode()}
SYMBOL_RUN = re.compile(r"[^\w\s.]{2,}|[#$%&*<>=~^{}\\]+")
# Phrases of notices and menus, in the languages of the web pages we meet most.
BOILERPLATE = re.compile(
    r"lorem ipsum|enable javascript|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)"
    r"|all rights reserved|sign up for our newsletter|share on (facebook|twitter)|(copyright|©|\(c\)) *(©|\(c\))? *(19|20)\d\d"
    r"|log in or register|^\W*(read more|mehr lesen|lire la suite|leer más)\W*$"
    r"|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados|datenschutzerklärung|politique de confidentialité|política de privacidad",
    re.IGNORECASE)
NOTICE_WORDS = 25  # a phrase removes lines or sentences of up to so many words
SENTENCE_END = re.compile(r"(?<=[.!?])(?=\s)")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def clean_line(line: bytes) -> bytes | None:
    """The line without boilerplate; None if nothing is left, or if it is noise
    or navigation.

    An article can mention a privacy policy, so a phrase removes a short line
    but only its own sentence of a longer one."""
    words, text = line.split(), line.decode("utf-8", "replace")
    if not words:
        return line
    separators = sum(word in SEPARATORS for word in words)
    if separators >= 2 and 5 * separators >= len(words):
        return None  # a menu: short entries between separators
    if len(words) >= 3 and 10 * len(SYMBOL_RUN.findall(text)) > 3 * len(words):
        return None  # punctuation noise: every few words carry symbols
    if not BOILERPLATE.search(text):
        return line
    if len(words) <= NOTICE_WORDS:
        return None
    kept = [x for x in SENTENCE_END.split(text) if len(x.split()) > NOTICE_WORDS or not BOILERPLATE.search(x)]
    return "".join(kept).strip().encode() or None


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, covered = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def judge(text: bytes, most_lost: float = MOST_LOST) -> tuple:
    """The counts of ``COUNTS``, base_failed, kept and the cleaned text."""
    words, lines = text.split(), text.split(b"\n")
    seen, repeated_lines = set(), 0
    for line in lines:
        if line in seen:
            repeated_lines += 1
        elif line.split(None, 1):
            seen.add(line)
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    cleaned = b"\n".join(line for line in map(clean_line, lines) if line is not None)
    kept = not failed and len(cleaned.split()) >= (1 - most_lost) * len(words)
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), symbols, repeated_lines, repeats,
            failed, kept, cleaned.decode("utf-8", "replace"))


def clean_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", most_lost: float = MOST_LOST) -> DataFrame:
    """One row for each row of ``docs``: its key, counts over the whole
    original text, the verdict and the text without its failing lines.

    A null text counts as empty; texts under 50 words fail.  Repeated rows and
    keys are judged one by one, and a null key stays null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in rows_of(batches):
            judged = zip(*(judge(value or b"", most_lost) for value in texts), strict=True)
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), *map(pa.array, judged, kinds)],
                ["key", *COUNTS, "base_failed", "kept", "cleaned"])

    kind = docs.schema[key].dataType
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return (docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(run, f"key string, {counts}, base_failed boolean, kept boolean, cleaned string")
            .withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key))
