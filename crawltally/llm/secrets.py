"""Secrets in text: known forms, and strings that look random.

Known forms are assignments to telling names, cloud access keys and long hex
strings.  Other candidates are long runs of letters, digits and the symbols of
encoded data.  A window slides over each; its Shannon entropy follows from
the counts of the character that enters and the one that leaves, so each step
costs the same however long the string is.  What makes a string suspicious
depends on its characters: hex digits reach less entropy than mixed ones.
Strings on an allow-list, such as words, numbers and UUIDs, are never reported.

Everything is built from column functions.  Positions count code points from 0,
and ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms in the order in which they are listed: (kind, pattern, group whose length counts, least length).
ASSIGN = r"""(?:(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
FORMS = [
    ("assign", ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
# A quick test that every text with a reportable match passes.
HINTS = {"assign": r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6}", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Least entropy, in bits a character, of a window of each character class.
LEAST_ENTROPY = [("^[0-9a-fA-F]+$", 3.0), ("^[A-Za-z0-9]+$", 3.6), ("", 3.8)]
ALLOWED = [
    r"^[^0-9]*$",  # words, also joined by hyphens or slashes
    r"^[^A-Za-z]*$",  # numbers, dates, rules
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    # File names, paths, versions: words of two letters or more and numbers, with one symbol between them.
    r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|(?:^|[-_/=+])[A-Za-z](?:[-_/=+]|$)|[-_/=+]{2}))[A-Za-z0-9].*[A-Za-z0-9]$",
]
TOGETHER = 256  # list items added one by one before they go to the whole list
CHUNK = 4096  # characters of text changed at a time
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once: a function of array items
    would evaluate it anew for every item."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _collect(items: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The array ``found`` of the state that ``step`` leads to over ``items``;
    ``start`` is the rest of the state, an int ``at``.

    Every step copies the array it adds to, so items are taken in groups and
    the time for long lists stays in proportion."""
    groups = _let(items, lambda every: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(every) - 1, F.lit(0)) / TOGETHER).cast("int")),
        lambda i: F.slice(every, i * TOGETHER + 1, F.lit(TOGETHER))))
    nothing = F.array().cast(kind)

    def add(state: Column, group: Column) -> Column:
        some = F.aggregate(group, F.struct(state["at"].alias("at"), nothing.alias("found")), step)
        return F.struct(some["at"].alias("at"), F.concat(state["found"], F.array(some["found"])).alias("found"))

    return F.aggregate(groups, F.struct(start.alias("at"), F.array().cast(f"array<{kind}>").alias("found")), add, lambda state: F.flatten(state["found"]))


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Spans of the leftmost non-overlapping matches.  Each extracted string
    runs from the end of one match to the end of the next, so that lengths add
    up to positions."""
    anchored = F.lit(rf"\G(?s:(.*?))(?:{pattern})")
    parts = F.arrays_zip(F.regexp_extract_all(text, anchored, F.lit(0)).alias("all"), F.regexp_extract_all(text, anchored, F.lit(1)).alias("gap"))

    def add(state: Column, part: Column) -> Column:
        start, end = state["at"] + F.length(part["gap"]), state["at"] + F.length(part["all"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.substring(part["all"], F.length(part["gap"]) + 1, F.length(part["all"])).alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return _collect(parts, F.lit(0), add, SPANS)


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start and then kind."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(FORMS):
        # Only an assignment's failing match can hide a later one, so only its matches are tested afterwards.
        exact = pattern if group else pattern[:-1] + f"{{{least - (4 if kind == 'access' else 0)},}}"
        spans = _matches(text, exact, kind, rank)
        if group:
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], pattern, group)) >= least)
        found.append(F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*found))


def _term(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _occurrences(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def random_range(value: Column, least: Column, window: int = WINDOW) -> Column:
    """(first, last): where the windows with at least ``least`` bits begin and
    end within ``value``; first is null if there is none."""
    def slide(state: Column, enters: Column) -> Column:
        i, before = state["next"], state["before"]
        leaves = F.substring(before, 1, 1)
        count = _occurrences(before, enters)
        total = state["total"] + _term(count + 1) - _term(count)
        left = _occurrences(before, leaves) + (leaves == enters).cast("int")
        total = F.when(i >= window, total + _term(left - 1) - _term(left)).otherwise(total)
        high = (i >= window - 1) & (math.log2(window) - total / window >= least)
        return F.struct((i + 1).alias("next"), F.concat(F.when(i >= window, F.substring(before, 2, window)).otherwise(before), enters).alias("before"),
                        total.alias("total"),
                        F.when(high, F.coalesce(state["first"], i - (window - 1))).otherwise(state["first"]).alias("first"),
                        F.when(high, i + 1).otherwise(state["last"]).alias("last"))

    start = F.struct(F.lit(0).alias("next"), F.lit("").alias("before"), F.lit(0.0).alias("total"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), start, slide,
                       lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def _replaced(text: Column, spans: Column, filler: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``filler(width, begins)`` in place of each span: ``begins``
    is false where a span goes on from one before it or from the last chunk.

    A substring is counted from the start of its text, so the text is changed
    in chunks."""
    def clip(state: Column, span: Column) -> Column:
        start, end = F.greatest(state["at"], span["start"]), F.greatest(state["at"], span["end"])
        part = F.struct(start.alias("start"), end.alias("end"), (span["start"] > state["at"]).alias("begins"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(part)).alias("found"))

    apart = _collect(spans, F.lit(-1), clip, "array<struct<start:int,end:int,begins:boolean>>")

    def change(apart: Column, chunk: Column, i: Column) -> Column:
        first, size = i * CHUNK, F.length(chunk)

        def fill(state: Column, span: Column) -> Column:
            start, end = F.greatest(span["start"] - first, F.lit(0)), F.least(span["end"] - first, size)
            gap = F.substring(chunk, state["at"] + 1, start - state["at"])
            return F.struct(end.alias("at"), F.concat(state["out"], gap, filler(end - start, span["begins"] & (span["start"] >= first))).alias("out"))

        inside = F.filter(apart, lambda span: (span["start"] < first + size) & (span["end"] > first))
        return F.aggregate(inside, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), fill,
                           lambda state: F.concat(state["out"], F.substring(chunk, state["at"] + 1, size)))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, F.array_join(_let(apart, lambda known: F.transform(chunks, lambda chunk, i: change(known, chunk, i))), "")).otherwise(text)


def random_spans(text: Column, known: Column, allowed: list[str] = ALLOWED) -> Column:
    """Spans of strings that look random, outside the known spans."""
    spans = _matches(_replaced(text, known, lambda width, begins: F.repeat(F.lit(" "), width)), CANDIDATE, "entropy", len(FORMS))
    for pattern in allowed:
        spans = F.filter(spans, lambda s: ~s["value"].rlike(pattern))

    def narrow(span: Column) -> Column:
        least = F.lit(LEAST_ENTROPY[-1][1])
        for pattern, bits in reversed(LEAST_ENTROPY[:-1]):
            least = F.when(span["value"].rlike(pattern), F.lit(bits)).otherwise(least)
        return F.struct(span.alias("span"), _let(least, lambda bits: random_range(span["value"], bits)).alias("part"))

    narrowed = F.filter(F.transform(spans, narrow), lambda x: x["part"]["first"].isNotNull())
    moved = F.transform(narrowed, lambda x: F.struct(
        (x["span"]["start"] + x["part"]["first"]).alias("start"), x["span"]["rank"].alias("rank"), x["span"]["kind"].alias("kind"),
        (x["span"]["start"] + x["part"]["last"]).alias("end"),
        F.substring(x["span"]["value"], x["part"]["first"] + 1, x["part"]["last"] - x["part"]["first"]).alias("value")))
    # Only runs with a letter and a digit within reach of each other get past the allow-list.
    return F.when(text.rlike(CANDIDATE), moved).otherwise(F.array().cast(SPANS))


def scan_secrets(docs: DataFrame, text: str = "text", allowed: list[str] = ALLOWED) -> DataFrame:
    """``docs`` with two more columns, arrays of (start, rank, kind, end,
    value): ``known_secrets`` and ``secrets``, which adds random strings.

    Null and empty texts have none.  Every row is kept; existing columns of
    those names raise ValueError.
    """
    if taken := {"known_secrets", "secrets"} & set(docs.columns):
        raise ValueError(f"the table already has columns {sorted(taken)}; rename them")
    value = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("known_secrets", known_spans(value))
    return found.withColumn("secrets", F.array_sort(F.concat("known_secrets", random_spans(value, F.col("known_secrets"), allowed))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each span, touching spans as one."""
    return _replaced(text, spans, lambda width, begins: F.when(begins, mark).otherwise(""))
