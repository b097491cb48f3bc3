"""Column functions that turn text into tokens.

Two tokenisers exist and they are not interchangeable:

* raw tokens (``tokenize_whitespace``) split on space, tab, LF, CR and form
  feed only, keeping case and punctuation, as the word count job counts them;
* Latin words (``latin_words``) delete Unicode punctuation, lower-case,
  split on ASCII white space (vertical tab included) and keep tokens made
  wholly of Latin-script characters, as the top-words job counts them.

Everything here is a built-in Spark expression, so it runs in the JVM inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate raw tokens: space, tab, LF, CR and form feed.
# Vertical tab, no-break space and other Unicode spaces are token characters.
RAW_TOKEN_SEPARATORS = r"[ \t\n\r\f]+"

# Runs of ASCII white space: space, tab, LF, vertical tab, form feed, CR
# (Java's \s without the Unicode flag).
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]+"

# Unicode general category P (Pc, Pd, Ps, Pe, Pi, Pf, Po).
PUNCTUATION = r"\p{P}"

# A token made wholly of Latin-script characters.  \A and \z anchor the
# whole token: $ would accept a trailing line separator such as U+2028.
LATIN_TOKEN = r"\A\p{IsLatin}+\z"

# A byte order mark opening a text.
LEADING_BOM = "\\A\ufeff"

# Line terminators of a text file: CRLF, CR or LF.
LINE_TERMINATOR = r"\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_bom(text: Column | str) -> Column:
    """Drop a U+FEFF that opens the text."""
    return F.regexp_replace(_col(text), LEADING_BOM, "")


def tokenize_whitespace(text: Column | str) -> Column:
    """Raw tokens: maximal runs of characters other than space, tab, LF, CR
    and form feed.  Case and punctuation are kept; no token is empty."""
    return F.array_remove(F.split(_col(text), RAW_TOKEN_SEPARATORS), "")


def strip_punctuation(text: Column | str) -> Column:
    """Delete every Unicode punctuation character, leaving no space behind."""
    return F.regexp_replace(_col(text), PUNCTUATION, "")


def lowercase(text: Column | str) -> Column:
    """Unicode default full lower-case mapping, independent of locale."""
    return F.lower(_col(text))


def split_whitespace(text: Column | str) -> Column:
    """Split on runs of ASCII white space, vertical tab included, dropping
    empty tokens."""
    return F.array_remove(F.split(_col(text), ASCII_WHITESPACE), "")


def is_latin_token(token: Column | str) -> Column:
    """True when the token is non-empty and wholly of Latin script."""
    return _col(token).rlike(LATIN_TOKEN)


def filter_latin_tokens(tokens: Column | str) -> Column:
    """Keep the tokens of an array that are wholly of Latin script."""
    return F.filter(_col(tokens), is_latin_token)


def latin_word_candidates(text: Column | str) -> Column:
    """Punctuation deleted, lower-cased and split: the tokens that
    ``latin_words`` then filters.  Exploding this array and filtering the rows
    with ``is_latin_token`` keeps the filter inside generated code."""
    return split_whitespace(lowercase(strip_punctuation(text)))


def latin_words(text: Column | str) -> Column:
    """The lower-cased Latin-script words of a text, in order, with repeats."""
    return filter_latin_tokens(latin_word_candidates(text))


def value_counts(values: Column | str) -> Column:
    """(value, count) of each distinct element of an array without nulls,
    sorted by value.  Counting in place needs memory for one row only, where a
    ``groupBy`` over exploded rows holds those of a whole partition."""
    def runs(ordered: Column) -> Column:
        starts = F.transform(ordered, lambda value, i: F.when(
            (i == 0) | (value != F.get(ordered, i - 1)), F.struct(value.alias("value"), i.alias("start"))))
        return F.filter(starts, lambda run: run.isNotNull())

    def counts(ordered: Column, found: Column) -> Column:
        return F.transform(found, lambda run, i: F.struct(
            run["value"].alias("value"),
            (F.coalesce(F.get(found, i + 1)["start"], F.size(ordered)) - run["start"]).cast("bigint").alias("count")))

    # Arrays of one element hold what is used several times, so that it is worked out once.
    ordered = F.array(F.sort_array(_col(values)))
    return F.transform(ordered, lambda o: F.transform(F.array(runs(o)), lambda found: counts(o, found))[0])[0]


def line_count(text: Column | str) -> Column:
    """Number of lines of a text: LF, CR or CRLF end a line, a final line
    without a terminator counts, a terminator at the very end adds none."""
    parts = F.split(_col(text), LINE_TERMINATOR, -1)
    return (F.size(parts) - 1 + F.when(F.element_at(parts, -1) != "", 1).otherwise(0)).cast("bigint")


def text_lines(text: Column | str) -> Column:
    """The lines of a text without their ends (LF, CR or CRLF), empty ones
    included; what follows the last end is a line if it isn't empty."""
    parts = F.split(_col(text), LINE_TERMINATOR, -1)
    return F.slice(parts, 1, F.size(parts) - F.when(F.element_at(parts, -1) == "", 1).otherwise(0))
