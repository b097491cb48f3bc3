"""The tokenisers against plain-Python versions of the same rules, on
random made-up strings full of separators, punctuation, symbols, scripts,
combining marks and case-mapping corner cases."""

from __future__ import annotations

import unicodedata

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crawltally import functions as fn

# Characters whose Unicode properties have been stable for many versions:
# ASCII, separators, Latin letters with and without accents, punctuation of
# several kinds, symbols, digits, Cyrillic, Greek (with sigma), CJK, a
# combining accent, U+FFFD and dotted capital I.
ALPHABET = list("aZé É ßŞĳ'-.,;:!?¿¡\"()[]{}«»…—_$+<=>^|~`€©0179жЖδΣσς中文") + [
    " ", "\t", "\n", "\r", "\x0b", "\x0c", "\u00a0", "\u2028", "\u2003",
    "\u0301", "�", "İ", "’", "·"]

TEXTS = st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join)
LATIN = regex.compile(r"\A\p{Script=Latin}+\Z")


def raw_tokens(text: str) -> list[str]:
    return [t for t in regex.split(r"[ \t\n\r\f]+", text) if t]


def strip_punctuation(text: str) -> str:
    return "".join(c for c in text if not unicodedata.category(c).startswith("P"))


def latin_words(text: str) -> list[str]:
    tokens = [t for t in regex.split(r"[ \t\n\x0b\f\r]+", strip_punctuation(text).lower()) if t]
    return [t for t in tokens if LATIN.match(t)]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_tokenizers_match_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", fn.tokenize_whitespace("t").alias("raw"), fn.strip_punctuation("t").alias("s"),
                     fn.latin_words("t").alias("latin")).orderBy("i").collect()
    for text, row in zip(texts, rows):
        assert row.raw == raw_tokens(text), repr(text)
        assert row.s == strip_punctuation(text), repr(text)
        assert row.latin == latin_words(text), repr(text)
