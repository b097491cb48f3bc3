"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawltally import functions as fn

# Made-up texts and URLs for the tests.
# (text, raw tokens, Latin words)
TOKENS = [
    ("Hello, WORLD! hello", ["Hello,", "WORLD!", "hello"], ["hello", "world", "hello"]),
    ("don't foo_bar end.Start", ["don't", "foo_bar", "end.Start"], ["dont", "foobar", "endstart"]),
    ("abc123 a+b cost$ a&b", ["abc123", "a+b", "cost$", "a&b"], ["ab"]),
    ("Café Straße ¿qué?", ["Café", "Straße", "¿qué?"], ["café", "straße", "qué"]),
    ("cafe\u0301", ["cafe\u0301"], []),
    ("привет 中文 abcд ok", ["привет", "中文", "abcд", "ok"], ["ok"]),
    ("a\u00a0b c", ["a\u00a0b", "c"], ["c"]),
    ("a\u000bb", ["a\u000bb"], ["a", "b"]),
    ("a\fb", ["a", "b"], ["a", "b"]),
    ("abc\u2028 x", ["abc\u2028", "x"], ["x"]),
    ("İstanbul", ["İstanbul"], []),
    ("  ", [], []),
    ("", [], []),
    ("e-mail x\r\ny\rz\tw", ["e-mail", "x", "y", "z", "w"], ["email", "x", "y", "z", "w"]),
]

# (url, host)
URLS = [
    ("https://A.Example:8443/x?q=1#f", "A.Example"),
    ("http://u:p@a.example/", "a.example"),
    ("http://a.example?q=a@b", "a.example"),
    ("http://my_site.example/", "my_site.example"),
    ("http://a.example/a b", "a.example"),
    ("http://a.example/100%", "a.example"),
    ("http://bücher.example/", "bücher.example"),
    ("http://[::1]:80/", "[::1]"),
    ("file:///tmp/x", ""),
    ("foo://a.example/", "a.example"),
    ("HTTP://WWW.X.example/p", "WWW.X.example"),
    ("http://10.0.0.1:8080/", "10.0.0.1"),
    ("a.example/x", None),
    ("//a.example/x", None),
    ("dns:a.example", None),
    ("", None),
    (None, None),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKENS], "text string")
    got = df.select(fn.tokenize_whitespace("text").alias("raw"), fn.latin_words("text").alias("latin")).collect()
    for (text, raw, latin), row in zip(TOKENS, got):
        assert row.raw == raw, text
        assert row.latin == latin, text


def test_tokenizers_on_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    row = df.select(fn.tokenize_whitespace("text").alias("a"), fn.latin_words("text").alias("b")).first()
    assert row.a is None and row.b is None


def test_url_host(spark):
    df = spark.createDataFrame(URLS, "url string, expected string")
    for row in df.select("url", "expected", fn.url_host("url").alias("host")).collect():
        assert row.host == row.expected, row.url


def test_payload_text_replaces_maximal_subparts(spark):
    samples = [bytes([0x61, 0xFF, 0x62]), b"", b"\xed\xa0\x80x\xf4\x90\x80\x80\xc0\xaf",
               "ok \u00a0\ufeff\r\x00".encode(), bytes([0xE2, 0x82, 0x63, 0xF0, 0x9F, 0x98, 0xC3])]
    df = spark.createDataFrame([(bytearray(b),) for b in samples], "p binary")
    got = [r.t for r in df.select(fn.payload_text("p").alias("t")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in samples]
    assert got[0] == "a�b"


def test_strip_punctuation_and_lowercase(spark):
    rows = [("Don't stop—end.Start «quoted» $5 +1 a|b ~x `y`",), ("ΟΔΟΣ Σ İI É",), ("",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(fn.strip_punctuation("t").alias("s"), fn.lowercase("t").alias("l")).collect()
    assert out[0].s == "Dont stopendStart quoted $5 +1 a|b ~x `y`"
    # Python's str.lower applies Unicode's full default mapping, Final_Sigma included.
    assert [r.l for r in out] == [r[0].lower() for r in rows]
    assert out[1].l == "οδος σ i\u0307i é"


def test_split_whitespace_and_filter(spark):
    df = spark.createDataFrame([(" a\x0bb\u00a0c  d\u2028 ",)], "t string")
    row = df.select(fn.split_whitespace("t").alias("s")).first()
    assert row.s == ["a", "b\u00a0c", "d\u2028"]
    row = df.select(fn.filter_latin_tokens(F.array(F.lit("HELLO"), F.lit("Hello,"), F.lit("café"),
                                                    F.lit("abc123"), F.lit("�"))).alias("f")).first()
    assert row.f == ["HELLO", "café"]


@pytest.mark.parametrize("text,lines", [
    ("", 0), ("a", 1), ("a\n", 1), ("a\r\nb", 2), ("a\rb\r", 2), ("\n\n", 2), ("a\n\nb", 3), ("\r\n", 1),
])
def test_line_count(spark, text, lines):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fn.line_count("t").alias("n")).first().n == lines


def test_drop_bom_only_at_start(spark):
    df = spark.createDataFrame([("\ufeffa \ufeffb",)], "t string")
    assert df.select(fn.drop_bom("t").alias("t")).first().t == "a \ufeffb"


def test_value_counts(spark):
    lists = [["b", "a", "b", "", "B", "b"], ["x"], [], None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, x array<string>").orderBy("i")
    found = [r.n and [tuple(v) for v in r.n] for r in rows.select(fn.value_counts("x").alias("n")).collect()]
    assert found == [[("", 1), ("B", 1), ("a", 1), ("b", 3)], [("x", 1)], [], None]
