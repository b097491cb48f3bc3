"""Letter profiles against plain counts, and languages told apart."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawltally.llm import languages

WORDS = {
    "en": "the of and to in that is was for with his they be at one have this from had not word but what some we can out other were all there when".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei über".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se avec ce être sont il cette mais comme où été".split(),
}


def made_up(rng, lang, words):
    return " ".join(rng.choices(WORDS[lang], k=words)).capitalize() + "."


def plain_groups(text):
    """Groups of one to three letters by how often they occur."""
    text = "".join(c.lower()[0] if c.isalpha() else " " for c in f" {text} ")
    text = " " + " ".join(text.split()) + " "
    every = [text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]
    return Counter(g for g in every if g != " " and not (len(g) == 3 and g[1] == " "))


def packed(group):
    return sum(ord(c) << 21 * i for i, c in enumerate(reversed(group)))


@pytest.mark.parametrize("size", [7, languages.SLICE])
def test_groups_equal_plain_counts(monkeypatch, size):
    monkeypatch.setattr(languages, "SLICE", size)
    table = languages.letter_table()
    for text in ("Hello,  wörld: a b\n cc?", "x", "İstanbul 𐐀 ΑΣ", "aaaa aaaa"):
        groups, counts = languages.letter_groups(text, table)
        assert dict(zip(groups.tolist(), counts.tolist(), strict=True)) == {packed(g): n for g, n in plain_groups(text).items()}
    assert languages.letter_groups(" 12 ?!\n", table) is None and languages.letter_groups("", table) is None


def test_profiles_rank_by_frequency_over_all_texts(spark):
    rng = random.Random(1)
    rows = [(lang, made_up(rng, lang, 30)) for lang in WORDS for _ in range(20)] + [(None, "x"), ("en", None), ("en", "...")]
    got = languages.profiles(spark.createDataFrame(rows, "lang string, text string").repartition(3), size=50).collect()
    for lang in WORDS:
        counts = sum((plain_groups(text) for name, text in rows if name == lang and text), Counter())
        wanted = sorted(map(packed, counts), key=lambda g, n={packed(g): n for g, n in counts.items()}: (-n[g], g))[:50]
        assert [r.letters for r in sorted(got, key=lambda r: r.rank) if r.lang == lang] == wanted


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([*WORDS]), rng.choice([6, 20, 200])) for i in range(600)]
    docs = spark.createDataFrame([(i, lang, made_up(rng, lang, n)) for i, lang, n in rows], "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in languages.identify(docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")).collect()}
    assert len(got) == 300 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == lang for i, lang, _ in rows if i in got) >= 0.95 * 300


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "12 - 34"), (4, "the of and"), (4, "the of and"), (None, "der die das"), (6, "the of and that " * 100_000), (7, "中文")]
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id long, text string, lang_pred string, score double")
    labelled = spark.createDataFrame([(lang, " ".join(words)) for lang, words in WORDS.items()], "lang string, text string")
    got = sorted((r.doc_id or 0, r.lang_pred) for r in languages.identify(docs, labelled).collect())
    assert got[:-1] == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (6, "en")] and got[-1][1] in WORDS
    assert languages.identify(docs.limit(0), labelled).count() == 0
    assert {r.lang_pred for r in languages.identify(docs, labelled.where(F.lit(False))).collect()} == {"und"}
