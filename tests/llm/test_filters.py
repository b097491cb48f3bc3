"""Quality sampling and line rules."""

import random

from crawltally.llm.line_rules import clean_line, clean_lines, repeated_words
from crawltally.llm.resample import importance_sample, kth_largest


def test_resampling_keeps_good_text_and_drops_noise(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    good = [" ".join(rng.choices(words, k=rng.randint(30, 200))) + "." for _ in range(300)]
    noise = [" ".join(w + "%%%" for w in rng.choices(words, k=80)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + noise)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(i, 0) for i in range(300, 320)], "doc_id long, quality int")
    kept = {r.doc_id for r in importance_sample(docs, labels).collect()}
    # The labels of documents from 150 on and from 320 on were held out.
    assert len(kept & set(range(150, 300))) >= 147 and len(kept & set(range(320, 340))) <= 1
    assert kept == {r.doc_id for r in importance_sample(docs.repartition(7), labels).collect()}
    assert importance_sample(docs, labels, k=25).count() == 25


def test_resampling_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "", 0), (3, "a b " * 50000, 0), (None, "x", 0)], "doc_id long, text string, log_weight int")
    labels = spark.createDataFrame([(3, 1), (None, 1), (2, None)], "doc_id long, quality int")
    assert {r.doc_id for r in importance_sample(docs, labels).collect()} == {1, 2, 3}
    assert {r.doc_id for r in importance_sample(docs, labels.limit(0)).collect()} == {1, 2, 3}
    assert importance_sample(docs.limit(0), labels).count() == 0


def test_kth_largest_with_ties(spark):
    values = [float(i % 97) for i in range(5000)] + [1e9, -1e9]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 2, 60, 2500, 5002):
        assert kth_largest(table, "x", k, bins=8, few=10) == sorted(values, reverse=True)[k - 1]


def test_lines_are_judged_one_by_one():
    for line in ("A plain sentence, with a comma and an end.", "", "Über uns: Geschichte"):
        assert clean_line(line.encode()) == line.encode()
    for line in ("Home | News | Sport | Contact", "buy### now$$$ cheap%%% pills&&&", "Please enable JavaScript to view this page.",
                 "Copyright 2024 Example Inc", "© 2019 Example", "Log in or register to post comments", "Read more »", "Alle Rechte vorbehalten"):
        assert clean_line(line.encode()) is None, line


def test_a_phrase_in_a_long_line_removes_its_sentence_only(spark):
    article = " ".join(f"Part {i} tells{i} what{i} happened in{i} town {i * 7} that{i} year." for i in range(45))
    line = f"{article} See our privacy policy. {article}"
    assert clean_line(line.encode()).decode() == f"{article} {article}"
    mention = article.replace("town 70 that10", "town 70 under its privacy policy that " + "and so on " * 9)
    assert clean_line(mention.encode()) == mention.encode()
    docs = spark.createDataFrame([(1, article + " It changed the privacy policy of the town.")], "doc_id long, text string")
    assert clean_lines(docs).first().kept


def test_repeated_words_are_those_in_windows_found_twice():
    assert repeated_words(b"a b c x a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert repeated_words(b"a b".split()) == 0


def test_documents_losing_too_much_are_rejected(spark):
    prose = "\n".join(f"Sentence number {i} says something about topic {i * 7}." for i in range(12))
    menu = "\n".join(f"Home{i} | News{i} | Sport{i} | Shop{i}" for i in range(12))
    rows = [(1, prose), (2, prose + "\n" + menu.split("\n")[0]), (3, menu), (4, None), (5, "short text"), (5, "short text"), (None, "a b c " * 40000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, kept int")
    got = clean_lines(docs)
    assert sorted((r.doc_id or 0, r.base_failed, r.kept) for r in got.collect()) == [
        (0, True, False), (1, False, True), (2, False, True), (3, False, False), (4, True, False), (5, True, False), (5, True, False)]
    assert "|" not in got.where("doc_id = 2").first().cleaned
    assert clean_lines(docs.limit(0)).count() == 0
