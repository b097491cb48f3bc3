"""Nearest neighbours against brute force, and token stores as round trips."""

import os
import tempfile
import zlib

import numpy as np
import tokenizers
from tokenizers import Tokenizer

from crawltally.llm import id_store
from crawltally.llm.neighbours import nearest, parts_for, visits_for

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def brute_force(x, ids, query, k):
    scores = (x * x[query]).sum(1)
    scores[query] = -np.inf
    return [int(ids[i]) for i in np.lexsort((ids, -scores))[:k]]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    x = (rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 24))) * rng.uniform(0.5, 2, (4000, 1))
    x[100:700] = x[100]  # a vector with many copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table, table.where("vec_id % 40 = 0"), k=10).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.id
    hits = [len(set(got[q].values()) & set(brute_force(x, np.arange(4000), q, 10))) for q in range(0, 4000, 40)]
    assert sum(hits) >= 0.9 * 10 * len(hits)
    assert [got[120][r] for r in range(1, 11)] == brute_force(x, np.arange(4000), 120, 10)


def test_odd_vectors_take_no_part(spark):
    good = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0])]
    odd = [(4, None), (5, []), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [float("inf"), 1.0]), (10, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 0) for r in good + odd], "vec_id long, embedding array<double>, part int")
    got = sorted((r.query_id, r.rank, r.id, r.score) for r in nearest(table, table, k=5).collect())
    assert got == [(1, 1, 2, 2.0), (1, 2, 3, 1.0), (2, 1, 1, 2.0), (2, 2, 3, 2.0), (3, 1, 2, 2.0), (3, 2, 1, 1.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64))
    hashing = id_store.PerfectHash.build(keys)
    assert sorted(hashing.slots(keys).tolist()) == list(range(len(keys)))


def test_store_returns_every_document_by_key(spark):
    texts = ["Hello, WORLD!", None, "", "ﬁ é́ x y <|endoftext|> z", "word " * 20000, "\x1c a\tb", "The end.\" it's Don't... a'; B2b,&& 'x' $$$ ``\x01 éa.b."]
    rows = [(10 * i - 20, texts[i % len(texts)], 1) for i in range(60)] + [(0, "copy", 1), (None, "lost", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    folder = tempfile.mkdtemp() + "/store"
    id_store.write_store(docs, folder, FILE, end_id=1, shard_bytes=200_000)
    assert id_store.open_store(spark, folder).count() > 1
    library, at = Tokenizer.from_file(FILE), 0
    wanted = []
    for key, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], (r[1] or "").encode())):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        wanted.append((key, at, zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    got = sorted((r.key, r.start, zlib.crc32(r.token_ids)) for r in id_store.read_store(spark, folder).collect())
    assert got == wanted
    found = id_store.fetch(spark, folder, [0, 10, 11])
    assert {key: len(copies) for key, copies in found.items()} == {0: 2, 10: 1}
    id_store.write_store(docs.limit(0), folder + "2", FILE, end_id=1)
    assert id_store.read_store(spark, folder + "2").count() == 0


def test_parts_grow_with_the_table_and_visits_with_the_wanted_recall():
    assert [parts_for(n, 9000) for n in (700, 30_000, 50_000, 200_000, 10**10)] == [32, 32, 64, 128, 256]
    assert parts_for(10**10, 700) == 32
    home = np.array([0, 1, 2, 2])
    chances = np.array([[0.7, 0.2, 0.1], [0.1, 0.2, 0.7]])
    near = np.array([[0, 1], [3, 2]])  # found by the first, second, first and first visit
    assert [visits_for(near, home, chances, share) for share in (0.5, 0.75, 1.0)] == [1, 2, 2]


def test_plain_words_go_straight_to_the_model(monkeypatch):
    """Made-up words.  Ids are those of the whole text, and only words that need
    normalising or splitting take the tokenizer's slower way."""
    with open(FILE, encoding="utf-8") as file:
        spec = file.read()
    library, slower = Tokenizer.from_str(spec), []

    class Watched:
        @staticmethod
        def from_str(text):
            return Watched()

        def __getattr__(self, name):
            return getattr(library, name)

        def encode_batch_fast(self, texts, **options):
            slower.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Watched)
    texts = ["Grail, ÉTÉ été!! straße ÿŸ", "don't abc12 çà×b µm cafe\u0301 x<|endoftext|>y \u0130x a\x1fb", ""]
    got = id_store.word_encoder(spec, "<u2")([text.encode() for text in texts])
    assert got == [np.array(library.encode(text, add_special_tokens=False).ids, "<u2").tobytes() for text in texts]
    assert not {"grail", "été", "straße"}.intersection(slower)
    assert {",", "!!", "don't", "abc12"} <= set(slower)
