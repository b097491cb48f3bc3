"""The codec against the tokenizers library, and its handling of odd rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crawltally.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ALPHABET = " \n\t\r  \x0b\x1c\x85 aaaabcAÉé́İß中文🙂١²'sdtm.,!?$%|<>_0123\x00\x7f​"


@pytest.fixture(scope="module")
def codec():
    with open(FILE, encoding="utf-8") as file:
        return bpe.BytePairCodec(file.read())


def test_ids_and_text_equal_the_library(codec):
    library, rng = Tokenizer.from_file(FILE), random.Random(1)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["x<|endoftext|> y<|endoftext|>", "a" * 5000, "  " * 300 + "b", "the then thenceforth " * 50, "a", "a\0", "a\0b", "\0"]
    texts += ["".join(rng.choices("etaoinsh", k=rng.randint(1, 300))) for _ in range(500)]
    encoded = codec.encode_all(texts)
    for text, ids in zip(texts, encoded, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    assert codec.decode_all(encoded) == [library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False) for ids in encoded]


def test_pieces_get_the_same_ids_together_and_alone(codec):
    rng = random.Random(3)
    pieces = list({"".join(rng.choices("abehrst", k=rng.randint(1, 16))).encode() for _ in range(2000)})
    assert codec._encode_together(pieces, 16) == [codec._encode_long(piece) for piece in pieces]


def test_a_full_cache_changes_nothing(codec, monkeypatch):
    text = ["Several different words, several repeated words and different ones. " * 3]
    before = codec.encode_all(text)
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 0)
    assert codec.encode_all(text) == before


def test_ids_outside_the_vocabulary_are_left_out(codec):
    ids = codec.encode_all(["two words"])[0]
    assert codec.decode_all([np.array([10**6], "<u4").tobytes() + ids, b""]) == ["two words", ""]


def test_odd_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", None), (3, "word " * 30000, "y")], "doc_id long, text string, decoded_size string")
    rows = bpe.decode(bpe.encode(docs, FILE), FILE).collect()
    assert sorted((r.doc_id or 0, len(r.token_ids), r.decoded == (r.text or "")) for r in rows) == [(0, 0, True), (1, 0, True), (1, 0, True), (3, 4 * 30001, True)]
    both = bpe.round_trip(docs, FILE).collect()
    assert sorted(map(str, both)) == sorted(map(str, rows))
    assert bpe.round_trip(docs.limit(0), FILE).count() == 0
    with pytest.raises(ValueError, match="decoded"):
        bpe.decode(bpe.encode(docs.withColumnRenamed("decoded_size", "decoded"), FILE), FILE)
