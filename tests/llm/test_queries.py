"""The columns of whole-table queries against plain Python and the tokenizers
library."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crawltally.llm import queries


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(tables):
    rows = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_token_round_trip(spark, tables, texts):
    library = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    wanted = {}
    for key, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        wanted[key] = (key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert {r.doc_id: tuple(r) for r in queries.token_round_trip(spark, tables).collect()} == wanted


def test_token_store(spark, tables, texts):
    library, start, wanted = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json")), 0, {}
    for key in sorted(texts):
        ids = [*library.encode(texts[key], add_special_tokens=False).ids, 1]
        wanted[key] = (key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r) for r in queries.token_store(spark, tables).collect()} == wanted


def test_secret_scan(spark, tables, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in queries.secret_scan(spark, tables).collect():
        text = texts[r.doc_id]
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds, listed = Counter(s[2] for s in spans), [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_line_cleaning(spark, tables, texts):
    for r in queries.line_cleaning(spark, tables).collect():
        text, words = texts[r.doc_id], words_of(texts[r.doc_id])
        lines, windows = [x for x in text.split("\n") if words_of(x)], [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {j for i, window in enumerate(windows) if counts[window] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_source_mix_sizes(spark, tables, texts):
    rows = {r.doc_id: r for r in queries.source_mix(spark, tables).collect()}
    assert {key: r["size"] for key, r in rows.items()} == {key: len(words_of(text)) for key, text in texts.items()}
    assert all(r.taken <= 3 * r["size"] for r in rows.values())


def test_held_out_languages(spark, tables, texts):
    lang = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    rows = queries.language_ids(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {key: zlib.crc32(str(key).encode()) % 4 == 2 for key in texts}
    judged = [r.lang_pred == lang[r.doc_id] for r in rows if r.held_out and lang[r.doc_id] and texts[r.doc_id]]
    assert sum(judged) >= 0.95 * len(judged)
