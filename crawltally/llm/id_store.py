"""Token ids on disk, with keyed access to every document.

A store is a folder of shards in ascending key order.  Each shard is a file of
raw ids, one document after the other, and an index file.  The index holds a
minimal perfect hash of the shard's keys: it gives every key a slot of its own
without storing keys, and the slot holds a fingerprint that exposes foreign
keys and the document's number, whose id range stands in a table of ends.
Finding a document reads one slot, however many the shard has.
"""

from __future__ import annotations

import io
import json
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, compress, count, pairwise, repeat
from typing import TYPE_CHECKING
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawltally.llm.bpe import byte_letters
from crawltally.llm.words import mix, rows_of

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SHARD_BYTES = 1 << 26  # text in each shard, on average
WORDS_CACHED = 1 << 20  # entries of a worker's word cache; a full cache starts anew
PLAIN = re.compile(rb"((?:[0-9A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([^0-9A-Za-z'\x80-\xff]*)")  # letters (to U+00FF) and digits, then symbols
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")  # the small ones of these letters
SPELLING = {byte: letter for letter, byte in byte_letters().items()}


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys.  On each level, keys
    that are alone in their place stay; the others go on to the next."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits, dtype=np.int64) for bits in levels]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls.places(keys, len(levels), size)
            levels.append(np.bincount(at, minlength=size) == 1)
            keys = keys[~levels[-1][at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, from 0; a foreign key gets any slot or -1."""
        out, open_, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = self.places(keys[open_], level, len(bits))
            hit = bits[at]
            out[open_[hit]] = before + ranks[at[hit]] - 1
            open_, before = open_[~hit], before + int(ranks[-1])
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(mix(keys) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" in uri:
        return fs.FileSystem.from_uri(quote(uri, safe=":/%@"))
    return fs.LocalFileSystem(), uri.removeprefix("file:")


def _index(keys: np.ndarray, ends: np.ndarray) -> bytes:
    """Index of documents in ascending key order; a repeated key's slot names
    its first document."""
    distinct, first = np.unique(keys, return_index=True)
    hashing = PerfectHash.build(distinct.view(np.uint64))
    slots = hashing.slots(distinct.view(np.uint64))
    marks, numbers = np.empty(len(slots), np.uint32), np.empty(len(slots), np.int64)
    marks[slots], numbers[slots] = fingerprints(distinct.view(np.uint64)), first
    out = io.BytesIO()
    np.savez(out, keys=keys, ends=ends, marks=marks, numbers=numbers, sizes=np.array([len(x) for x in hashing.levels], np.int64),
             bits=np.packbits(np.concatenate(hashing.levels)) if len(keys) else np.empty(0, np.uint8))
    return out.getvalue()


class Shard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        self.fs, root = _folder(folder)
        with self.fs.open_input_file(f"{root}/{name}.index") as file:
            parts = np.load(io.BytesIO(file.readall()))
            self.keys, self.ends, self.marks, self.numbers = (parts[x] for x in ("keys", "ends", "marks", "numbers"))
            sizes = parts["sizes"]
            bits = np.unpackbits(parts["bits"], count=int(sizes.sum())).astype(bool)
        self.hashing = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])
        self.payload, self.id_bytes = self.fs.open_input_file(f"{root}/{name}.ids"), id_bytes

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's first document, -1 if it isn't there."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slots = self.hashing.slots(keys)
        if not len(self.marks):
            return slots
        return np.where((slots >= 0) & (self.marks[slots] == fingerprints(keys)), self.numbers[slots], -1)

    def read(self, number: int) -> tuple[int, bytes]:
        """Where a document starts, in ids, and its ids as 32-bit integers."""
        start, end = int(self.ends[number - 1]) if number else 0, int(self.ends[number])
        self.payload.seek(start * self.id_bytes)
        return start, np.frombuffer(self.payload.read((end - start) * self.id_bytes), f"<u{self.id_bytes}").astype("<u4").tobytes()

    def copies(self, number: int) -> range:
        """The documents that share a key with the first of them."""
        return range(number, int(np.searchsorted(self.keys, self.keys[number], "right")))


def _spell(word: bytes) -> str:
    """A word in the letters that stand for its bytes in a byte-level vocabulary."""
    return word.decode() if word.isascii() else word.decode("latin-1").translate(SPELLING)


def _takes_letters_whole(tokenizer: Tokenizer) -> bool:
    """Whether a run of small letters reaches the tokenizer's model unchanged and in one piece."""
    run = bytes(range(97, 123)) + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7).encode()
    text = run.decode()
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(text) if tokenizer.pre_tokenizer else []
    added = (token.content.lower().encode() for token in tokenizer.get_added_tokens_decoder().values())
    return [piece for piece, _ in pieces] == [_spell(run)] and not any(map(LETTERS.fullmatch, added))


def word_encoder(spec: str, id_type: str) -> Callable[[list[bytes]], list[bytes]]:
    """texts -> ids, encoding each distinct word once.  For tokenizers that
    drop white space, ignore case and never join symbols to letters or
    digits: a word's ids then don't depend on its neighbours or capitals, and
    symbols at its end have their own.

    Where normalising and splitting leave a word of small letters as it is, it
    goes straight to the tokenizer's model, which takes a sixth of the time."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer
    tokenizer, known = Tokenizer.from_str(spec), {}
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, direct, id_bytes = tokenizer.model, _takes_letters_whole(tokenizer), np.dtype(id_type).itemsize

    def learn(words: set[bytes]) -> None:
        joined = {}
        for word in words:
            if plain := PLAIN.fullmatch(word):
                stem, tail = plain.groups()
                joined[word] = stem.lower() if stem.isascii() else stem.decode().lower().encode(), tail
        parts = words.difference(joined).union(*joined.values()).difference(known)
        parts.discard(b"")
        whole = [part for part in parts if LETTERS.fullmatch(part)] if direct else []
        others = [*parts.difference(whole)]
        found = [[token.id for token in model.tokenize(_spell(part))] for part in whole]
        found += [x.ids for x in tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in others], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), id_type).tobytes()
        ends = [0, *accumulate(id_bytes * len(x) for x in found)]
        known.update(zip(chain(whole, others), (ids[start:end] for start, end in pairwise(ends)), strict=True))
        for word, (stem, tail) in joined.items():
            known[word] = known[stem] + known[tail] if tail else known[stem]

    def encode(texts: list[bytes]) -> list[bytes]:
        if len(known) > WORDS_CACHED:
            known.clear()
        split = [text.split() for text in texts]
        ids = [[*map(known.get, words)] for words in split]
        new = [[*compress(count(), map(operator.is_, parts, repeat(None)))] for parts in ids]
        learn({words[i] for words, places in zip(split, new, strict=True) for i in places})
        for parts, words, places in zip(ids, split, new, strict=True):
            for i in places:
                parts[i] = known[words[i]]
        return [*map(b"".join, ids)]

    return encode


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode every text and write the store to ``folder``; returns its list
    of shards, which is also stored there.

    The tokenizer must suit ``word_encoder``.  A null text is empty; every document
    ends with ``end_id``.  Keys are 64-bit integers: rows without one are left
    out, and rows that share a key follow each other, found together.

    A task that is repeated writes files under new names, and only those of
    the attempt that Spark counts are listed.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    config = json.loads(spec)
    most = max([end_id, *config["model"]["vocab"].values(), *(t["id"] for t in config.get("added_tokens") or [])])
    id_bytes = 2 if most < 1 << 16 else 4
    # A worker holds its copy from task to task, and with it the words it has met.
    shipped = spark.sparkContext.broadcast({"spec": spec})
    opened, root = _folder(folder)
    opened.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, keys, ends, at = f"shard-{uuid.uuid4().hex}", [], [], 0
        held, end = shipped.value, end_id.to_bytes(id_bytes, "little")
        encode = held["encode"] = held.get("encode") or word_encoder(held["spec"], f"<u{id_bytes}")
        to, place = _folder(folder)
        with to.open_output_stream(f"{place}/{name}.ids") as payload:
            for some, texts in rows_of(batches):
                ids = encode([value or b"" for value in texts])
                ends.append(at + np.cumsum([len(x) // id_bytes + 1 for x in ids]))
                at = int(ends[-1][-1])
                payload.write(end.join([*ids, b""]))
                keys += some
        with to.open_output_stream(f"{place}/{name}.index") as index:
            index.write(_index(np.array(keys, np.int64), np.concatenate([np.empty(0, np.int64), *ends])))
        if keys:
            yield pa.RecordBatch.from_pylist([{"shard": name, "first_key": keys[0], "last_key": keys[-1], "documents": len(keys), "ids": at, "id_bytes": id_bytes}])

    shards = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // shard_bytes + 1
    rows = (docs.where(F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
            .repartitionByRange(shards, "key").sortWithinPartitions("key", "text"))
    rows.mapInArrow(run, "shard string, first_key long, last_key long, documents long, ids long, id_bytes long").write.parquet(f"{folder}/shards")
    return open_store(spark, folder)


def open_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store's shards in key order, each with the ids before it."""
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/shards")
            .withColumn("ids_before", F.coalesce(F.sum("ids").over(before), F.lit(0))))


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, token_ids) of every document, each fetched by its key:
    ``start`` counts the ids of all documents before it, ``token_ids`` holds
    little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, id_bytes, before in (row for part in rows_of(batches) for row in zip(*part, strict=True)):
            shard = Shard(folder, name, id_bytes)
            keys = np.unique(shard.keys)
            for some in np.array_split(keys, len(keys) // 256 + 1):
                found = [(key, *shard.read(n)) for key, first in zip(some.tolist(), shard.find(some).tolist(), strict=True) for n in shard.copies(first)]
                yield pa.RecordBatch.from_pylist(
                    [{"key": key, "start": before + start, "token_ids": ids} for key, start, ids in found],
                    pa.schema({"key": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}))

    shards = open_store(spark, folder).select("shard", "id_bytes", "ids_before")
    # With a stated number of partitions Spark doesn't merge these few rows into one task.
    return shards.repartition(max(1, shards.count()), "shard").mapInArrow(run, "key long, start long, token_ids binary")


def fetch(spark: SparkSession, folder: str, keys: list[int]) -> dict[int, list[bytes]]:
    """The ids of each document with one of a few keys; absent keys are left
    out."""
    out = {}
    for shard in open_store(spark, folder).where(" or ".join(f"{int(k)} between first_key and last_key" for k in keys) or "false").collect():
        opened = Shard(folder, shard.shard, shard.id_bytes)
        for key, first in zip(keys, opened.find(np.array(keys)).tolist(), strict=True):
            if first >= 0:
                out[key] = [opened.read(n)[1] for n in opened.copies(first)]
    return out
