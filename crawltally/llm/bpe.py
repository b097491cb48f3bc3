"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a piece of text is the only token sequence in which every
neighbouring pair is itself encoded as that pair.  So each prefix has exactly
one possible last token: one that ends there and is compatible with the last
token of the prefix before it.  A prefix automaton (Aho-Corasick) of the
vocabulary lists the tokens that end at each position: its state is the longest
text read so far that begins some token.  The encoder stores the last token of
every prefix and follows the back-pointers from the end.

Two tokens are compatible when no merge rule would have joined symbols across
their border while both tokens were still being built up.

New pieces are encoded many at a time: a step reads the next byte of all of
them, and prefixes that several pieces share are worked out once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CACHE_ENTRIES = 1 << 19  # pieces remembered by a worker; a full cache starts anew
TOGETHER = (16, 128)  # pieces of up to so many bytes are encoded together, longer ones one by one
TABLE_CELLS = 1 << 20  # prefixes held at a time
BATCH_BYTES = 1 << 22  # text whose new pieces are encoded together
NEVER = 1 << 40  # later than any merge


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the others take the
    code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class IntMap:
    """A fixed map between integers from 0, read many keys at a time; absent
    keys give -1."""

    def __init__(self, keys: Iterable[int], values: Iterable[int]):
        keys, values = np.array([*keys], np.int64), np.array([*values], np.int64)
        self.bits = (4 * len(keys) + 4).bit_length()
        self.keys, self.values = np.full((2, 1 << self.bits), -1, np.int64)
        at = self._home(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], self._next(at[~placed])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return at + 1 & (1 << self.bits) - 1

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self._home(keys)
        met = self.keys[at]
        other = np.flatnonzero((met != keys) & (met >= 0))
        while len(other):
            at[other] = self._next(at[other])
            met = self.keys[at[other]]
            other = other[(met != keys[other]) & (met >= 0)]
        return self.values[at]


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format
    of the tokenizers library.  Ids are little-endian unsigned 32-bit bytes."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        model, letters = config["model"], byte_letters()
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        special = {t["content"]: t["id"] for t in config.get("added_tokens") or []}
        size = max([*vocab.values(), *special.values()]) + 1

        # How each token is made: when (-1 for single bytes) and of which two.
        self.born, self.left, self.right = np.full((3, size), -1, np.int64)
        lefts, rights, made = (np.array([vocab[x] for x in part], np.int64) for part in
                               ([m[0] for m in merges], [m[1] for m in merges], ["".join(m) for m in merges]))
        if len(set(made.tolist())) < len(made):
            raise ValueError("two merges make the same token")
        self.born[made], self.left[made], self.right[made] = np.arange(len(made)), lefts, rights
        self.ranks = IntMap(lefts << 32 | rights, range(len(made)))

        names = {i: bytes(letters[c] for c in s) for s, i in vocab.items() if s not in special}
        # Tokens that BPE gives for their own bytes; no text holds any others.
        whole = self._apart(lefts, rights, np.arange(len(made)))
        usable = {i for i, name in names.items() if len(name) == 1}
        for token, left, right, ok in zip(made.tolist(), lefts.tolist(), rights.tolist(), whole.tolist(), strict=True):
            if ok and left in usable and right in usable:
                usable.add(token)
        self._build_automaton({names[i]: i for i in usable}, size)

        self.names = np.full(size + 1, b"", object)  # the last stands for ids outside the vocabulary
        for i, name in [*names.items(), *((i, s.encode()) for s, i in special.items())]:
            self.names[i] = name
        self.special = {s: i.to_bytes(4, "little") for s, i in special.items()}
        marks = sorted(map(re.escape, special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(marks)})") if marks else None
        self.piece_pattern = regex.compile(PIECES)
        self.known: dict[str, bytes] = {}

    def _build_automaton(self, tokens: dict[bytes, int], size: int) -> None:
        children, depths, ends = {}, [0], {}
        for name, token in tokens.items():
            node = 0
            for depth, byte in enumerate(name, 1):
                node = children.setdefault(node << 8 | byte, len(depths))
                if node == len(depths):
                    depths.append(depth)
            ends[node] = token
        if sum(step < 256 for step in children) < 256:
            raise ValueError("the vocabulary lacks a token for some byte")
        self.children = IntMap(children, children.values())
        steps, nodes, depths = np.array([*children]), np.array([*children.values()]), np.array(depths)
        # The state after the first byte is given up, and the longest token that ends in each state.
        self.shorter_state, self.longest = np.zeros(len(depths), np.int64), np.full(len(depths), -1, np.int64)
        self.longest[[*ends]] = [*ends.values()]
        self.shorter_token, self.length = np.full(size, -1, np.int64), np.zeros(size, np.int64)
        for depth in range(1, depths.max() + 1):
            at = depths[nodes] == depth
            level, step = nodes[at], steps[at]
            if depth > 1:
                self.shorter_state[level] = self._step(self.shorter_state[step >> 8], step & 255)
            below = self.longest[self.shorter_state[level]]
            token = self.longest[level]
            self.shorter_token[token[token >= 0]], self.length[token[token >= 0]] = below[token >= 0], depth
            self.longest[level] = np.where(token >= 0, token, below)

    def _step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The automaton's states after one more byte each."""
        state, out = state.copy(), self.children[state << 8 | byte]
        while len(lost := np.flatnonzero(out < 0)):
            state[lost] = self.shorter_state[state[lost]]
            out[lost] = self.children[state[lost] << 8 | byte[lost]]
        return out

    def _apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """True where no merge before ``until`` joins the border of two tokens.

        Both are taken apart again, the latest merge first, which shows every
        two symbols that met at the border.  A symbol lives until the merge
        that absorbs it; of equal merges BPE does the leftmost first."""
        apart, at = np.ones(len(left), bool), np.arange(len(left))
        left_end = right_end = np.full(len(left), NEVER) if until is None else until
        while len(at):
            rank = self.ranks[left << 32 | right]
            joined = (rank >= 0) & (rank < left_end) & (rank <= right_end)
            apart[at[joined]] = False
            left_born, right_born = self.born[left], self.born[right]
            undo = right_born >= left_born  # the right one's merge, else the left one's
            left, left_end = np.where(undo, left, self.right[left]), np.where(undo, left_end, left_born)
            right, right_end = np.where(undo, self.left[right], right), np.where(undo, right_born, right_end)
            more = ~joined & (np.maximum(left_born, right_born) >= 0)
            at, left, right, left_end, right_end = (x[more] for x in (at, left, right, left_end, right_end))
        return apart

    def _encode_together(self, pieces: list[bytes], most: int) -> list[bytes]:
        """The ids of pieces of up to ``most`` bytes."""
        padded = np.array(pieces, f"S{most}")
        order = np.argsort(padded)
        n, lengths = len(pieces), np.array([len(p) for p in pieces])[order]
        text, index = padded[order].view(np.uint8).reshape(n, most).astype(np.int64), np.arange(n)
        # For each length of prefix: the first piece that has the same, and there its last token.
        owner, last = np.zeros((2, most + 1, n), np.int32)
        state, fresh = np.zeros(n, np.int64), index == 0
        for t in range(1, int(lengths.max()) + 1):
            byte = text[:, t - 1]
            fresh[1:] |= (byte[1:] != byte[:-1]) | (lengths[:-1] < t)
            owner[t] = np.maximum.accumulate(np.where(fresh, index, 0))
            rows = np.flatnonzero(fresh & (lengths >= t))
            state[rows] = self._step(state[owner[t - 1, rows]], byte[rows])
            token, open_ = self.longest[state[rows]], np.arange(len(rows))
            while len(open_):
                start = t - self.length[token[open_]]
                open_, start = open_[start > 0], start[start > 0]
                before = last[start, owner[start, rows[open_]]].astype(np.int64)
                open_ = open_[~self._apart(before, token[open_])]
                token[open_] = self.shorter_token[token[open_]]
            last[t, rows] = token
        found, end, rows = [], lengths.copy(), index
        while len(rows):
            token = last[end[rows], owner[end[rows], rows]]
            found.append(np.full(n, -1, np.int64))
            found[-1][rows] = token
            end[rows] -= self.length[token]
            rows = rows[end[rows] > 0]
        table = np.array(found[::-1]).T[np.argsort(order)]
        ids, ends = table[table >= 0].astype("<u4").tobytes(), (4 * np.cumsum((table >= 0).sum(1))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def _encode_long(self, piece: bytes) -> bytes:
        """The ids of one piece, whose steps repeat the same few tests."""
        last, state, steps, tests, lengths = [0], 0, {}, {}, self.length
        for end, byte in enumerate(piece, 1):
            step = state << 8 | byte
            if step not in steps:
                after = int(self._step(np.array([state]), np.array([byte]))[0])
                tokens = [int(self.longest[after])]
                while self.shorter_token[tokens[-1]] >= 0:
                    tokens.append(int(self.shorter_token[tokens[-1]]))
                steps[step] = after, [(token, int(lengths[token])) for token in tokens]
            state, tokens = steps[step]
            for token, length in tokens:
                if length == end:
                    break
                pair = last[end - length], token
                if pair not in tests:
                    tests[pair] = bool(self._apart(np.array([pair[0]]), np.array([token]))[0])
                if tests[pair]:
                    break
            last.append(token)
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= int(lengths[last[end]])
        return np.array(ids[::-1], "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        groups = {most: ([], []) for most in (*TOGETHER, None)}
        for piece in pieces:
            name = piece.encode()
            names, same = groups[next((most for most in TOGETHER if len(name) <= most), None)]
            names.append(name)
            same.append(piece)
        for most, (names, same) in groups.items():
            if most is None:
                self.known.update(zip(same, map(self._encode_long, names), strict=True))
                continue
            for i in range(0, len(names), step := TABLE_CELLS // most):
                self.known.update(zip(same[i : i + step], self._encode_together(names[i : i + step], most), strict=True))

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special tokens."""
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        split = [self.piece_pattern.findall(text) for text in texts]
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        if self.special_pattern is None or not any(map(self.special_pattern.search, texts)):
            return self._encode_plain(texts)
        parts = [self.special_pattern.split(text) for text in texts]  # every other part is special
        plain = iter(self._encode_plain([part for text in parts for part in text[::2]]))
        return [b"".join(self.special[part] if i % 2 else next(plain) for i, part in enumerate(text)) for text in parts]

    def decode_all(self, texts: list[bytes]) -> list[str]:
        """Ids outside the vocabulary are left out; bytes that are not UTF-8
        become U+FFFD."""
        names, most = self.names, len(self.names) - 1
        return [b"".join(names[np.minimum(np.frombuffer(ids, "<u4"), most)].tolist()).decode("utf-8", "replace") for ids in texts]


def _add_columns(docs: DataFrame, tokenizer_file: str, steps: list[tuple[str, str, str]]) -> DataFrame:
    """``docs`` with the columns of the (method, source, target) steps, all
    made in one pass."""
    for _, _, target in steps:
        if target in docs.columns:
            raise ValueError(f"the table already has a column {target!r}; name another")
    with open(tokenizer_file, encoding="utf-8") as file:
        # One vocabulary file, a few megabytes.  A worker holds its copy from
        # task to task, so the codec kept in it remembers the words it has met.
        shipped = docs.sparkSession.sparkContext.broadcast({"spec": file.read()})
    kinds = {"encode": ("binary", pa.binary()), "decode": ("string", pa.string())}
    columns = docs.columns

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(batch.num_rows, np.int64)
        for _, source, _ in steps:
            if source in columns:
                sizes += np.array(pa.compute.binary_length(batch.column(columns.index(source))).fill_null(0))
        groups = (np.cumsum(sizes) // BATCH_BYTES).tolist()
        starts = [i for i, group in enumerate(groups) if not i or group != groups[i - 1]]
        return (batch.slice(start, end - start) for start, end in zip(starts, [*starts[1:], len(groups)], strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shipped.value
        codec = held["codec"] = held.get("codec") or BytePairCodec(held["spec"])
        for part in (part for batch in batches for part in parts(batch)):
            values, made = {}, []
            for method, source, target in steps:
                given = values[source] if source in values else part.column(columns.index(source)).to_pylist()
                values[target] = codec.encode_all([x or "" for x in given]) if method == "encode" else codec.decode_all([x or b"" for x in given])
                made.append(pa.array(values[target], kinds[method][1]))
            yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, *(target for *_, target in steps)])

    schema = docs.withColumns({target: F.lit(None).cast(kinds[method][0]) for method, _, target in steps}).schema
    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text in a binary column, as
    little-endian unsigned 32-bit integers.

    Special tokens written out in a text become their ids.  A null or empty
    text has no ids.  Every row is kept, repeated rows and all other columns
    included; an existing column named like ``ids`` raises ValueError.
    """
    return _add_columns(docs, tokenizer_file, [("encode", text, ids)])


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids; null ids give an empty text."""
    return _add_columns(encoded, tokenizer_file, [("decode", ids, text)])


def round_trip(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each text and the text they decode to, in one
    pass over the table; otherwise as ``encode`` and ``decode``."""
    return _add_columns(docs, tokenizer_file, [("encode", text, ids), ("decode", ids, decoded)])
