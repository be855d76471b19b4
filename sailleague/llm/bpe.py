"""Encode texts with a byte-level BPE vocabulary, and decode them again.

A text is first cut at the vocabulary's added tokens (each is one ID), then into
pieces by the byte-level split pattern.  In each piece, the bytes form a doubly
linked list of symbols.  A priority queue holds the possible merges by rank and
place; an entry whose symbols have changed since is skipped.  Pieces recur, so
each task keeps those it has seen, up to a fixed number.

Null texts are encoded as empty ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sailleague.llm.batches import annotate_texts, read_table

VOCABULARY = "byte_bpe_50k.json"
# The byte-level split pattern of this family of vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same in the faster standard module, whose classes differ only for the characters in ODD.
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
ODD = re.compile(r"[\x1c-\x1f\u00b2-\u00be\u0300-\U0010ffff]")
KEPT_PIECES = 500_000
GONE = 0xFFFFF  # no token: a symbol merged into the one before it, or the end of the piece


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself, or the next free one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A vocabulary with its merges: pieces of text to token IDs and back."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, symbols = spec["model"], byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        vocabulary = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in vocabulary.items() if t not in self.added}
        self.strings = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.merges: dict[int, int] = {}  # by two IDs in 20 bits each: rank (from 1) and merged ID, packed alike
        for rank, pair in enumerate(model["merges"], 1):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocabulary[left] << 20 | vocabulary[right]] = rank << 20 | vocabulary[left + right]
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def merge(self, piece: bytes) -> list[int]:
        """Token IDs of one piece."""
        end = len(piece)
        ids = [self.bytes[b] for b in piece]
        if end < 2:
            return ids
        ids.append(GONE)  # stands behind the last symbol, and at index -1 before the first
        find, before, after, places = self.merges.get, list(range(-1, end)), list(range(1, end + 2)), end.bit_length()
        queue = [m << places | i for i, pair in enumerate(zip(ids, ids[1:])) if (m := find(pair[0] << 20 | pair[1]))]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            m = entry >> places
            i = entry - (m << places)
            j = after[i]
            if find(ids[i] << 20 | ids[j]) != m:
                continue  # a symbol here has been merged since
            merged = ids[i] = m & GONE
            ids[j] = GONE
            k = after[i] = after[j]
            before[k] = i
            if m := find(merged << 20 | ids[k]):
                heappush(queue, m << places | i)
            h = before[i]
            if m := find(ids[h] << 20 | merged):
                heappush(queue, m << places | h)
        return [x for x in ids if x != GONE]

    def pieces(self, text: str) -> list[str]:
        """The text cut into added tokens and pieces."""
        if not self.cut or not any(t in text for t in self.added):
            return (PIECES if ODD.search(text) else PLAIN_PIECES).findall(text)
        parts = self.cut.split(text)
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else PIECES.findall(part))]


class _Pieces(dict):
    """What ``make`` returns for each key, kept for up to KEPT_PIECES keys."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        if len(self) >= KEPT_PIECES:
            self.clear()
        value = self[key] = self.make(key)
        return value


class Coder:
    """Encodes whole texts, with the pieces seen so far at hand."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.written = _Pieces(lambda p: str(bpe.added[p]) if p in bpe.added else ",".join(map(str, bpe.merge(p.encode()))))
        self.read = _Pieces(lambda ids: b"".join(bpe.strings[int(i)] for i in ids.split(",")))

    def encode(self, text: str) -> list[int]:
        return [int(i) for p in self.bpe.pieces(text) for i in self.written[p].split(",")]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bpe.strings.__getitem__, ids)).decode("utf-8", "replace")

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, digest of the comma-joined IDs, digest of the text decoded from them."""
        written = [self.written[p] for p in self.bpe.pieces(text)]
        ids = ",".join(written)
        decoded = b"".join([self.read[w] for w in written]).decode("utf-8", "replace")
        return ids.count(",") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


_coders: dict[int, Coder] = {}


def _coder(shared) -> Coder:
    """This process's coder for a broadcast vocabulary definition."""
    key = hash(shared.value)
    if key not in _coders:
        _coders[key] = Coder(ByteBpe(shared.value))
    return _coders[key]


def read_definition(path: str | None = None) -> str:
    """The vocabulary file's text; by default the byte-level file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, path: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the key, its token IDs and their number."""
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def annotate(texts: pa.Array):
        ids = [_coder(shared).encode(t) for t in texts.to_pylist()]
        return {"token_ids": pa.array(ids, pa.list_(pa.int32())), "n_tokens": pa.array(map(len, ids), pa.int64())}

    return annotate_texts(docs, annotate, "token_ids array<int>, n_tokens long", key, text)


def decode_documents(encoded: DataFrame, path: str | None = None, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Per document: the key and the text of its token IDs (null as none)."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(path))
    rows = encoded.select(key, ids)

    def run(batches):
        for batch in batches:
            texts = [_coder(shared).decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, text string")


def token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests of IDs and decoded text."""
    docs = read_table(spark, folder, "documents")
    shared = spark.sparkContext.broadcast(read_definition(path))

    def annotate(texts: pa.Array):
        found = [_coder(shared).digests(t) for t in texts.to_pylist()]
        n, ids, decoded = zip(*found)
        return {"n_tokens": n, "ids_sha256": ids, "decoded_sha256": decoded}

    return annotate_texts(docs, annotate, "n_tokens long, ids_sha256 string, decoded_sha256 string")
