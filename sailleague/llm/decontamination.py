"""Find documents that hold passages of benchmark items.

Every run of ``WINDOW`` consecutive words of an item is a window (a shorter
item is one window).  A document that contains a window contains all of its
word pairs, so it must contain the rarest one.  The search is a set join with
that prefix filter:

1. Count, over all documents, the word pairs that occur in the items.
2. Each window joins on its rarest pair alone, the necessary prefix for full
   containment.
3. Where a document has that pair, the pair's place in the window fixes where
   the window would start.  Starts outside the document are dropped.
4. The rest are compared word by word.

The window index is built and broadcast in blocks of about ``BLOCK_WORDS``
benchmark words, so its size has a bound however large the benchmark is.  Each
block is matched against all documents.

Null or wordless texts have no words and no hits.  Items without words are
never found.  Words hit by an item without an ID count as hit, but no list
names that item.  Rows are judged one by one, so repeated rows repeat their
result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sailleague.llm.batches import read_table, text_column, text_slices
from sailleague.llm.words import ALPHANUMERIC, Words, chain, split_words
from sailleague.session import new_run_dir

WINDOW = 13
BLOCK_WORDS = 1_000_000
# A document is contaminated when at least one word in MIN_SHARE is hit.
MIN_SHARE = 20
_PROBE_BITS = 20
_CHECKED_AT_ONCE = 500_000
HITS = "_runs array<long>, _items array<string>, _n_words long, _n_hit long"


@dataclass
class WindowIndex:
    """Windows of benchmark items under their join keys, the rarest word pair (or the only word)."""

    words: np.ndarray  # words of all items, one after another
    starts: np.ndarray  # per window, sorted by join key
    sizes: np.ndarray
    places: np.ndarray  # place of the join key in the window
    items: np.ndarray
    keys: np.ndarray  # distinct join keys, sorted
    first: np.ndarray  # per key, its first window; one more at the end
    probe: np.ndarray  # quick test on the low bits of a key
    names: list[list[str]]  # per item text, the IDs that carry it
    single: bool  # some item is one word long


def _item_words(items: list[tuple[str | None, str | None]]) -> tuple[Words, list[list[str]]]:
    """Words of the distinct item texts, and the IDs of each."""
    by_text: dict[str, set[str]] = {}
    for name, text in items:
        by_text.setdefault(text or "", set()).update([] if name is None else [name])
    return split_words(pa.array(list(by_text), type=pa.string()), ALPHANUMERIC), [sorted(x) for x in by_text.values()]


def _join_tokens(words: Words) -> np.ndarray:
    """Distinct word pairs of the items, and the word of one-word items."""
    size = words.counts()
    pairs = chain(words.hashes, 2)
    inside = np.ones(len(pairs), dtype=bool)
    ends = words.offsets[1:-1]
    inside[ends[(ends > 0) & (ends <= len(pairs))] - 1] = False
    return np.unique(np.concatenate([pairs[inside], chain(words.hashes[words.offsets[:-1][size == 1]], 1)]))


def _count_tokens(docs: DataFrame, text: str, tokens: np.ndarray) -> np.ndarray:
    """How often each token (sorted) occurs in all documents; one number per token reaches the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches):
        wanted = shared.value
        total = np.zeros(len(wanted) + 1, dtype=np.int64)
        probe = _probe_table(wanted)
        for batch in batches:
            for part in text_slices(batch, 0):
                words = split_words(text_column(part, 0), ALPHANUMERIC).hashes
                for width in (2, 1):
                    runs = chain(words, width)
                    runs = runs[probe[runs & np.uint64(len(probe) - 1)]]
                    at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
                    total += np.bincount(at[wanted[at] == runs], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["token", "n"])

    out = np.zeros(len(tokens), dtype=np.int64)
    if len(tokens):
        rows = docs.select(F.col(text).cast("string")).mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
        out[rows.column("token").to_numpy()] = rows.column("n").to_numpy()
    return out


def _probe_table(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << _PROBE_BITS, dtype=bool)
    table[keys & np.uint64(len(table) - 1)] = True
    return table


def build_index(words: Words, names: list[list[str]], tokens: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> WindowIndex:
    """Choose each window's join key: its rarest pair, ties by hash."""
    starts, sizes, places, items, keys = [], [], [], [], []
    for item in range(len(names)):
        own = words.hashes[words.offsets[item] : words.offsets[item + 1]]
        if not len(own):
            continue
        size = min(window, len(own))
        runs = chain(own, min(2, size))
        rank = counts[np.searchsorted(tokens, runs)]
        span = max(1, size - 1)
        for start in range(len(own) - size + 1):
            place = int(np.lexsort((runs[start : start + span], rank[start : start + span]))[0])
            starts.append(words.offsets[item] + start)
            sizes.append(size)
            places.append(place)
            items.append(item)
            keys.append(runs[start + place])
    key = np.array(keys, dtype=np.uint64)
    order = np.argsort(key, kind="stable")
    distinct, first = np.unique(key[order], return_index=True)
    as_int = lambda x: np.array(x, dtype=np.int64)[order]
    return WindowIndex(
        words.hashes, as_int(starts), as_int(sizes), as_int(places), as_int(items), distinct,
        np.append(first, len(key)), _probe_table(distinct), names, 1 in sizes,
    )


def match(index: WindowIndex, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Spans of words that are windows: arrays of first word and end; and pairs of (document, item) found."""
    owner = words.owners()
    spans, pairs = [np.zeros((2, 0), dtype=np.int64)], [np.zeros((2, 0), dtype=np.int64)]
    for width in ((2, 1) if index.single else (2,)) if len(index.keys) else ():
        runs = chain(words.hashes, width)
        at = np.flatnonzero(index.probe[runs & np.uint64(len(index.probe) - 1)])
        key = np.minimum(np.searchsorted(index.keys, runs[at]), len(index.keys) - 1)
        same = index.keys[key] == runs[at]
        at, key = at[same], key[same]
        fan = index.first[key + 1] - index.first[key]
        total = np.cumsum(fan)
        cuts = np.searchsorted(total, np.arange(_CHECKED_AT_ONCE, fan.sum(), _CHECKED_AT_ONCE))
        for part in np.split(np.arange(len(at)), np.unique(cuts)):
            f = fan[part]
            window = np.repeat(index.first[key[part]] - np.cumsum(f) + f, f) + np.arange(f.sum())
            here = np.repeat(at[part], f)
            start, size, doc = here - index.places[window], index.sizes[window], owner[here]
            keep = (start >= words.offsets[doc]) & (start + size <= words.offsets[doc + 1])
            for k in range(int(size.max(initial=0))):
                start, size, doc, window = start[keep], size[keep], doc[keep], window[keep]
                step = np.minimum(k, size - 1)
                keep = words.hashes[start + step] == index.words[index.starts[window] + step]
            start, size, doc, window = start[keep], size[keep], doc[keep], window[keep]
            spans.append(np.stack([start, start + size]))
            pairs.append(np.unique(np.stack([doc, index.items[window]]), axis=1))
    return np.concatenate(spans, axis=1), np.concatenate(pairs, axis=1)


def _add_hits(rows: DataFrame, index, text: str, keep: list[str]) -> DataFrame:
    """The kept columns, and the hits so far with those of one block of items added."""
    at = rows.columns.index(text)
    kept = [rows.columns.index(c) for c in keep]
    before = rows.columns.index("_runs") if "_runs" in rows.columns else None
    schema = T.StructType([*(rows.schema[i] for i in kept), *T.StructType.fromDDL(HITS)])

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, at):
                words = split_words(text_column(part, at), ALPHANUMERIC)
                (starts, ends), pairs = match(index.value, words)
                change = np.bincount(starts, minlength=len(words.hashes) + 1) - np.bincount(ends, minlength=len(words.hashes) + 1)
                items = [set() for _ in range(part.num_rows)]
                for doc, item in pairs.T:
                    items[doc].update(index.value.names[item])
                if before is not None:
                    for doc, (edges, names) in enumerate(zip(part.column(before).to_pylist(), part.column(before + 1).to_pylist())):
                        np.add.at(change, np.array(edges[::2], dtype=np.int64) + words.offsets[doc], 1)
                        np.add.at(change, np.array(edges[1::2], dtype=np.int64) + words.offsets[doc], -1)
                        items[doc].update(names)
                hit = np.cumsum(change[:-1]) > 0
                runs = [
                    np.flatnonzero(np.diff(np.concatenate(([False], hit[a:b], [False])).astype(np.int8)))
                    for a, b in zip(words.offsets, words.offsets[1:])
                ]
                found = [
                    pa.array(runs, pa.list_(pa.int64())),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    pa.array(words.counts(), pa.int64()),
                    pa.array([int(x[1::2].sum() - x[::2].sum()) for x in runs], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + found, names=schema.fieldNames())

    return rows.mapInArrow(run, schema)


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> list[DataFrame]:
    """Benchmark items in blocks of about ``limit`` words, taking five characters for a word."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    n = math.ceil(max(1, rows.agg(F.sum(F.length("text"))).first()[0] or 0) / 5 / limit)
    return [rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == b) for b in range(n)]


def _find_hits(docs: DataFrame, benchmark: DataFrame, text: str, keep: list[str], item: str, item_text: str, window: int, limit: int) -> DataFrame:
    spark, found = docs.sparkSession, docs
    blocks = _blocks(benchmark, item, item_text, limit)
    for n, block in enumerate(blocks, 1):
        words, names = _item_words([tuple(r) for r in block.collect()])
        tokens = _join_tokens(words)
        index = spark.sparkContext.broadcast(build_index(words, names, tokens, _count_tokens(docs, text, tokens), window))
        found = _add_hits(found, index, text, keep if n == len(blocks) else docs.columns)
        if n < len(blocks):
            at = new_run_dir(spark, "contamination")
            found.write.parquet(at)
            found = spark.read.parquet(at)
    return found


def _is_contaminated():
    return (F.col("_n_hit") > 0) & (MIN_SHARE * F.col("_n_hit") >= F.col("_n_words"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Per document: its words, those hit, the word runs hit (start, end, start, ...), the items found, and the verdict."""
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    found = _find_hits(rows, benchmark, "_text", [key], item, item_text, window, block_words)
    return found.select(
        key, F.col("_n_words").alias("n_words"), F.col("_n_hit").alias("n_hit"), F.col("_runs").alias("runs"),
        F.col("_items").alias("items"), _is_contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents, all columns as they are, without those that are contaminated."""
    names = [f"c{i}" for i in range(len(docs.columns))]  # clash with nothing, whatever the columns are called
    found = _find_hits(docs.toDF(*names), benchmark, names[docs.columns.index(text)], names, "item_id", "text", WINDOW, block_words)
    return found.filter(~_is_contaminated()).select(*names).toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark items, with a digest of the items found."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
