"""Draw documents whose words look like those of a target collection (importance resampling).

A document's features are its runs of one to three words, dealt to ``BUCKETS``
buckets by their CRC-32.  A bucket that is more common in the target texts than in
the documents has a positive gain, and a document's weight is the sum of the gains
of its features.  With Gumbel noise added, the highest weights are a draw without
replacement in proportion to importance.

Feature strings are never built.  For each slice of texts an Aho-Corasick automaton
holds the distinct words between blanks, each with its length and its CRC-32 with
and without the blank before it.  One scan of the texts gives these payloads in
order, and those of neighbouring words combine into the CRC-32 of their run: the
left one is shifted by the right one's length, which is linear in its bits.

Words are runs of digits, a-z (A-Z lower-cased) and all characters outside ASCII.
Null and wordless texts have no features and weight 0.  Rows without a key share
the noise of the empty key.  Rows that repeat a key are weighed and drawn one by
one.  A very long text is scanned in pieces that end at a blank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sailleague.llm.batches import read_table, text_column, text_slices
from sailleague.llm.packed import write_table
from sailleague.llm.ranges import even_ranges
from sailleague.llm.words import ALPHANUMERIC, LOWER

BUCKETS = 10_000
WIDEST = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
PIECE = 500_000
_BLANKED = np.where(ALPHANUMERIC[LOWER], LOWER, ord(" ")).astype(np.uint8).tobytes()


def _shift_tables(steps: int) -> np.ndarray:
    """What 0, 1, 2, ... zero bytes make of a CRC-32, for each value of each of its four bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, np.uint32(0xEDB88320), np.uint32(0))
    tables = np.empty((steps, 4, 256), dtype=np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(1, steps):
        tables[n] = (tables[n - 1] >> 8) ^ one[tables[n - 1] & 255]
    return tables


_SHIFTS = _shift_tables(65)


def shifted(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 values moved on by so many bytes, for a following text's own value to be added by XOR."""

    def move(values, steps):
        return _SHIFTS[steps, 0, values & 255] ^ _SHIFTS[steps, 1, values >> 8 & 255] ^ _SHIFTS[steps, 2, values >> 16 & 255] ^ _SHIFTS[steps, 3, values >> 24]

    out = move(crcs, sizes & 63)
    left = sizes >> 6
    while left.any():  # words of 64 bytes and more are rare
        more = np.flatnonzero(left)
        out[more] = move(out[more], 64)
        left[more] -= 1
    return out


def _pieces(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """Texts by number, with blanks for all but words, in groups of bounded size; a long text is cut at blanks."""
    group, held = [], 0
    for i, text in enumerate(texts):
        data, start = text.as_py().encode().translate(_BLANKED), 0
        while start < len(data):
            end = min(start + PIECE, len(data))
            if end < len(data):
                end = data.rfind(b" ", start, end) + 1 or data.find(b" ", end) + 1 or len(data)
            group.append((i, f" {data[start:end].decode()} "))
            held += end - start
            start = end
            if held >= PIECE:
                yield group
                group, held = [], 0
    if group:
        yield group


def _payloads(group: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text of each word, and the word's payload: its CRC-32 alone, that behind a blank, and the latter's length."""
    words = list(set(" ".join(text for _, text in group).split(" ")) - {""})
    if not words:
        return np.zeros(0, dtype=np.int64), np.zeros((0, 3), dtype=np.int64)
    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(words):
        found.add_word(f" {word} ", i)
    found.make_automaton()
    spelled = " ".join(words).encode().split(b" ")
    alone, sizes = (np.fromiter(map(f, spelled), dtype=np.int64, count=len(words)) for f in (crc32, len))
    payload = np.stack([alone, shifted(np.full(len(words), crc32(b" ")), sizes) ^ alone, sizes + 1], axis=1)
    scans = [np.fromiter(map(itemgetter(1), found.iter(text)), dtype=np.int64) for _, text in group]
    return np.repeat([i for i, _ in group], [len(s) for s in scans]), payload[np.concatenate(scans)]


def feature_buckets(texts: pa.Array, widest: int = WIDEST, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For every run of one to ``widest`` words: the number of its text, its bucket; with the width, in several parts."""
    last, tail = -1, np.zeros((0, 3), dtype=np.int64)
    for group in _pieces(texts):
        owner, payload = _payloads(group)
        # A text cut in two goes on behind its last words.
        tail = tail if group[0][0] == last else tail[:0]
        owner, payload = np.concatenate([np.full(len(tail), last), owner]), np.concatenate([tail, payload])
        runs = payload[:, 0]
        for width in range(1, widest + 1):
            if width > 1:
                runs = shifted(runs[:-1], payload[width - 1 :, 2]) ^ payload[width - 1 :, 1]
            new = np.arange(len(runs)) + width > len(tail)
            own = new & (owner[: len(runs)] == owner[width - 1 :])
            yield owner[width - 1 :][own], runs[own] % buckets, width
            if len(runs) < 2:
                break
        last = group[-1][0]
        tail = payload[owner == last][1 - widest :] if widest > 1 else tail


def read_features(docs: DataFrame, key: Column, text: str = "text") -> DataFrame:
    """Written once, so texts are scanned once: ``key``, ``n_words``, and the bucket of each feature as 16 bits."""
    rows = docs.select(key.alias("key"), F.col(text).cast("string"))
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL("n_words long, features binary")])

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                n, found = part.num_rows, [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint16), 0)]
                found += [(owner, buckets.astype(np.uint16), width) for owner, buckets, width in feature_buckets(text_column(part, 1))]
                words = sum(np.bincount(owner, minlength=n) for owner, _, width in found if width < 2)
                owner = np.concatenate([f[0] for f in found])
                order = np.argsort(owner, kind="stable")
                ends = 2 * np.searchsorted(owner[order], np.arange(n + 1))
                data = np.concatenate([f[1] for f in found])[order]
                features = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words), features], names=schema.fieldNames())

    return write_table(rows.mapInArrow(run, schema), "features")


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch of rows, and where each row's end."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16), np.cumsum(sizes, dtype=np.int64) // 2


def count_features(features: DataFrame) -> np.ndarray:
    """Features in each bucket over all texts; one number for each bucket reaches the driver."""

    def run(batches):
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(_buckets(batch.column(0))[0], minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    sums = features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the documents, one added to each count."""
    s_all, t_all = float(own.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(own.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(features: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """Per document: key, ``n_words``, ``n_features``, ``weight``, and ``score``, the weight with noise that the key decides."""
    schema = T.StructType([*features.schema[:2], *T.StructType.fromDDL("n_features long, weight long")])

    def run(batches):
        for batch in batches:
            buckets, ends = _buckets(batch.column(2))
            up_to = np.concatenate(([0], np.cumsum(gains[buckets])))[ends]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(np.diff(x, prepend=0)) for x in (ends, up_to))], names=schema.fieldNames())

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return features.mapInArrow(run, schema).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def rank_draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` (1 is drawn first; null if not drawn): so many percent of the documents that have enough words.

    Only the ranges of scores that hold the draw are sorted, each by a task of its own.
    """
    fit = F.col("n_words") >= least_words
    values = weighed.withColumn("value", -F.col("score"))
    ranges = even_ranges(values.filter(fit).select("value", F.lit(1).cast("long").alias("weight")))
    drawn = percent * int(ranges.rows.sum()) // 100
    last = int(ranges.edges[i]) if (i := int((ranges.rows.cumsum() < drawn).sum())) < len(ranges.edges) else None
    near = fit if last is None else fit & (F.col("value") < last)
    if not drawn:
        near = F.lit(False)
    # One row for each million documents.
    sorted_in = values.filter(near).withColumn("range", ranges.of(F.col("value"))).join(F.broadcast(ranges.starts(weighed.sparkSession)), "range")
    rank = F.row_number().over(Window.partitionBy("range").orderBy("value", "key")) + F.col("rows_before")
    ranked = sorted_in.withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = [*weighed.columns, "rank"]
    return ranked.select(columns).unionByName(values.filter(~near).withColumn("rank", F.lit(None).cast("long")).select(columns))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, features, weight, score and rank in a draw that resembles the target's texts."""
    features = read_features(docs, F.col(key), text)
    gains = bucket_gains(count_features(features), count_features(read_features(target, F.lit(0), text)))
    ranked = rank_draw(write_table(weigh_documents(features, gains, seed), "weights"), percent)
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents weighed against the benchmark texts, with the ranks of the twentieth drawn."""
    return draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
