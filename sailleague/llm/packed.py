"""Sum values by hashed key over all documents, without a row for each key.

Word sequences of a corpus are nearly as many as its words.  Here each block of
documents is one row that holds its distinct keys, sorted and packed, so equal
keys meet once in each block before anything is shuffled.  ``sum_by_key`` sends
each range of keys to one task, adds the values up over all blocks, and gives
every block the totals of its own keys back.  A key sends at most one value from
each block, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sailleague.session import new_run_dir


def pack(values: np.ndarray, ordered: bool = False) -> bytes:
    """Values of 8 or 4 bytes as compressed bytes: like places of all values together; ordered ones as differences."""
    if not len(values):
        return b""
    if ordered:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type, ordered: bool = False) -> np.ndarray:
    if not data:
        return np.zeros(0, dtype=kind)
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=n * size, codec="zstd", asbytes=True), dtype=np.uint8)
    values = np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ordered else values


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write to a new folder of the session's shared folder and read from there, so later steps start from files."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def key_ranges(blocks: DataFrame) -> int:
    """Number of key ranges: a few for each shuffle partition, so they even out, and one for a few blocks, so each fits a task."""
    return max(4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // 4)


def rows_of(batch: pa.RecordBatch):
    """A batch's rows one by one, as they can be large."""
    for i in range(batch.num_rows):
        yield tuple(c[i].as_py() for c in batch.columns)


def packed_keys(batches, width: int = 1):
    """Keys and values of blocks that hold them packed; with the marks of an ``asked`` column, if there is one."""
    for batch in batches:
        for block, keys, values, *asked in rows_of(batch):
            yield block, unpack(keys, np.uint64, True), unpack(values, np.float64).reshape(-1, width), *asked


def sum_by_key(blocks: DataFrame, name: str, width: int = 1, common: bool = False, read: Callable | None = None) -> DataFrame:
    """Totals over all blocks, written as a table with a row for each key range and block.

    ``blocks`` has ``block`` and, packed, ``keys`` (distinct, ascending) and
    ``values`` (``width`` doubles for each key).  In the table, ``totals`` are those of the block's keys
    in that range, and ``first`` tells which of them no earlier row of the range
    had with a first value above 0, so each such key is marked once.  With
    ``common``, a column of that name holds those of the block's keys whose first total is at least 2.
    A block with an ``asked`` column (a byte for each key) only gets the totals of
    keys for which that is 1, and no marks.  Other ``blocks`` need a function to ``read``
    them as ``packed_keys`` does, in the worker that deals the keys to ranges.
    """
    ranges = key_ranges(blocks)

    def split(batches):
        edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
        for block, keys, values, *asked in read(batches) if read else packed_keys(batches, width):
            asked = np.frombuffer(asked[0], dtype=np.uint8) if asked else np.zeros(len(keys), dtype=np.uint8)
            cuts = np.searchsorted(keys, edges)
            parts = enumerate(zip(np.split(keys, cuts), np.split(values, cuts), np.split(asked, cuts)))
            rows = [(i, block, pack(k, True), pack(v.ravel()), np.packbits(a).tobytes()) for i, (k, v, a) in parts if len(k)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["range", "block", "keys", "values", "asked"])

    def total(rows):
        keys = np.concatenate([unpack(r[2], np.uint64, True) for r in rows])
        values = np.concatenate([unpack(r[3], np.float64) for r in rows]).reshape(-1, width)
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.stack([np.bincount(at, weights=v, minlength=len(distinct)) for v in values.T], axis=1)
        own = np.flatnonzero(values[:, 0] > 0)
        first = np.zeros(len(keys), dtype=bool)
        first[own[np.unique(at[own], return_index=True)[1]]] = True
        start, out = 0, []
        for r in rows:
            end = start + int.from_bytes(r[2][:8], "little")
            own = totals[at[start:end]]
            if some:
                own, marks = own[np.unpackbits(np.frombuffer(r[4], dtype=np.uint8))[: end - start].astype(bool)], b""
            else:
                marks = np.packbits(first[start:end]).tobytes()
            out.append((r[0], r[1], pack(own.ravel()), marks, *([pack(keys[start:end][own[:, 0] >= 2], True)] if common else [])))
            start = end
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    def add(batches):
        held = []
        for batch in batches:
            for row in rows_of(batch):
                if held and row[0] != held[0][0]:
                    yield total(held)
                    held = []
                held.append(row)
        if held:
            yield total(held)

    some = "asked" in blocks.columns
    names = ["range", "block", "totals", "first", *(["common"] if common else [])]
    rows = blocks if read else blocks.select("block", "keys", "values", *(["asked"] if some else []))
    dealt = rows.mapInArrow(split, "range long, block long, keys binary, values binary, asked binary")
    dealt = dealt.repartition(max(1, ranges // 4), "range").sortWithinPartitions("range", "block")
    return write_table(dealt.mapInArrow(add, "range long, block long, totals binary, first binary" + ", common binary" * common), name)


def by_block(totals: DataFrame, name: str, *fields: str) -> DataFrame:
    """The rows of each block brought together: ``block`` and an array of (range, totals, first and more fields) in key order."""
    return totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "totals", "first", *fields))).alias(name))


def joined(parts: list[dict] | None, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Totals and marks of all of a block's keys, from its row of ``by_block``."""
    totals = [unpack(p["totals"], np.float64) for p in parts or []]
    marks = [np.unpackbits(np.frombuffer(p["first"], dtype=np.uint8))[: len(t) // width].astype(bool) for p, t in zip(parts or [], totals)]
    return np.concatenate([np.zeros(0), *totals]), np.concatenate([np.zeros(0, dtype=bool), *marks])
