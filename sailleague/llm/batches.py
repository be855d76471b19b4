"""Helpers for jobs that read whole texts in Arrow batches.

A batch of documents can hold a few very long texts, so every job works on
slices of a bounded number of text bytes (or a single text, if that alone is
longer).  Only the named columns travel to the workers, so other columns of the
input, whatever their names, neither cost anything nor clash with results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_column(batch: pa.RecordBatch, index: int) -> pa.Array:
    """The texts of a column, null as empty."""
    return pc.fill_null(batch.column(index), "")


def text_slices(batch: pa.RecordBatch, index: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(index)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def annotate_texts(
    docs: DataFrame,
    annotate: Callable[[pa.Array], dict[str, object]],
    fields: str,
    key: str = "doc_id",
    text: str = "text",
    more: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per input row: the key, any ``more`` columns, and what ``annotate`` says of its text.

    ``annotate`` takes an array of texts (null given as empty) and returns a
    list or array for each name in ``fields`` (a DDL string).
    """
    more = more or {}
    source = docs.select(F.col(key), F.col(text).cast("string").alias("text"), *(c.alias(n) for n, c in more.items()))
    schema = T.StructType([source.schema[0], *source.schema[2:], *T.StructType.fromDDL(fields)])
    names = T.StructType.fromDDL(fields).fieldNames()

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                found = annotate(text_column(part, 1))
                kept = [part.column(0), *part.columns[2:]]
                yield pa.RecordBatch.from_arrays(kept + [pa.array(found[n]) for n in names], names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, keep: Callable[[pa.Array], object], text: str = "text") -> DataFrame:
    """The input rows, all columns as they are, whose text ``keep`` says true of."""
    index = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, index):
                yield part.filter(pa.array(np.asarray(keep(text_column(part, index)), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)


def remainder(key: str, modulus: int) -> Column:
    """A stable split of rows: the CRC-32 of the key as text, modulo ``modulus``."""
    return F.crc32(F.col(key).cast("string")) % modulus


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, training: Column, rows: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Texts and 0/1 labels of at most ``rows`` labelled training rows, chosen by a hash of the key.

    The chosen keys and labels are at most ``rows`` small rows, so they are
    broadcast, and the texts are filtered where they are read.
    """
    chosen = (
        labels.select(F.col(key), F.col(label).cast("int").alias("label"))
        .filter(F.col(key).isNotNull() & F.col("label").isin(0, 1) & training)
        .orderBy(F.xxhash64(key), key, "label")
        .limit(rows)
        .groupBy(key)
        .agg(F.max("label").alias("label"))
    )
    return docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "label")
