"""Deal documents into shards of nearly equal bytes.

Documents are ordered by the CRC-32 of their text, then by a hash of their key,
so an order by content mixes sources and languages and brings copies together.
Splitters drawn from a sample weighted by size cut this order into many ranges,
overfull ones are cut again (see ``ranges``), and sizes are added up inside each
range and over the ranges before it.  A document's shard follows from the bytes
before it: a shard differs from its share by less than a document and a group of
copies at either end.

Equal texts share a shard, unless they take more than ``GROUP`` of one: then the
group is cut where a shard is full, so no group of copies makes a shard too large.

A document's size is the UTF-8 bytes of its text and ``OVERHEAD`` for its frame.
Null texts count as empty.  Rows that repeat a key, or have none, each get a place
of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sailleague.llm.batches import read_table
from sailleague.llm.packed import write_table
from sailleague.llm.ranges import SAMPLES, even_ranges

SHARDS = 24
OVERHEAD = 8
GROUP = 0.01
RANGES_PER_SHARD = 8


def _placed(docs: DataFrame, shards: int, key: str, text: str, columns: list[str], samples: int) -> DataFrame:
    """``kept`` (a struct of the columns), size, CRC-32, shard, and ``nth``: the row's number in the order of all."""
    size = (F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)) + OVERHEAD).cast("long")
    crc = F.crc32(F.coalesce(F.col(text).cast("string"), F.lit("")))
    value = F.col("crc") * (1 << 31) + F.xxhash64("key").bitwiseAND((1 << 31) - 1)
    rows = docs.select(F.col(key).alias("key"), F.struct(*columns).alias("kept"), size.alias("weight"), crc.alias("crc")).withColumn("value", value)
    ranges = even_ranges(write_table(rows.select("value", "weight"), "shard-sizes"), shards * RANGES_PER_SHARD, samples)
    total = max(int(ranges.weights.sum()), 1)

    # Both windows use one sort inside each range.
    order = Window.partitionBy("range").orderBy("crc", "value", "key").rowsBetween(Window.unboundedPreceding, 0)
    copies = Window.partitionBy("range", "crc")
    inside = rows.withColumn("range", ranges.of(F.col("value"))).withColumns({"before": F.sum("weight").over(order) - F.col("weight"), "nth": F.count(F.lit(1)).over(order) - 1})
    inside = inside.withColumns({"group_before": F.min("before").over(copies), "group": F.sum("weight").over(copies)})
    # One row for each range, so its size follows from the shards and millions of documents.
    placed = inside.join(F.broadcast(ranges.starts(docs.sparkSession)), "range")
    start = F.when(F.col("group") <= int(GROUP * total / shards), F.col("group_before")).otherwise(F.col("before")) + F.col("weight_before")
    shard = F.floor(start / total * shards).cast("int")
    return placed.select("kept", "weight", "crc", F.least(shard, F.lit(shards - 1)).alias("shard"), (F.col("nth") + F.col("rows_before")).alias("nth"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Per document: its key, size, the text's CRC-32, its shard, and its slot there, from 0 without gaps."""
    placed = write_table(_placed(docs, shards, key, text, [key], samples), "shards")
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(firsts), "shard").select(
        f"kept.`{key}`", F.col("weight").alias("size"), F.col("crc").alias("text_crc32"), "shard", (F.col("nth") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> str:
    """Write the documents, all columns as they are, as Parquet with a folder for each shard; returns the shard column's name.

    That is ``shard``, behind underscores if the documents have such a column.
    """
    name = "shard"
    while name in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    columns = [f"`{c.replace('`', '``')}`" for c in docs.columns]
    placed = _placed(docs, shards, key, text, columns, SAMPLES)
    placed.select("kept.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(folder)
    return name


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
