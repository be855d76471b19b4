"""Result sheets as CSV files: decoding mixed encodings and reading cells.

Sheets are small files, so each is read whole (``binaryFile``), decoded and
split into lines on the executors.  Every file keeps its own header, which a
multi-file CSV read cannot do: there a sheet with a different width would be
read by position under another sheet's header.

Decoding tries UTF-8 (a byte-order mark is dropped), then cp1250 (the Central
European code page), then Latin-1 when cp1250 meets an undefined byte.
"""

from __future__ import annotations

import csv
import io
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes that cp1250 leaves undefined; a file holding one is read as Latin-1.
CP1250_UNDEFINED = ("81", "83", "88", "90", "98")


def listed_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every file under ``root``; its content is only read if a job selects it."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("ignoreCorruptFiles", "true")
        .load(root)
    )


def relative_path(path: Column, root: str) -> Column:
    """A file's path below ``root``."""
    return F.regexp_extract(path, f"{re.escape(root.rstrip('/'))}/(.*)$", 1)


def empty_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """The files of no length under ``root`` as ``path``.

    Spark lists but never reads them, so their names come from its listing.
    """
    names = [(unquote(name),) for name in listed_files(spark, root, pattern).inputFiles()]
    listed = spark.createDataFrame(names, "path string").select(relative_path(F.col("path"), root).alias("path"))
    return listed.join(listed_files(spark, root, pattern).select(relative_path(F.col("path"), root).alias("path")), "path", "left_anti")


def unread_files(spark: SparkSession, root: str, read: DataFrame, pattern: str = "*.csv") -> DataFrame:
    """The files under ``root`` that are missing among those ``read``, with a reason."""
    listed = listed_files(spark, root, pattern).select(relative_path(F.col("path"), root).alias("path"))
    unreadable = listed.join(read.select("path"), "path", "left_anti").withColumn("reason", F.lit("unreadable file"))
    return unreadable.unionByName(empty_files(spark, root, pattern).withColumn("reason", F.lit("empty file")))


def decode_sheet_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every readable file under ``root`` as text, with the encoding it was read in.

    Returns ``path`` (relative to ``root``), ``encoding``, ``text`` and ``modified_at``.  Reading
    cp1250 needs Java's full charset list, which this job switches on for the
    session (``spark.sql.legacy.javaCharsets``).
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    files = listed_files(spark, root, pattern)
    utf8 = F.is_valid_utf8(F.col("content"))
    has_bom = F.hex(F.substring(F.col("content"), 1, 3)) == "EFBBBF"
    undefined = "^(?:..)*?(?:" + "|".join(CP1250_UNDEFINED) + ")"
    cp1250_ok = ~F.hex(F.col("content")).rlike(undefined)
    encoding = (
        F.when(utf8, F.when(has_bom, "utf-8-sig").otherwise("utf-8"))
        .when(cp1250_ok, "cp1250")
        .otherwise("latin-1")
    )
    text = (
        F.when(utf8, F.regexp_replace(F.decode("content", "UTF-8"), r"^\x{FEFF}", ""))
        .when(cp1250_ok, F.decode("content", "windows-1250"))
        .otherwise(F.decode("content", "ISO-8859-1"))
    )
    path = relative_path(F.col("path"), root)
    return files.select(path.alias("path"), encoding.alias("encoding"), text.alias("text"), F.col("modificationTime").alias("modified_at"))


@F.udf(T.ArrayType(T.ArrayType(T.StringType())), useArrow=True)
def csv_records(text: str) -> list[list[str]]:
    """The records of a CSV text; commas, doubled quotes and line breaks inside quotes belong to the cell."""
    csv.field_size_limit(len(text) + 1)
    return list(csv.reader(io.StringIO(text, newline="")))


def cells_from_text(files: DataFrame, modified_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Long-form cells of decoded CSV sheets, each under its own header.

    ``files`` has ``path`` and ``text``.  Returns ``(cells, rejects)``: cells
    ``(path, row_no, col_no, header, value, modified_at)`` with ``row_no``
    counting data records from 1; rejects list files without any.  A column with an
    empty header keeps its place, a short record is filled with empty cells, and
    what stands beyond the last header is left out.
    """
    stamp = modified_at if modified_at is not None else F.current_timestamp()
    read = files.select("path", csv_records("text").alias("records"), stamp.alias("modified_at"))
    rows = read.select("path", "modified_at", F.get("records", 0).alias("headers"), F.posexplode(F.slice("records", 2, F.size("records"))).alias("place", "fields"))

    def cell(header: Column, i: Column) -> Column:
        return F.struct(i.alias("col_no"), header.alias("header"), F.coalesce(F.get("fields", i), F.lit("")).alias("value"))

    cells = rows.filter(F.size("fields") > 0).select(
        "path", (F.col("place") + 1).alias("row_no"), F.inline(F.transform("headers", cell)), "modified_at"
    )
    text = F.trim(F.col("text"))
    empty = read.filter(F.size("records") < 2).join(files.select("path", text.alias("text")), "path").select(
        "path", F.when(F.col("text") == "", "empty file").otherwise("no rows below the header").alias("reason")
    )
    return cells, empty


def scan_mixed_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Decode a folder of sheets in mixed encodings; one row per file.

    Adds the number of non-empty lines (header included).
    """
    files = decode_sheet_files(spark, root)
    lines = F.split(F.col("text"), r"\r?\n")
    return files.select(
        "path", "encoding",
        F.size(F.filter(lines, lambda x: x != "")).alias("n_lines"),
        "text",
    )
