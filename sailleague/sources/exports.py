"""Writing tables and exports, and reading exports back.

Tables are written as Parquet and read back, which also cuts the lineage of
the job that built them.  Per-round CSV exports have a folder for each (season,
league, round); writing a round replaces exactly that round's earlier export
and leaves the others.
"""

from __future__ import annotations

import csv
import io
import os
import uuid
from collections.abc import Iterable
from functools import partial, reduce
from itertools import groupby
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from sailleague.session import new_run_dir

ROUND_PARTITIONS = ["season", "league", "round_no"]

# How Spark names the folders of a partitioned table.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = {ord(c): f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^\x7f"]}
ROUND_FILE = "rows.csv"


def writer_tasks(spark: SparkSession) -> int:
    """How many tasks write a partitioned export.

    A per-round export costs one file per round however few bytes it holds,
    so the write is spread by file count, not by size: at least one task per
    core and per configured shuffle partition.  The count is explicit, which
    keeps adaptive execution from merging a small-in-bytes table into one
    task that would then create every round's file alone.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _write_files(folder: str, header: str, rows: Iterable[Row]) -> None:
    """Write one file for each round of ``rows``, which come sorted by round and end in a CSV line."""
    for values, lines in groupby(rows, key=lambda row: row[:-1]):
        names = [str(v).translate(ESCAPED) if v not in (None, "") else NO_VALUE for v in values]
        own = os.path.join(folder, *(f"{c}={name}" for c, name in zip(ROUND_PARTITIONS, names)))
        os.makedirs(own, exist_ok=True)
        # The file appears whole or not at all, also when a task is repeated.
        unfinished = os.path.join(own, f".{uuid.uuid4().hex}")
        with open(unfinished, "w", encoding="utf-8", newline="") as file:
            file.write(header)
            file.writelines(f"{line[-1]}\n" for line in lines)
        earlier = [name for name in os.listdir(own) if name.endswith(".csv") and name != ROUND_FILE]
        os.replace(unfinished, os.path.join(own, ROUND_FILE))
        for name in earlier:
            os.truncate(os.path.join(own, name), 0)


def write_rounds(table: DataFrame, folder: str) -> None:
    """Write a written table as CSV with a header, one folder and file for each (season, league, round).

    Rounds that the table lacks are left as they are.  ``folder`` is in the same
    store as the table.  In a local or mounted one, tasks write the files
    themselves: Spark's writer starts some six processes there for each file, and its
    driver moves the folders one by one.
    """
    # One task per round writes that round's file, instead of every task
    # writing a small file into every round folder it holds rows for.
    dealt = table.repartition(writer_tasks(table.sparkSession), *ROUND_PARTITIONS)
    store = urlparse(next(iter(table.inputFiles()), folder)).scheme
    if store != "file":
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True).partitionBy(*ROUND_PARTITIONS).csv(folder)
        return
    columns = [c for c in table.columns if c not in ROUND_PARTITIONS]
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    lines = dealt.select(*ROUND_PARTITIONS, F.to_csv(F.struct(*columns)).alias("line")).sortWithinPartitions(*ROUND_PARTITIONS)
    target = unquote(urlparse(folder).path) if folder.startswith("file:") else folder
    lines.foreachPartition(partial(_write_files, target, header.getvalue()))


def write_round_exports(tables: dict[str, DataFrame], root: str, stage: bool = True) -> DataFrame:
    """Write each table as CSV with a header, one folder per (season, league, round).

    Only the rounds present in a table are replaced.  Returns one row per
    (table, season, league, round) written with its row count.  A table that
    is not yet a written table is first staged as Parquet, so the export and
    its counts read the same rows; pass ``stage=False`` for written tables.
    """
    counts = []
    for name, df in tables.items():
        staged = write_table(df, f"{root}/_staged/{name}") if stage else df
        write_rounds(staged, f"{root}/{name}")
        counts.append(
            staged.groupBy(*ROUND_PARTITIONS)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), *ROUND_PARTITIONS, "n_rows")
        )
    return reduce(DataFrame.unionByName, counts)


def read_by_header(spark: SparkSession, folder: str, folder_columns: str = "", nested: bool = False, keep_headers: bool = False) -> DataFrame:
    """Every data line of the CSV files in a folder, beside the header of its own file.

    A CSV read of many files takes one header for all and reads the others by
    position.  Here files may order, name and leave out columns as they like.
    Returns ``_file``, ``_names`` (header names, trimmed and in lower case),
    ``_fields`` (texts) and the columns that stand in the folder names, typed by
    ``folder_columns`` (a DDL string) or else inferred.  Unreadable files and
    empty lines are skipped, as are lines that repeat the header.  Many small files are
    slow to open, so each is read once and its lines are kept in a working table.  Lines
    are parsed at the width of the widest header, which is looked up first.

    ``nested`` reads the ``.csv`` files at any depth, whatever their folders are called.
    ``keep_headers`` keeps header lines too, with an empty ``_fields``.
    """
    reader = spark.read.option("ignoreCorruptFiles", True)
    if nested:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    if folder_columns:
        reader = reader.schema(f"value string, {folder_columns}")
    lines = reader.text(folder).filter(F.col("value") != "")
    lines = lines.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_line")
    )
    lines = write_table(lines, new_run_dir(spark, "csv_lines"))
    headers = (
        lines.filter(F.col("_start") == 0)
        .groupBy("_file")
        .agg(F.min_by("value", "_line").alias("_header"))
    )
    widest = headers.agg(F.max(F.size(F.split("_header", ",")))).first()[0] or 1
    columns = [f"_c{i}" for i in range(widest)]

    def parsed(line: Column) -> Column:
        return F.inline(F.array(F.from_csv(line, ", ".join(f"{c} string" for c in columns), {"escape": '"'} if nested else None)))

    names = F.transform(F.array(*columns), lambda n: F.lower(F.trim(n))).alias("_names")
    headers = headers.select("_file", "_header", parsed(F.ltrim(F.col("_header"), F.lit("\ufeff")))).select("_file", "_header", names)
    own = lines.join(headers, "_file")
    is_header = F.col("value") == F.col("_header")
    own = own.withColumn("_is_header", is_header) if keep_headers else own.filter(~is_header).withColumn("_is_header", F.lit(False))
    # As rows of its own, a parsed line is not parsed again by each later column and filter.
    found = F.when(F.col("_is_header"), F.array().cast("array<string>")).otherwise(F.array(*columns))
    return own.select("*", parsed(F.col("value"))).withColumn("_fields", found).drop("value", "_start", "_line", "_header", "_is_header", *columns)


def field(rows: DataFrame, name: str) -> Column:
    """A column of ``read_by_header`` rows by name, as text; NULL where a file lacks it."""
    if name in rows.columns:
        return F.col(name).cast("string")
    return F.get("_fields", F.array_position("_names", name).cast("int") - 1)


def read_round_exports(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Read every per-round CSV export of a table back by column name, typed by ``schema``.

    ``schema`` lists the file columns and the partition columns.  Unreadable
    files are skipped; columns a file lacks are NULL.
    """
    wanted = StructType.fromDDL(schema)
    in_folders = ", ".join(f"{c} {wanted[c].dataType.simpleString()}" for c in ROUND_PARTITIONS)
    rows = read_by_header(spark, f"{root}/{table}", in_folders)
    return rows.select(*[field(rows, c.name.lower()).try_cast(c.dataType).alias(c.name) for c in wanted])


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


REGATTA_RESULT_TYPES = {
    "regatta_id": "long", "variant_id": "long", "place": "int",
    "season": "int", "league": "string", "round_no": "int", "row_no": "int",
}


def merge_regatta_results(spark: SparkSession, folders, output: str | None = None) -> DataFrame:
    """Union regatta result exports from several folder layouts.

    Each file is read under its own header; header names are matched
    case-insensitively; IDs and places are read as integers.  Files under
    ``output`` (the merge's own output) are excluded, so a second run does not
    read its first result back.
    """
    from sailleague.functions.labels import integral_number

    parts = []
    for folder in dict.fromkeys(f.rstrip("/") for f in folders):
        rows = read_by_header(spark, folder)
        if output:
            plain = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
            rows = rows.filter(~plain.contains(output.rstrip("/") + "/"))
        parts.append(rows.select(*[
            (field(rows, name) if typ == "string" else integral_number(field(rows, name), typ)).alias(name)
            for name, typ in REGATTA_RESULT_TYPES.items()
        ]))
    return reduce(DataFrame.unionByName, parts)
