"""Ingest only the rounds whose results changed.

A run compares every round with what the last run knew of it, in two steps.  A
digest of the counted sheet's cells tells which rounds can differ at all; only
those are rebuilt, and a digest of their table rows tells which do.  Digests ignore
the order of rows, repeated rows and modification times.

Nothing is ever replaced.  A run writes the rows of its new and changed rounds to
folders of its own, and last the ``rounds`` table, which says in which run's folder
each round's rows are.  A run that breaks off before that leaves no trace for readers,
and the next one takes its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sailleague.operators import results, sheets
from sailleague.session import new_run_dir
from sailleague.sources.exports import read_table_if_exists, write_round_exports, write_table
from sailleague.sources.tables import sheet_cells

TABLES = ("regattas", "races", "race_results", "regatta_results")
ROUND = ("season", "league", "round_no")


def round_column() -> Column:
    """The round as one value, which equals itself even where the season is missing."""
    return F.struct(*ROUND).alias("round")


def _digest(columns: list[str]) -> Column:
    """A digest of distinct rows in any order: their number and the parity of each bit of two hashes."""
    return F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns)), F.bit_xor(F.xxhash64(F.lit(1), *columns)))


def known_rounds(spark: SparkSession, out: str) -> DataFrame | None:
    """What the latest run that had to do with a round wrote of it."""
    table = read_table_if_exists(spark, f"{out}/rounds")
    if table is None:
        return None
    newest = F.row_number().over(Window.partitionBy("round").orderBy(F.desc("run")))
    return table.withColumn("newest", newest).filter("newest = 1").drop("newest")


def read_rounds(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table as of the last run: each round's rows from the run that wrote them."""
    current = known_rounds(spark, out).filter("rows_run IS NOT NULL").select("round", F.col("rows_run").alias("run"))
    rows = spark.read.parquet(f"{out}/{table}").withColumn("round", round_column())
    return rows.join(current, ["round", "run"], "left_semi").drop("round", "run")


def ingest_changed(cells: DataFrame, out: str) -> DataFrame:
    """Bring the tables under ``out`` up to date with the sheets; returns every round with its status.

    ``status`` is new, changed or unchanged since the last run, and ``n_results`` the
    round's race results.  Rows and CSV exports of new and changed rounds are written
    to ``<table>/run=<n>`` and ``exports/run=<n>``, the sheets that do not count to
    ``rejects``.
    """
    spark = cells.sparkSession
    known = known_rounds(spark, out)
    run = 0 if known is None else known.agg(F.max("run")).first()[0] + 1
    if known is None:
        known = spark.createDataFrame([], "round struct<season int, league string, round_no int>, run int, source string, content string, rows_run int, n_results long")
    work = f"{out}/_work/run={run}"

    catalog = write_table(sheets.sheet_catalog(cells), f"{work}/sheet_catalog")
    write_table(catalog.filter("NOT counted").select("path", *ROUND, "reason"), f"{out}/rejects")
    counted = catalog.filter("counted").select("path", *ROUND, "city", "regatta_id")
    own = ["path", "row_no", "col_no", "header", "value"]
    digests = cells.join(counted.select("path"), "path", "left_semi").select(*own).distinct().groupBy("path").agg(_digest(own).alias("source"))
    last = known.select("round", F.col("source").alias("last_source"), F.col("content").alias("last_content"), F.col("rows_run").alias("last_run"), F.col("n_results").alias("last_results"))
    rounds = write_table(counted.join(digests, "path").withColumn("round", round_column()).join(last, "round", "left"), f"{work}/rounds")

    # A round that was gone and is back has no rows to keep.
    same = F.coalesce((F.col("source") == F.col("last_source")) & F.col("last_run").isNotNull(), F.lit(False))
    suspects = rounds.filter(~same)
    annotated = sheets.annotate_cells(sheets.dedupe_cells(cells.join(suspects.select("path"), "path", "left_semi")))
    rebuilt = write_table(annotated.join(suspects.select(*counted.columns), "path"), f"{work}/counted_cells")
    tables = {
        "regattas": results.regattas_from_catalog(catalog.join(suspects.select("path"), "path", "left_semi")),
        "races": results.races_from_counted(rebuilt),
        "race_results": results.race_results_from_counted(rebuilt).select(*results.RACE_RESULT_COLUMNS),
        "regatta_results": results.regatta_results_from_counted(rebuilt),
    }
    contents = [df.groupBy(round_column()).agg(_digest(df.columns).alias("digest"), F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(name)) for name, df in tables.items()]
    content = reduce(DataFrame.unionByName, contents).groupBy("round").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat_ws(" ", "table", "digest"))), ", ").alias("content"),
        F.coalesce(F.max(F.when(F.col("table") == "race_results", F.col("n"))), F.lit(0)).alias("n_results"),
    )
    kept = F.coalesce((F.col("content") == F.col("last_content")) & F.col("last_run").isNotNull(), F.lit(False))
    status = F.when(kept, "unchanged").when(F.col("last_run").isNull(), "new").otherwise("changed")
    judged = write_table(suspects.join(content, "round").withColumn("status", status), f"{work}/judged")

    written = judged.filter("status != 'unchanged'").select("round")
    gone = known.filter("rows_run IS NOT NULL").join(rounds, "round", "left_anti")
    if not written.isEmpty():
        rows = {name: df.withColumn("round", round_column()).join(written, "round", "left_semi").select(*df.columns) for name, df in tables.items()}
        rows = {name: write_table(df, f"{out}/{name}/run={run}") for name, df in rows.items()}
        write_round_exports(rows, f"{out}/exports/run={run}", stage=False)
    if not (judged.isEmpty() and gone.isEmpty()):
        rows_run = F.when(F.col("status") == "unchanged", F.col("last_run")).otherwise(F.lit(run)).cast("int")
        news = judged.select("round", "source", "content", rows_run.alias("rows_run"), "n_results").unionByName(
            gone.select("round", "source", "content", F.lit(None).cast("int").alias("rows_run"), F.lit(0).cast("long").alias("n_results"))
        )
        write_table(news, f"{out}/rounds/run={run}")
    return judged.select("round.*", "status", "n_results").unionByName(
        rounds.filter(same).select("round.*", F.lit("unchanged").alias("status"), F.col("last_results").alias("n_results"))
    )


def ingest_changed_rounds(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bring the league tables under ``out_dir`` up to date, rebuilding and exporting only rounds that changed."""
    return ingest_changed(sheet_cells(spark, folder), out_dir or new_run_dir(spark, "changed_rounds"))
