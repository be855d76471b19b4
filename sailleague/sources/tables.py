"""Readers for the league's raw input tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet``.  Readers select
only the named columns, so Spark prunes every other column at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw input tables and their columns.
RAW_TABLES = {
    "sheet_cells": ("path", "row_no", "col_no", "header", "value", "modified_at"),
    "roster_rows": ("path", "row_no", "sailor", "club", "round"),
    "sailor_master": ("sailor_id", "first_name", "last_name", "boat_role", "email"),
    "club_registry": ("registry_id", "codes", "name"),
    "club_changes": ("seq", "code", "name"),
    "survey_answers": ("sailor_ref", "regatta_ref", "code", "regatta_place", "training"),
    "participant_entries": ("first_name", "last_name", "round", "club", "event"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read one raw table, keeping only ``columns`` (all known ones by default)."""
    cols = list(columns) if columns is not None else list(RAW_TABLES[name])
    return spark.read.parquet(table_path(folder, name)).select(*cols)


def sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Result sheets in long form: one row per non-header cell."""
    return read_table(spark, folder, "sheet_cells")


def roster_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_rows")


def sailor_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sailor_master")


def club_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "club_registry")


def club_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "club_changes")


def survey_answers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_answers")


def participant_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "participant_entries")
