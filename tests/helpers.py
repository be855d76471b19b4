"""Shared test helpers: DuckDB reference runs and multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = (
    "sheet_cells", "roster_rows", "sailor_master", "club_registry",
    "club_changes", "survey_answers", "participant_entries",
)


def data_dir(name: str) -> str:
    """A test table folder under ``TEST_DATA_DIR`` (sf0.001, sf0.01, odd...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return rel.fetchall()


def norm(v):
    """A comparable form of a value: numbers as rounded floats, times as UTC text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_df, folder: str, sql: str) -> tuple[int, int, list, list]:
    """Rows only in Spark's result, and rows only in the SQL's, as counts and samples."""
    cols = spark_df.columns
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(duck_rows(folder, sql, cols))
    extra = got - want
    missing = want - got
    return sum(extra.values()), sum(missing.values()), list(extra)[:5], list(missing)[:5]
