"""League fact tables built from the counted result sheets.

* ``regattas``: one row per counted sheet (one round of one league in a season);
* ``races``: one row per race or final column of a counted sheet;
* ``race_results``: place and penalty of every team row in every race;
* ``regatta_results``: each team's overall place as written in the sheet.

The place in a regatta is read from the sheet, never recomputed from races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sailleague.functions.scoring import overall_place
from sailleague.operators.sheets import (
    annotate_cells,
    counted_cells,
    dedupe_cells,
    race_id_column,
    scored_cells,
    sheet_catalog,
    team_columns,
)

ROUND_KEY = ["season", "league", "round_no"]


def build_regattas(cells: DataFrame) -> DataFrame:
    """The regatta dimension: one row per counted sheet.

    ``name`` is ``<league> - Runda <n>``; the ID is the stable ID of (league,
    season, round).  Different regattas may share an ID; both rows stay.
    """
    return regattas_from_catalog(sheet_catalog(cells))


def regattas_from_catalog(catalog: DataFrame) -> DataFrame:
    """Regatta rows of the counted sheets of a sheet catalog."""
    return catalog.filter("counted").select(
        "season", "league", "round_no", "regatta_id",
        F.format_string("%s - Runda %d", F.col("league"), F.col("round_no")).alias("name"),
        "city", "path",
    )


def build_races(cells: DataFrame) -> DataFrame:
    """The race dimension: one row per race or final column of a counted sheet.

    The race number comes from the header (``F2`` is 2 even when first); the
    final ``FNL`` is race 0 and flagged.  A sheet without races gives no rows.
    """
    return races_from_counted(counted_cells(cells))


def races_from_counted(counted: DataFrame) -> DataFrame:
    """Race rows from annotated cells of counted sheets."""
    c = counted.filter(F.col("role").isin("race", "final"))
    return c.dropDuplicates(["path", "col_no"]).select(
        *ROUND_KEY, "regatta_id",
        F.col("h").alias("race_label"),
        "race_no",
        (F.col("role") == "final").alias("is_final"),
        race_id_column(),
    )


def race_results_detail(cells: DataFrame) -> DataFrame:
    """Scored race cells of counted sheets, with every key and ID attached."""
    return race_results_from_counted(counted_cells(cells))


def race_results_from_counted(counted: DataFrame) -> DataFrame:
    """Scored race result rows from annotated cells of counted sheets."""
    c = scored_cells(counted)
    return c.select(
        *ROUND_KEY,
        F.col("h").alias("race_label"),
        "row_no", "race_no", "regatta_id", "path", "col_no",
        race_id_column(),
        *team_columns(),
        "place", "penalty", "imputed",
        F.lit(0).alias("boat_no"),
    )


RACE_RESULT_COLUMNS = [
    "season", "league", "round_no", "race_label", "row_no", "race_id", "variant_id",
    "code_key", "name", "place", "penalty", "imputed", "boat_no",
]


def build_race_results(cells: DataFrame) -> DataFrame:
    """Place and penalty of every team row in every race of every counted sheet.

    Blank cells are included and scored; the count is team rows x race
    columns per sheet.  ``boat_no`` is always 0 in sheet data.
    """
    return race_results_detail(cells).select(*RACE_RESULT_COLUMNS)


def build_regatta_results(cells: DataFrame) -> DataFrame:
    """Each team's overall place as written in the place column of its sheet.

    Only rows whose place cell holds an integer are kept (its first run of
    digits); a sheet without a place column gives no rows.
    """
    return regatta_results_from_counted(counted_cells(cells, team_only=True))


def regatta_results_from_counted(counted: DataFrame) -> DataFrame:
    """Regatta result rows from annotated cells of counted sheets."""
    c = counted.filter(F.col("role") == "place")
    return (
        c.select(*ROUND_KEY, "row_no", "regatta_id", *team_columns(), overall_place("value").alias("place"))
        .filter(F.col("place").isNotNull())
        .select(*ROUND_KEY, "row_no", "regatta_id", "variant_id", "code_key", "name", "place")
    )


def sheet_rejects(cells: DataFrame) -> DataFrame:
    """Sheets that do not count, with the reason."""
    return sheet_catalog(cells).filter(~F.col("counted")).select(
        "path", "season", "league", "round_no", "reason"
    )
