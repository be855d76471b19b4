"""Jobs over the result sheets: roles, scoring, dimension and fact tables.

Every job takes a session and the folder holding the raw tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sailleague.functions.ids import race_key, regatta_key, stable_id, variant_key
from sailleague.functions.text import clean_name, code_key
from sailleague.operators import comparisons, ratings, results, sheets
from sailleague.session import new_run_dir, work_root
from sailleague.sources.exports import write_table
from sailleague.sources.tables import sheet_cells


def scan_result_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every result sheet with season, league, round and city from its path."""
    return sheets.scan_result_tree(sheet_cells(spark, folder))


def classify_sheet_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The role of every column of every sheet."""
    return sheets.classify_sheet_columns(sheet_cells(spark, folder))


def sheet_max_place(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet, the worst place written in a race or final cell."""
    return sheets.sheet_max_place(sheet_cells(spark, folder))


def score_race_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every race and final cell scored as place, penalty and imputed flag."""
    return sheets.score_race_cells(sheet_cells(spark, folder))


def unpivot_race_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per team row and race column, with the row's code and name."""
    return sheets.unpivot_race_cells(sheet_cells(spark, folder))


def conform_headers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Canonical code, name and place cells per team row; sheets without a code column go to ``rejects`` under ``out_dir``."""
    out = out_dir or new_run_dir(spark, "conform_headers")
    rows, rejects = sheets.conform_headers(write_table(sheets.canonical_rows(sheet_cells(spark, folder)), f"{out}/_work/rows"))
    write_table(rejects, f"{out}/rejects")
    return rows


def round_sheet_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds with more than one sheet: the kept sheet and the rejected ones."""
    return sheets.round_sheet_conflicts(sheet_cells(spark, folder))


def build_regattas(spark: SparkSession, folder: str) -> DataFrame:
    """The regatta dimension: one row per counted sheet."""
    return results.build_regattas(sheet_cells(spark, folder))


def build_races(spark: SparkSession, folder: str) -> DataFrame:
    """The race dimension: one row per race or final column of a counted sheet."""
    return results.build_races(sheet_cells(spark, folder))


def build_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Place and penalty of every team in every race of every counted sheet."""
    return results.build_race_results(sheet_cells(spark, folder))


def build_regatta_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's overall place as written in its sheet."""
    return results.build_regatta_results(sheet_cells(spark, folder))


def sheet_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What differs between the sheet that counts for a round and its other sheets."""
    return comparisons.sheet_corrections(sheet_cells(spark, folder))


def audit_sheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Team rows whose written total or overall place does not follow from their race places."""
    return comparisons.audit_sheet_totals(sheets.counted_cells(sheet_cells(spark, folder)))


def team_head_to_head(spark: SparkSession, folder: str, season: int | None = None, league: str | None = None) -> DataFrame:
    """Per league season and pair of teams, how often each finished ahead of the other."""
    rows = results.race_results_detail(sheet_cells(spark, folder))
    wanted = {"season": season, "league": league}
    return comparisons.team_head_to_head(reduce(lambda df, kv: df.filter(F.col(kv[0]) == kv[1]), [kv for kv in wanted.items() if kv[1] is not None], rows))


def rate_teams_across_leagues(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's strength on one scale, since points of different leagues don't compare."""
    work_root(spark)  # names the folder for checkpoints where the session has none
    return ratings.rate_teams(team_head_to_head(spark, folder))


def regatta_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct regattas (ID, league, round, season): the roster lookup."""
    r = results.build_regattas(sheet_cells(spark, folder))
    return r.select("regatta_id", "league", "round_no", "season").distinct()


def stable_id_keys(cells: DataFrame) -> DataFrame:
    """Every regatta, race and club-variant key text found in counted-round sheets.

    Every sheet with a round number counts here, displaced or not; a sheet
    without a code column gives its team rows an empty code key.
    """
    h = F.col("h")
    # The header alone makes a race column, so only each sheet's headers are dealt out,
    # and a path is taken apart once for each sheet.
    headers = cells.select("path", "header").distinct().groupBy("path").agg(F.collect_list("header").alias("headers"))
    fields = F.struct(*[column.alias(name) for name, column in sheets.path_fields("path").items()])
    tree = headers.select("headers", F.inline(F.array(fields))).filter("round_no IS NOT NULL")
    regatta = tree.select(F.lit("regatta").alias("kind"), regatta_key("league", "season", "round_no").alias("key_text"))
    columns = tree.select("league", "season", "round_no", F.explode("headers").alias("header")).select("*", sheets.clean_header("header").alias("h"))
    races = columns.select("*", sheets.race_role(h).alias("role")).filter("role IS NOT NULL")
    race = races.select(
        F.lit("race").alias("kind"), race_key("league", "season", "round_no", sheets.race_number_of(F.col("role"), h), "h").alias("key_text")
    )
    # A variant needs the code and name columns alone.  A row without any such cell has an empty code and name.
    teams = sheets.annotate_cells(sheets.dedupe_cells(sheets.team_cells(cells))).filter("row_first")
    has_team = F.coalesce(F.max(sheets.is_team_header(sheets.clean_header("header"))), F.lit(False))
    bare = cells.groupBy("path", "row_no").agg(has_team.alias("has_team")).filter("NOT has_team")
    no_text = F.lit(None).cast("string")
    named = teams.select("path", "row_code", "row_name").unionByName(bare.select("path", no_text.alias("row_code"), no_text.alias("row_name")))
    variant = named.select("row_code", "row_name", F.inline(F.array(fields))).filter("round_no IS NOT NULL").select(
        F.lit("variant").alias("kind"),
        variant_key(clean_name(F.col("row_name")), code_key(F.col("row_code"))).alias("key_text"),
    )
    return reduce(DataFrame.unionByName, [regatta, race, variant]).distinct()


def assign_stable_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable IDs of every regatta, race and club variant in the sheets."""
    keys = stable_id_keys(sheet_cells(spark, folder))
    return keys.select("kind", "key_text", stable_id("key_text").alias("id"))


def club_variant_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stable IDs shared by two or more different keys of the same kind."""
    ids = assign_stable_ids(spark, folder)
    return (
        ids.groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.min("key_text").alias("first_key"))
        .filter(F.col("n_keys") >= 2)
    )
