"""Appearance jobs: survey, roster list, entry forms and inferred rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sailleague.functions.text import ascii_slug
from sailleague.operators import appearances, clubs, results, survey
from sailleague.plans.clubs import club_variants
from sailleague.session import new_run_dir
from sailleague.sources.exports import write_csv, write_table
from sailleague.sources.tables import participant_entries, roster_rows, sailor_master, sheet_cells, survey_answers


def _picks(spark: SparkSession, folder: str) -> DataFrame:
    variants, _ = club_variants(spark, folder)
    return clubs.pick_variant_per_code(variants)


def _written_regattas(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The regatta table, written once under ``out`` for the job's several outputs.

    A job that writes appearances and rejects runs one Spark job per output;
    the small lookups they share (one row per round, one per code) are built
    from the sheets once and read back, instead of once per output.
    """
    return write_table(results.build_regattas(sheet_cells(spark, folder)), f"{out}/_work/regattas")


def _written_picks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The chosen variant per code, written once under ``out`` (see ``_written_regattas``)."""
    return write_table(_picks(spark, folder), f"{out}/_work/variant_picks")


def coerce_survey_fields(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed survey rows (IDs and place as integers); dropped rows are written to ``rejects`` under ``out_dir``."""
    kept, rejects = survey.coerce_survey_fields(survey_answers(spark, folder))
    write_table(rejects, f"{out_dir or new_run_dir(spark, 'survey_fields')}/rejects")
    return kept


def match_variants(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every survey row with the first variant of its code, known or not.

    The distinct unknown codes are written, sorted, to ``unknown_codes`` under ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "match_variants")
    rows, unknown = appearances.match_variants(survey_answers(spark, folder), _written_picks(spark, folder, out))
    write_table(unknown, f"{out}/unknown_codes")
    return rows


def match_regattas(spark: SparkSession, folder: str) -> DataFrame:
    """Entry form rows with the regatta of their season, league and round."""
    regattas = results.build_regattas(sheet_cells(spark, folder))
    return appearances.match_regattas(participant_entries(spark, folder), regattas).drop("club")


def appearances_from_survey(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Appearances from survey answers.

    Writes the appearances table, the reject list and the sorted unknown
    codes under ``out_dir``; returns the written appearances.
    """
    out = out_dir or new_run_dir(spark, "appearances_survey")
    picks = _written_picks(spark, folder, out)
    apps, rejects, unknown = appearances.appearances_from_survey(survey_answers(spark, folder), picks)
    write_table(rejects, f"{out}/rejects")
    write_table(unknown, f"{out}/unknown_codes")
    return write_table(apps, f"{out}/appearances")


def appearances_from_roster_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Appearances from league season rosters; writes table and rejects."""
    out = out_dir or new_run_dir(spark, "appearances_roster")
    apps, rejects = appearances.appearances_from_roster_list(
        roster_rows(spark, folder), sailor_master(spark, folder),
        _written_regattas(spark, folder, out), _written_picks(spark, folder, out),
    )
    write_table(rejects, f"{out}/rejects")
    return write_table(apps, f"{out}/appearances")


def appearances_from_entries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Appearances from entry forms; writes table and rejects."""
    out = out_dir or new_run_dir(spark, "appearances_entries")
    apps, rejects = appearances.appearances_from_entries(
        participant_entries(spark, folder), _written_regattas(spark, folder, out), _written_picks(spark, folder, out)
    )
    write_table(rejects, f"{out}/rejects")
    return write_table(apps, f"{out}/appearances")


def unify_appearances(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One appearance table from survey, rosters and entry forms, with the sources of each row.

    Writes ``appearances`` and ``unlisted_entries`` (entries whose sailor is not on the
    sailor list) under ``out_dir``; returns the written appearances.
    """
    out = out_dir or new_run_dir(spark, "unified_appearances")
    apps, unlisted = appearances.unify_appearances(
        survey_answers(spark, folder), roster_rows(spark, folder), participant_entries(spark, folder), sailor_master(spark, folder), _written_regattas(spark, folder, out)
    )
    write_table(unlisted, f"{out}/unlisted_entries")
    return write_table(apps, f"{out}/appearances")


def infer_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds each rostered sailor sailed, inferred from the team's results."""
    rr = results.build_regatta_results(sheet_cells(spark, folder))
    return appearances.infer_appearances(roster_rows(spark, folder), rr)


def write_table_and_rejects(
    spark: SparkSession, folder: str, out_dir: str | None = None, label: str = "Ekstraklasa"
) -> DataFrame:
    """Write survey appearances as CSV with the reject list beside it.

    Files are named by an ASCII slug of ``label``; the reject file is written
    only when there are rejects.  Returns one row per file written:
    kind, slug and row count.
    """
    out = out_dir or new_run_dir(spark, "appearance_csv")
    apps, rejects, _ = appearances.appearances_from_survey(survey_answers(spark, folder), _picks(spark, folder))
    slug = spark.range(1).select(ascii_slug(F.lit(label)).alias("slug")).first()["slug"]
    staged = write_table(apps, f"{out}/_staged/table")
    staged_rejects = write_table(rejects, f"{out}/_staged/rejects")
    write_csv(staged, f"{out}/appearances_{slug}")
    written = [staged.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("table").alias("kind"), "n_rows")]
    if not staged_rejects.isEmpty():
        write_csv(staged_rejects, f"{out}/appearances_{slug}_rejects")
        written.append(
            staged_rejects.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("rejects").alias("kind"), "n_rows")
        )
    result = written[0] if len(written) == 1 else written[0].unionByName(written[1])
    return result.select("kind", F.lit(slug).alias("slug"), "n_rows")
