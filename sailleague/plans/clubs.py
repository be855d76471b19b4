"""Club identity jobs: mentions, pairs, registry aliases, variants, club codes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sailleague.functions.text import clean_name, code_key
from sailleague.operators import clubs, maintenance
from sailleague.schemas import TABLE_RULES
from sailleague.session import new_run_dir
from sailleague.sources.exports import read_table_if_exists, write_table
from sailleague.sources.tables import club_changes, club_registry, sheet_cells


def extract_club_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every team code and name written on any sheet."""
    return clubs.extract_club_mentions(sheet_cells(spark, folder))


def normalize_club_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Club change rows with a tidy name and a code comparison key."""
    return club_changes(spark, folder).select(
        "seq", "code", "name", code_key("code").alias("code_key"), clean_name("name").alias("name_clean")
    )


def distinct_club_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (code key, name) with the most used code spelling."""
    return clubs.distinct_club_pairs(clubs.extract_club_mentions(sheet_cells(spark, folder)))


def explode_club_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registered club and alias code key."""
    return clubs.explode_club_aliases(club_registry(spark, folder))


def unmapped_club_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code keys in the sheets that the registry does not list."""
    mentions = clubs.extract_club_mentions(sheet_cells(spark, folder))
    return clubs.unmapped_club_codes(mentions, clubs.explode_club_aliases(club_registry(spark, folder)))


def club_variants(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Club variants and unmapped code keys, computed from sheets and registry."""
    pairs = clubs.distinct_club_pairs(clubs.extract_club_mentions(sheet_cells(spark, folder)))
    return clubs.build_club_variants(pairs, clubs.explode_club_aliases(club_registry(spark, folder)))


def pick_variant_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """The first and last variant of every code key."""
    variants, _ = club_variants(spark, folder)
    return clubs.pick_variant_per_code(variants)


def club_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Code keys written under several names, with the mentions of each."""
    return clubs.club_name_conflicts(clubs.extract_club_mentions(sheet_cells(spark, folder)))


def club_code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per code key, a representative name and the number of mentions."""
    return clubs.club_code_frequency(clubs.extract_club_mentions(sheet_cells(spark, folder)))


def build_club_variants_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole club-identity job.

    Writes the club_variants table, the unmapped code keys and the variants
    as SQL insert statements under ``out_dir`` (a new folder under the work
    root by default) and returns the written variants.
    """
    out = out_dir or new_run_dir(spark, "club_variants")
    # The variants and the unmapped codes are two outputs of the same pairs;
    # the pairs (one row per code key and name) are built from the sheets
    # once and read back for both.
    pairs = write_table(
        clubs.distinct_club_pairs(clubs.extract_club_mentions(sheet_cells(spark, folder))), f"{out}/_work/pairs"
    )
    variants, unmapped = clubs.build_club_variants(pairs, clubs.explode_club_aliases(club_registry(spark, folder)))
    written = write_table(variants, f"{out}/club_variants")
    write_table(unmapped, f"{out}/unmapped_codes")
    clubs.insert_statements(written).select("statement").write.mode("overwrite").text(f"{out}/insert_statements")
    return written


def export_insert_statements(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Club variants as SQL insert statements, also written as a text file."""
    out = out_dir or new_run_dir(spark, "insert_statements")
    variants, _ = club_variants(spark, folder)
    statements = write_table(clubs.insert_statements(variants), f"{out}/statements_table")
    statements.select("statement").write.mode("overwrite").text(f"{out}/insert_statements")
    return statements


CLUB_CODE_LENGTHS = {"code": TABLE_RULES["club_codes"].max_length["code"], "name": TABLE_RULES["club_codes"].max_length["name"]}


def load_club_codes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the club upsert statements in order; returns the club code table.

    The current table under ``out_dir`` (if any) is read, the statements are
    applied on top (greatest ``seq`` per exact code wins), and the result
    replaces the table.  Applying the same statements again changes nothing.
    """
    out = out_dir or new_run_dir(spark, "club_codes")
    path = f"{out}/club_codes"
    current = read_table_if_exists(spark, path)
    if current is not None:
        current = current.checkpoint(eager=True)
    changes = club_changes(spark, folder).select("code", "name", "seq")
    latest = maintenance.upsert_latest(current, changes, "code", "seq")
    return write_table(latest.select("code", "name", "seq"), path)


def append_typed(spark: SparkSession, folder: str, out_dir: str | None = None, loaded_at=None) -> DataFrame:
    """Append the club change batch to the club code log, typed and stamped.

    Every row is appended as is (nothing merges or drops) with the load time;
    ``too_long`` marks codes over 10 or names over 100 characters.  Returns
    the appended batch.
    """
    out = out_dir or new_run_dir(spark, "club_code_log")
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    typed = maintenance.append_typed(
        club_changes(spark, folder), "code string, name string, loaded_at timestamp", stamp, CLUB_CODE_LENGTHS
    )
    typed.write.mode("append").parquet(f"{out}/club_codes_log")
    log = spark.read.parquet(f"{out}/club_codes_log")
    return log.filter(F.col("loaded_at") == F.lit(stamp).cast("timestamp")).select("seq", "code", "name", "too_long")
