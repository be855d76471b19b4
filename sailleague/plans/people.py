"""Sailor and roster jobs: name keys, IDs, roster matching, label rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sailleague.functions.labels import classify_league, extract_club_code
from sailleague.operators import results, rosters, suggestions
from sailleague.session import new_run_dir
from sailleague.sources.exports import read_by_header, write_table
from sailleague.sources.sheet_files import empty_files, relative_path
from sailleague.sources.tables import participant_entries, roster_rows, sailor_master, sheet_cells


def build_sailor_table(spark: SparkSession, folder: str) -> DataFrame:
    """The sailor table built from roster names."""
    return rosters.build_sailor_table(roster_rows(spark, folder))


def normalize_person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed sailor with an accent-folded name key."""
    return rosters.normalize_person_names(sailor_master(spark, folder))


def assign_name_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sailor IDs computed from folded entry-form names."""
    return rosters.assign_name_ids(participant_entries(spark, folder))


def assign_legacy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy short sailor IDs from roster names and clubs."""
    return rosters.assign_legacy_ids(roster_rows(spark, folder))


def build_legacy_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """First-generation appearance rows with concatenated keys."""
    return rosters.build_legacy_appearances(roster_rows(spark, folder))


def match_sailors(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows matched to listed sailors by folded name."""
    return rosters.match_sailors(roster_rows(spark, folder), sailor_master(spark, folder))


def suggest_sailor_matches(spark: SparkSession, folder: str, most: int = suggestions.MOST_EDITS) -> DataFrame:
    """For roster names that match no listed sailor, the listed sailors with the nearest spelling."""
    return suggestions.suggest_sailor_matches(roster_rows(spark, folder), sailor_master(spark, folder), most)


def resolve_roster_ids(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Roster names resolved to sailor IDs by exact normalized name.

    Writes the resolved roster and the unresolved names under ``out_dir`` and
    returns both in one table with a ``matched`` flag.
    """
    out = out_dir or new_run_dir(spark, "resolved_roster")
    resolved, unresolved = rosters.resolve_roster_ids(roster_rows(spark, folder), sailor_master(spark, folder))
    r = write_table(resolved, f"{out}/resolved_roster")
    u = write_table(unresolved, f"{out}/unresolved_names")
    return rosters.resolved_roster_table(r, u)


def roster_from_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The club roster with sailor IDs, from a folder of CSV files whose headers vary.

    Every file is sorted by the columns it has: rosters give names and club codes, ID
    lists give names and sailor IDs.  Returns one row per distinct name, code and
    sailor ID, without an ID if no list has exactly that name.  Written under
    ``out_dir``: this ``roster``, the ``names_without_id``, and the ``rejects``, which
    are the files that lack the columns for either, with what they lack.
    """
    out = out_dir or new_run_dir(spark, "roster_from_folder")
    lines = read_by_header(spark, folder, nested=True, keep_headers=True)
    names, ids, rejects = rosters.sort_lines_by_content(lines)
    # Here file names are escaped as in web addresses, but for the plus sign.
    file = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    rejects = rejects.select(relative_path(file, folder).alias("path"), "missing")
    empty = empty_files(spark, folder).withColumn("missing", F.lit("name, code, sailor_id"))
    write_table(rejects.unionByName(empty), f"{out}/rejects")
    roster = write_table(names.distinct().join(ids.distinct(), "name", "left").select("name", "code", "sailor_id"), f"{out}/roster")
    write_table(roster.filter("sailor_id IS NULL").select("name").distinct(), f"{out}/names_without_id")
    return roster


def roster_sailor_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (sailor, code, file) from all roster files."""
    return rosters.roster_sailor_codes(roster_rows(spark, folder))


def scan_rosters(spark: SparkSession, folder: str, league=None, season=None) -> DataFrame:
    """Roster rows with league and season from each file name."""
    return rosters.scan_rosters(roster_rows(spark, folder), league, season)


def roster_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows that cannot become appearances, with the first reason."""
    regattas = results.build_regattas(sheet_cells(spark, folder))
    return rosters.roster_reject_report(roster_rows(spark, folder), sailor_master(spark, folder), regattas)


def sailor_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The listed sailor behind every sailor ID that older appearance tables carry."""
    return rosters.sailor_id_crosswalk(roster_rows(spark, folder), sailor_master(spark, folder))


def extract_club_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Club code read from each distinct free-text club label."""
    labels = participant_entries(spark, folder).select("club").distinct()
    return labels.select("club", extract_club_code("club").alias("code"))


def classify_leagues(spark: SparkSession, folder: str) -> DataFrame:
    """League level of each distinct free-text event label."""
    labels = participant_entries(spark, folder).select("event").distinct()
    return labels.select("event", classify_league("event").alias("league"))


def sailor_master_names(spark: SparkSession, folder: str) -> DataFrame:
    """Listed sailors with their name key (helper for joins by name)."""
    return sailor_master(spark, folder).select("sailor_id", "first_name", "last_name", F.col("boat_role"))
