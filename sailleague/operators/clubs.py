"""Club identities: codes and names seen in sheets, the registry, variants.

A club may enter several teams (``ABC`` and ``AB2``), and each team's code is
written with several name spellings over the years.  A *variant* is one
(code key, name) pair with a stable ID; the hand-kept registry maps code
aliases to the permanent club.

Club codes are heavily skewed: one club can sail in every sheet.  Every
per-code computation here is therefore an aggregate (combined on the map
side before the shuffle) rather than a window over a code, and pair tables
are reduced to one row per key before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sailleague.functions.ids import stable_id, variant_key
from sailleague.functions.text import clean_name, code_key, strip_ws
from sailleague.operators.sheets import annotate_cells, dedupe_cells, team_cells

# Code used when a row has neither a code nor a name with letters or digits.
PLACEHOLDER_CODE = "TMP"
DERIVED_CODE_LENGTH = 6


def extract_club_mentions(cells: DataFrame) -> DataFrame:
    """Every (code, name) written on any sheet with a code column.

    One row per team row.  A blank code is derived from the name: upper-cased,
    letters A-Z and digits only, first six characters (``Blue Bay 2`` gives
    ``BLUEBA``), or ``TMP`` when nothing is left.  Rows with neither a code
    nor a name are dropped.  Only code, name and place cells are read: a row
    without any of them has neither a code nor a name.
    """
    a = annotate_cells(dedupe_cells(team_cells(cells)))
    rows = a.filter(~F.col("rejected") & F.col("row_first")).select(
        "path", "row_no",
        F.coalesce(strip_ws(F.col("row_code")), F.lit("")).alias("raw_code"),
        clean_name(F.col("row_name")).alias("name"),
    )
    derived = F.substring(F.regexp_replace(F.upper(F.col("name")), "[^A-Z0-9]", ""), 1, DERIVED_CODE_LENGTH)
    code = (
        F.when(F.col("raw_code") != "", F.col("raw_code"))
        .when(derived != "", derived)
        .otherwise(F.lit(PLACEHOLDER_CODE))
    )
    return (
        rows.filter((F.col("raw_code") != "") | (F.col("name") != ""))
        .select("path", "row_no", code.alias("code"), "name")
        .select("path", "row_no", "code", code_key("code").alias("code_key"), "name")
    )


def displayed_codes(mentions: DataFrame) -> DataFrame:
    """Per code key, its most frequent spelling (then longest, then greatest)."""
    spellings = mentions.groupBy("code_key", "code").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("code_key").agg(
        F.max_by("code", F.struct("n", F.length("code"), "code")).alias("code")
    )


def distinct_club_pairs(mentions: DataFrame) -> DataFrame:
    """One row per (code key, name) with the displayed code and a mention count."""
    pairs = mentions.groupBy("code_key", "name").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(displayed_codes(mentions), "code_key").select("code", "code_key", "name", "n")


def explode_club_aliases(registry: DataFrame) -> DataFrame:
    """One row per (club, alias code key) of the registry's ``;`` lists."""
    aliases = registry.select(
        F.col("registry_id").alias("club_id"),
        F.explode(F.split(F.coalesce(F.col("codes"), F.lit("")), ";")).alias("alias"),
        "name",
    )
    return (
        aliases.select("club_id", code_key("alias").alias("code_key"), "name")
        .filter(F.col("code_key") != "")
        .dropDuplicates(["club_id", "code_key"])
    )


def build_club_variants(pairs: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach the registered club to each (code, name) pair and mint variant IDs.

    Returns ``(variants, unmapped)``.  A pair whose code key no alias lists keeps
    a NULL club; an alias listed under two clubs gives a row for each.
    """
    joined = pairs.join(aliases.select("code_key", "club_id"), "code_key", "left")
    variants = joined.select(
        "code", "code_key", "name", "club_id",
        stable_id(variant_key("name", "code_key")).alias("variant_id"),
    )
    unmapped = (
        pairs.join(aliases.select("code_key"), "code_key", "left_anti")
        .groupBy("code_key")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("names"))
    )
    return variants, unmapped


def unmapped_club_codes(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Code keys seen in sheets that no registry alias lists, with counts."""
    per_key = mentions.groupBy("code_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("name").alias("names")
    )
    return per_key.join(aliases.select("code_key").distinct(), "code_key", "left_anti")


def pick_variant_per_code(variants: DataFrame) -> DataFrame:
    """One variant per code key, the first and the last in (code, name) order."""
    order = F.struct("code", "name", "variant_id")
    return variants.groupBy("code_key").agg(
        F.min_by("variant_id", order).alias("first_variant_id"),
        F.max_by("variant_id", order).alias("last_variant_id"),
        F.count_distinct("variant_id").alias("n_variants"),
    )


def club_name_conflicts(mentions: DataFrame) -> DataFrame:
    """Code keys seen under two or more names, with the mentions of each name."""
    pairs = mentions.groupBy("code_key", "name").agg(F.count(F.lit(1)).alias("n"))
    several = pairs.groupBy("code_key").agg(F.count(F.lit(1)).alias("names")).filter("names >= 2")
    return pairs.join(several, "code_key", "left_semi")


def club_code_frequency(mentions: DataFrame) -> DataFrame:
    """Per code key, the total mentions and its most frequent non-empty name.

    Ties go to the longest name, then the greatest; empty when the code was
    only ever written without a name.
    """
    pairs = mentions.groupBy("code_key", "name").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("name") != ""
    return pairs.groupBy("code_key").agg(
        F.coalesce(
            F.max_by(F.when(named, F.col("name")), F.when(named, F.struct("n", F.length("name"), "name"))),
            F.lit(""),
        ).alias("name"),
        F.sum("n").alias("n"),
    )


def insert_statements(variants: DataFrame, table: str = "liga_KlubWariant") -> DataFrame:
    """One SQL ``INSERT`` per variant, quotes doubled, NULL for a missing club."""
    def quoted(c):
        return F.concat(F.lit("'"), F.replace(F.coalesce(F.col(c), F.lit("")), F.lit("'"), F.lit("''")), F.lit("'"))

    stmt = F.concat(
        F.lit(f"INSERT INTO {table} (ID_wariantu_klubu, Skrot, Nazwa, ID_zestawienia_klubow) VALUES ("),
        F.col("variant_id").cast("string"), F.lit(", "),
        quoted("code"), F.lit(", "),
        quoted("name"), F.lit(", "),
        F.coalesce(F.col("club_id").cast("string"), F.lit("NULL")),
        F.lit(");"),
    )
    return variants.select("variant_id", stmt.alias("statement"))
