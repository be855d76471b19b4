"""Appearances: which sailor sailed in which regatta for which team.

Four sources feed the appearance table, each with its own identity rules:

* survey answers already carry sailor and regatta IDs;
* a league season's roster list is matched by folded name, round and code;
* entry forms carry free-text club and event labels and the sailor ID is
  computed from the name;
* rosters without rounds are expanded to the rounds in which the sailor's
  team has a result.

Every job returns its rows together with the rows that could not be used, so
each input row is accounted for.  A team variant is attached by code alone
(``pick_variant_per_code``); an unknown code keeps the row with a NULL variant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sailleague.functions.ids import appearance_key, roster_sailor_key, sailor_name_key, stable_id
from sailleague.functions.labels import classify_league, extract_club_code, first_season, integral_number
from sailleague.functions.text import code_key, full_name_key, squish, strip_ws
from sailleague.operators.rosters import scan_rosters, usable_name
from sailleague.operators.survey import coerce_survey_fields

APPEARANCE_COLUMNS = ["sailor_id", "regatta_id", "code_key", "variant_id", "regatta_place", "training"]


def _variant_lookup(picks: DataFrame, keep: str) -> DataFrame:
    col = {"first": "first_variant_id", "last": "last_variant_id"}[keep]
    return picks.select("code_key", F.col(col).alias("variant_id"))


def match_variants(survey: DataFrame, picks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach the first variant of each survey code; rows never drop.

    Returns ``(rows, unknown_codes)``; the unknown codes are distinct and sorted.
    """
    rows = survey.select("sailor_ref", "regatta_ref", code_key("code").alias("code_key"))
    matched = rows.join(_variant_lookup(picks, "first"), "code_key", "left").select(
        "sailor_ref", "regatta_ref", "code_key", "variant_id", F.col("variant_id").isNotNull().alias("known")
    )
    unknown = matched.filter(~F.col("known")).select("code_key").distinct().orderBy("code_key")
    return matched, unknown


def appearances_from_survey(survey: DataFrame, picks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Appearances from survey answers.

    Returns ``(appearances, rejects, unknown_codes)``: rows without a sailor or a
    regatta are rejected; a code with no variant keeps its row.
    """
    kept, rejects = coerce_survey_fields(survey)
    rows = kept.select("*", code_key("code").alias("code_key"))
    apps = rows.join(_variant_lookup(picks, "first"), "code_key", "left").select(*APPEARANCE_COLUMNS)
    unknown = apps.filter(F.col("variant_id").isNull()).select("code_key").distinct().orderBy("code_key")
    return apps, rejects, unknown


def match_regattas(entries: DataFrame, regattas: DataFrame) -> DataFrame:
    """Entry form rows with the regatta of their (season, league, round).

    League by keyword rules on the event, season as its first year 2000-2099,
    round as an integral number; a row with a missing key is unmatched.
    """
    keyed = entries.select(
        "*",
        classify_league("event").alias("league"),
        first_season("event").alias("season"),
        integral_number("round", "int").alias("round_no"),
    )
    cat = regattas.select("season", "league", "round_no", "regatta_id")
    return keyed.join(cat, ["season", "league", "round_no"], "left").select(
        "first_name", "last_name", "club", "event", "league", "season", "round_no", "regatta_id",
        F.col("regatta_id").isNotNull().alias("matched"),
    )


def appearances_from_entries(entries: DataFrame, regattas: DataFrame, picks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Appearances from entry forms with free-text club and event labels.

    The sailor ID is the stable ID of the folded name; the code comes from the
    club label.  Returns ``(appearances, rejects)``: rows whose round is not a
    number or whose regatta is unknown are rejected with the reason.
    """
    m = match_regattas(entries, regattas)
    key = full_name_key("first_name", "last_name")
    rows = m.select(
        "*",
        stable_id(sailor_name_key(key)).alias("sailor_id"),
        code_key(extract_club_code("club")).alias("code_key"),
    )
    apps = (
        rows.filter("matched")
        .join(_variant_lookup(picks, "first"), "code_key", "left")
        .select(
            "sailor_id", "regatta_id", "code_key", "variant_id",
            F.lit(None).cast("int").alias("regatta_place"), F.lit(None).cast("string").alias("training"),
        )
    )
    rejects = rows.filter(~F.col("matched")).select(
        "first_name", "last_name", "club", "event", "season", "league", "round_no",
        F.when(F.col("round_no").isNull(), "no_round").when(F.col("season").isNull(), "no_season")
        .otherwise("no_regatta").alias("reason"),
    )
    return apps, rejects


def appearances_from_roster_list(
    roster: DataFrame, sailors: DataFrame, regattas: DataFrame, picks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Appearances from league season rosters.

    Sailors are matched by folded name, rounds to regattas by (season, league,
    round), codes to the *last* variant of the code.  Returns
    ``(appearances, rejects)`` where rejects carry the first failing test.
    """
    from sailleague.operators.rosters import keyed_roster_with_sailors, reject_reasons

    keyed = keyed_roster_with_sailors(roster, sailors)
    cat = regattas.select(
        F.col("season").alias("path_season"), F.col("league").alias("display_league"), "round_no", "regatta_id"
    )
    rows = (
        keyed.filter(F.col("sailor_id").isNotNull())
        .join(cat, ["path_season", "display_league", "round_no"])
        .select("sailor_id", "regatta_id", code_key("club").alias("code_key"))
    )
    apps = rows.join(_variant_lookup(picks, "last"), "code_key", "left").select(
        "sailor_id", "regatta_id", "code_key", "variant_id",
        F.lit(None).cast("int").alias("regatta_place"), F.lit(None).cast("string").alias("training"),
    )
    return apps, reject_reasons(keyed, regattas)


def infer_appearances(
    roster: DataFrame, regatta_results: DataFrame, league: str | None = None, season: str | None = None, sailor_id: str | None = None
) -> DataFrame:
    """Rounds each rostered sailor sailed, inferred from the team's results.

    League and season come from the roster file name.  A roster that gives the
    league, season or sailor ID row by row is read by naming those columns; a
    blank or a value that is no number where one is due counts as not given.  A row with a round is
    kept when the team has a result in that round; a row without one expands
    to every numbered round in which the team has a result.  The
    sailor ID hashes (league, code, full name, season); the appearance ID
    hashes (league, code, season, round, sailor ID).  The team's regatta
    place is attached.
    """
    given = lambda name, kind: strip_ws(F.col(name).cast("string")).try_cast(kind) if name else F.lit(None).cast(kind)
    own_league = F.nullif(given(league, "string"), F.lit(""))
    scanned = scan_rosters(roster, own_league, given(season, "int"), (given(sailor_id, "long").alias("given_id"),))
    full = squish(F.col("sailor"))
    rnd = F.regexp_extract(strip_ws(F.col("round")), "([0-9]+)", 1)
    rows = scanned.filter(usable_name(full)).select(
        "path", "row_no",
        F.regexp_replace(F.col("league"), r"^([0-9]+)(\p{L})", "$1 $2").alias("league"),
        "season",
        strip_ws(F.col("club")).alias("code"),
        code_key("club").alias("code_key"),
        full.alias("full_name"),
        F.when(rnd != "", rnd.try_cast("int")).alias("roster_round"),
        "given_id",
    )
    results = regatta_results.select(
        "season", "league", "code_key", "round_no", "regatta_id", "variant_id", F.col("place").alias("regatta_place")
    ).filter(F.col("round_no").isNotNull())
    # A row naming its round joins on that round too, so a team's rows meet
    # only the one result of their round and a hot team is spread over its
    # rounds.  Only rows without a round expand to the team's season.
    team_round = ["season", "league", "code_key", "round_no"]
    with_round = rows.filter(F.col("roster_round").isNotNull()).withColumn("round_no", F.col("roster_round"))
    joined = with_round.join(results, team_round).unionByName(
        rows.filter(F.col("roster_round").isNull()).join(results, ["season", "league", "code_key"])
    )
    hashed_id = stable_id(roster_sailor_key("league", "code", "full_name", "season"))
    with_ids = joined.select("*", F.coalesce("given_id", hashed_id).alias("sailor_id"))
    return with_ids.select(
        stable_id(appearance_key("league", "code", "season", "round_no", "sailor_id")).alias("appearance_id"),
        "sailor_id", "regatta_id", "variant_id", "code_key", "season", "league", "round_no",
        "regatta_place", "path", "row_no",
    )


def unify_appearances(survey: DataFrame, roster: DataFrame, entries: DataFrame, sailors: DataFrame, regattas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One appearance table from survey, rosters and entry forms, and the entries of unlisted sailors.

    An entry form gives a name only, so it takes the ID of the listed sailor with
    that folded name; survey and roster rows keep theirs.  One row per sailor,
    regatta and team, with the sources that have it.  ``n_teams`` above 1 means that
    several teams claim the sailor in that regatta.
    """
    from sailleague.operators.rosters import keyed_roster_with_sailors, sailor_keys
    from sailleague.operators.survey import survey_appearances

    key = ["sailor_id", "regatta_id", "code_key"]
    rounds = regattas.select(F.col("season").alias("path_season"), F.col("league").alias("display_league"), "round_no", "regatta_id")
    rostered = keyed_roster_with_sailors(roster, sailors).filter("sailor_id IS NOT NULL").join(rounds, ["path_season", "display_league", "round_no"])
    named = match_regattas(entries, regattas).filter("matched").withColumn("name_key", full_name_key("first_name", "last_name"))
    entered = named.join(sailor_keys(sailors), "name_key", "left")
    unlisted = entered.filter("sailor_id IS NULL").select("first_name", "last_name", "club", "event", "round_no", "regatta_id")
    sources = {
        "in_survey": survey_appearances(survey),
        "in_roster": rostered.withColumn("code_key", code_key("club")),
        "in_entries": entered.filter("sailor_id IS NOT NULL").withColumn("code_key", code_key(extract_club_code("club"))),
    }
    rows = [df.select(*key, *(F.lit(flag == own).alias(flag) for flag in sources)) for own, df in sources.items()]
    merged = reduce(DataFrame.unionByName, rows).groupBy(*key).agg(*(F.max(flag).alias(flag) for flag in sources))
    n_teams = F.count(F.lit(1)).over(Window.partitionBy("sailor_id", "regatta_id"))
    return merged.withColumn("n_teams", n_teams), unlisted
