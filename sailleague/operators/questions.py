"""The league's questions about sailors, clubs, races and boats.

Results belong to teams; a sailor reaches a result only through an
appearance (sailor, regatta, team).  A team is its code key, so appearances
and results are joined on ``(regatta_id, code_key)``, never on a variant or a
club: a club's first and second teams stay apart, and a team whose name
spelling changed mid-season stays whole.

Each question takes optional filters; omitted, it answers for every key at
once.  Top-1 picks are aggregates over a struct ordering (combined on the map
side), not windows, so a club or regatta with very many rows never lands in
one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUND_KEY = ["season", "league", "round_no"]
RACE_KEY = ["season", "league", "round_no", "race_label"]


def _eq(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.filter(F.col(col) == F.lit(value))


def crew_results(appearances: DataFrame, race_results: DataFrame) -> DataFrame:
    """Each appearance joined to every race result of its team in its regatta.

    ``appearances``: distinct (sailor_id, regatta_id, code_key).
    ``race_results``: race results carrying ``regatta_id``.  An ID shared by
    two regattas matches both; appearances without results give no row.
    """
    results = race_results.select(
        "regatta_id", "code_key", *RACE_KEY, "row_no", "place", "penalty", "boat_no"
    )
    return appearances.join(results, ["regatta_id", "code_key"]).select(
        "sailor_id", "regatta_id", "code_key", *RACE_KEY, "row_no", "place", "penalty", "boat_no"
    )


def team_points(regatta_results: DataFrame) -> DataFrame:
    """League points of each team in each regatta (from its regatta place)."""
    from sailleague.functions.scoring import league_points

    return regatta_results.select(
        "regatta_id", "code_key", *ROUND_KEY, "row_no", "place", league_points("place").alias("points")
    )


def sailor_points(appearances: DataFrame, race_results: DataFrame, regatta_results: DataFrame) -> DataFrame:
    """Points of each appearance whose team has race results.

    ``appearances``: distinct (sailor_id, regatta_id, code_key).  One row per
    appearance and matching regatta result row.
    """
    raced = race_results.select("regatta_id", "code_key").distinct()
    apps = appearances.join(raced, ["regatta_id", "code_key"], "left_semi")
    return apps.join(team_points(regatta_results), ["regatta_id", "code_key"]).select(
        "sailor_id", "regatta_id", "code_key", *ROUND_KEY, "points"
    )


def sailor_wins(appearances: DataFrame, crew: DataFrame, regatta_results: DataFrame, sailor_id=None) -> DataFrame:
    """Per sailor, regattas and races that the sailor's team won (zeros kept)."""
    apps = _eq(appearances, "sailor_id", sailor_id)
    winners = regatta_results.filter(F.col("place") == 1).select("regatta_id", "code_key", *ROUND_KEY)
    regatta_wins = (
        apps.join(winners, ["regatta_id", "code_key"])
        .select("sailor_id", *ROUND_KEY)
        .distinct()
        .groupBy("sailor_id")
        .agg(F.count(F.lit(1)).alias("regatta_wins"))
    )
    race_wins = (
        _eq(crew, "sailor_id", sailor_id)
        .filter(F.col("place") == 1)
        .groupBy("sailor_id")
        .agg(F.count(F.lit(1)).alias("race_wins"))
    )
    sailors = apps.select("sailor_id").distinct()
    return (
        sailors.join(regatta_wins, "sailor_id", "left")
        .join(race_wins, "sailor_id", "left")
        .select(
            "sailor_id",
            F.coalesce("regatta_wins", F.lit(0)).cast("long").alias("regatta_wins"),
            F.coalesce("race_wins", F.lit(0)).cast("long").alias("race_wins"),
        )
    )


def club_race_places(race_results: DataFrame, aliases: DataFrame, club_id=None, regatta_id=None) -> DataFrame:
    """Every race place of every team of each registered club."""
    clubs = _eq(aliases.select("club_id", "code_key"), "club_id", club_id)
    rr = _eq(race_results, "regatta_id", regatta_id)
    return rr.join(clubs, "code_key").select(
        "club_id", "code_key", "regatta_id", *RACE_KEY, "row_no", "race_no", "place"
    )


def club_sailors(appearances: DataFrame, aliases: DataFrame, sailors: DataFrame, club_id=None) -> DataFrame:
    """Distinct sailors who sailed for each registered club, with names.

    Appearances are reduced to distinct (sailor, team) pairs before the join,
    so a club with very many appearances costs one row per sailor.
    """
    pairs = appearances.select("sailor_id", "code_key").distinct()
    clubs = _eq(aliases.select("club_id", "code_key"), "club_id", club_id)
    members = pairs.join(clubs, "code_key").select("club_id", "sailor_id").distinct()
    return members.join(sailors.select("sailor_id", "first_name", "last_name"), "sailor_id").select(
        "club_id", "sailor_id", "first_name", "last_name"
    )


def sailor_regattas(appearances: DataFrame, regattas: DataFrame, sailor_id=None) -> DataFrame:
    """Distinct regattas each sailor took part in, seasons kept apart."""
    apps = _eq(appearances, "sailor_id", sailor_id).select("sailor_id", "regatta_id").distinct()
    return (
        apps.join(regattas.select("regatta_id", *ROUND_KEY, "name"), "regatta_id")
        .select("sailor_id", "regatta_id", *ROUND_KEY, "name")
        .dropDuplicates(["sailor_id", *ROUND_KEY])
    )


def race_winner(race_results: DataFrame, regatta_id=None, race_no=None) -> DataFrame:
    """The winning team of each race: lowest place, then least code key, row."""
    rr = _eq(_eq(race_results, "regatta_id", regatta_id), "race_no", race_no)
    # A filter on the place before the aggregate would score every cell twice.
    best = F.min(F.when(F.col("place").isNotNull(), F.struct("place", "code_key", "row_no", "race_id")))
    return (
        rr.groupBy(*RACE_KEY)
        .agg(best.alias("w"))
        .filter(F.col("w").isNotNull())
        .select(*RACE_KEY, "w.race_id", "w.code_key", "w.row_no", "w.place")
    )


def regatta_participants(appearances: DataFrame, sailors: DataFrame, regatta_id=None) -> DataFrame:
    """Per regatta, the number of distinct sailors and their sorted names.

    A regatta's list is bounded by the crews of one regatta.
    """
    apps = _eq(appearances, "regatta_id", regatta_id).select("sailor_id", "regatta_id").distinct()
    named = apps.join(
        sailors.select(
            "sailor_id",
            F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit(""))).alias("full"),
        ),
        "sailor_id",
    )
    return named.groupBy("regatta_id").agg(
        F.count(F.lit(1)).alias("n_sailors"),
        F.array_join(F.sort_array(F.collect_list("full")), ", ").alias("names"),
    )


def best_sailor_in_club(points: DataFrame, aliases: DataFrame, club_id=None, season=None) -> DataFrame:
    """Per club and season, the sailor with the highest average league points.

    Averages are rounded to 6 decimals; ties go to the least sailor ID.
    """
    clubs = _eq(aliases.select("club_id", "code_key"), "club_id", club_id)
    p = _eq(points, "season", season)
    avgs = (
        p.join(clubs, "code_key")
        .groupBy("club_id", "season", "sailor_id")
        .agg(F.round(F.avg("points").cast("double"), 6).alias("avg_points"))
    )
    best = F.max(F.struct(F.col("avg_points"), (-F.col("sailor_id")).alias("neg_id"), F.col("sailor_id")))
    return avgs.groupBy("club_id", "season").agg(best.alias("b")).select(
        "club_id", "season", "b.sailor_id", "b.avg_points"
    )


def best_by_league(points: DataFrame, sailors: DataFrame, boat_role=None) -> DataFrame:
    """Per league and sailor, the highest points of any regatta.

    With ``boat_role`` only sailors listed with that role count (``sternik``
    is the helm); without it every sailor counts, listed or not.
    """
    p = points
    if boat_role is not None:
        role = sailors.filter(F.col("boat_role") == F.lit(boat_role)).select("sailor_id")
        p = p.join(role, "sailor_id", "left_semi")
    return p.groupBy("league", "sailor_id").agg(F.max("points").cast("int").alias("max_points"))


def with_boat(df: DataFrame) -> DataFrame:
    """Add ``boat``: the boat's number, or the team's code where results carry no number (0)."""
    number = F.coalesce(F.col("boat_no").cast("string"), F.lit("0"))
    return df.withColumn("boat", F.when(number == "0", F.col("code_key")).otherwise(number))


def boat_average_place(race_results: DataFrame, regatta_id=None) -> DataFrame:
    """Average place per boat over each regatta's races."""
    rr = with_boat(_eq(race_results, "regatta_id", regatta_id))
    return rr.groupBy("regatta_id", *ROUND_KEY, "boat").agg(
        F.round(F.avg(F.col("place").cast("double")), 6).alias("avg_place"),
        F.count(F.lit(1)).alias("n_results"),
    )


def best_sailor_on_worst_boat(race_results: DataFrame, crew: DataFrame, regatta_id=None) -> DataFrame:
    """In each regatta, the boat with the worst average place and the sailor
    with the best average place on that boat.

    Ties: the greatest boat name among equally bad boats, the least sailor ID
    among equally good sailors.
    """
    boats = boat_average_place(race_results, regatta_id)
    worst = boats.groupBy("regatta_id", *ROUND_KEY).agg(
        F.max(F.struct("avg_place", "boat")).alias("w")
    ).select("regatta_id", *ROUND_KEY, F.col("w.boat").alias("boat"), F.col("w.avg_place").alias("boat_avg_place"))
    on_boat = with_boat(_eq(crew, "regatta_id", regatta_id)).join(
        worst.select("regatta_id", *ROUND_KEY, "boat"), ["regatta_id", *ROUND_KEY, "boat"], "left_semi"
    )
    per_sailor = on_boat.groupBy("regatta_id", *ROUND_KEY, "sailor_id").agg(
        F.round(F.avg(F.col("place").cast("double")), 6).alias("sailor_avg_place")
    )
    best = per_sailor.groupBy("regatta_id", *ROUND_KEY).agg(
        F.min(F.struct("sailor_avg_place", "sailor_id")).alias("b")
    ).select("regatta_id", *ROUND_KEY, "b.sailor_id", "b.sailor_avg_place")
    return worst.join(best, ["regatta_id", *ROUND_KEY], "left")


def most_even_round(race_results: DataFrame, season=None) -> DataFrame:
    """Per season and league, the round whose boat averages spread least.

    ``boat_stddev`` is the population deviation of the boats' average places;
    ``place_stddev`` that of the raw places.  Ties go to the lower round.
    """
    rr = with_boat(_eq(race_results, "season", season))
    boats = rr.groupBy(*ROUND_KEY, "boat").agg(F.avg(F.col("place").cast("double")).alias("boat_avg"))
    spread = boats.groupBy(*ROUND_KEY).agg(F.round(F.stddev_pop("boat_avg"), 6).alias("boat_stddev"))
    raw = rr.groupBy(*ROUND_KEY).agg(F.round(F.stddev_pop(F.col("place").cast("double")), 6).alias("place_stddev"))
    rounds = spread.join(raw, ROUND_KEY)
    best = F.min(F.struct("boat_stddev", "round_no", "place_stddev"))
    return rounds.groupBy("season", "league").agg(best.alias("b")).select(
        "season", "league", "b.round_no", "b.boat_stddev", "b.place_stddev"
    )
