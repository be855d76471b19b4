"""Season standings with the league's tie-breaks.

Each regatta place earns league points (``19 - place`` for places 1-18).  A
team is its code key.  Teams are ranked within a league season by points,
then by their best, second, third and fourth best places (a missing place
sorts before any number, so a team with fewer rounds wins an exact tie), then
by code key.  No rank is shared.

Every window here is partitioned by a league season (and team), so a window
partition is bounded by the number of teams and rounds of one league season,
however large the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sailleague.functions.scoring import league_points

TEAM_SEASON = ["season", "league", "code_key"]
N_BEST = 4


def _filter_season_league(df: DataFrame, season=None, league=None) -> DataFrame:
    if season is not None:
        df = df.filter(F.col("season") == F.lit(season))
    if league is not None:
        df = df.filter(F.col("league") == F.lit(league))
    return df


def award_points(regatta_results: DataFrame, season=None, league=None) -> DataFrame:
    """League points for each regatta result row; optional season/league filter."""
    rr = _filter_season_league(regatta_results, season, league)
    return rr.select(
        "season", "league", "round_no", "row_no", "code_key", "place",
        league_points("place").alias("points"),
    )


def rank_finishes(points: DataFrame) -> DataFrame:
    """Number each team's places in a league season, best first.

    Ties on place are broken by round, then row.
    """
    w = Window.partitionBy(*TEAM_SEASON).orderBy("place", "round_no", "row_no")
    return points.withColumn("rn", F.row_number().over(w).cast("int"))


def season_points(points: DataFrame) -> DataFrame:
    """Sum of points over all rounds of a season per team; no round is dropped."""
    return points.groupBy(*TEAM_SEASON).agg(
        F.sum("points").cast("long").alias("season_points"),
        F.count(F.lit(1)).alias("rounds"),
    )


def _best_columns():
    return [F.min(F.when(F.col("rn") == k, F.col("place"))).cast("int").alias(f"best{k}") for k in range(1, N_BEST + 1)]


def best_finishes(ranked: DataFrame) -> DataFrame:
    """A team's four best places of a league season as columns (NULL if fewer)."""
    return ranked.groupBy(*TEAM_SEASON).agg(*_best_columns())


def season_totals(points: DataFrame) -> DataFrame:
    """Points, rounds sailed and best places per team season, in one aggregate.

    The aggregate groups by the same keys as the ranking window before it, so
    it reuses that window's partitioning and adds no shuffle.
    """
    ranked = rank_finishes(points)
    return ranked.groupBy(*TEAM_SEASON).agg(
        F.sum("points").cast("long").alias("season_points"),
        F.count(F.lit(1)).alias("rounds"),
        *_best_columns(),
    )


def season_standings(regatta_results: DataFrame, season=None, league=None) -> DataFrame:
    """Season standings per league with a unique rank (``season_rank``).

    Rows are not sorted here, so the standings can feed further work without
    a global sort; ``sorted_standings`` orders them for display.
    """
    totals = season_totals(award_points(regatta_results, season, league))
    order = [F.col("season_points").desc()] + [F.col(f"best{k}").asc_nulls_first() for k in range(1, N_BEST + 1)]
    w = Window.partitionBy("season", "league").orderBy(*order, F.col("code_key").asc())
    return (
        totals.select(
            "season", "league", "code_key", "season_points",
            *[f"best{k}" for k in range(1, N_BEST + 1)],
            F.row_number().over(w).cast("int").alias("season_rank"),
        )
    )


def sorted_standings(standings: DataFrame) -> DataFrame:
    """Standings in display order: season, league, rank."""
    return standings.orderBy("season", "league", "season_rank")


def club_standings(team_standings: DataFrame, aliases: DataFrame, season=None, league=None) -> DataFrame:
    """Club classification per league season from the team standings.

    A registered club's teams (its alias code keys) add up: ``teams`` entered,
    ``season_points`` summed, ``best_team_rank`` the best rank of any of its
    teams.  ``club_rank`` orders clubs by points, then best team rank, then
    club ID; no rank is shared.  Unregistered teams take no part.  The join
    meets one row per team season, so a club entering every regatta costs
    one row per team, not per result.
    """
    ts = _filter_season_league(team_standings, season, league)
    per_club = (
        ts.join(aliases.select("club_id", "code_key"), "code_key")
        .groupBy("season", "league", "club_id")
        .agg(
            F.count(F.lit(1)).alias("teams"),
            F.sum("season_points").cast("long").alias("season_points"),
            F.min("season_rank").cast("int").alias("best_team_rank"),
        )
    )
    w = Window.partitionBy("season", "league").orderBy(
        F.col("season_points").desc(), F.col("best_team_rank").asc(), F.col("club_id").asc()
    )
    return per_club.withColumn("club_rank", F.row_number().over(w).cast("int"))
