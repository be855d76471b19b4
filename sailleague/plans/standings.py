"""Season standings jobs over the result sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sailleague.operators import results, standings
from sailleague.sources.tables import sheet_cells


def _regatta_results(spark: SparkSession, folder: str) -> DataFrame:
    return results.build_regatta_results(sheet_cells(spark, folder))


def award_points(spark: SparkSession, folder: str, season=None, league=None) -> DataFrame:
    """League points of each team in each regatta."""
    return standings.award_points(_regatta_results(spark, folder), season, league)


def rank_finishes(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's regatta places numbered best first within a league season."""
    pts = standings.award_points(_regatta_results(spark, folder))
    return standings.rank_finishes(pts).drop("points")


def season_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's points summed over a season."""
    return standings.season_points(standings.award_points(_regatta_results(spark, folder)))


def best_finishes(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's four best places of a league season."""
    pts = standings.award_points(_regatta_results(spark, folder))
    return standings.best_finishes(standings.rank_finishes(pts))


def season_standings(spark: SparkSession, folder: str, season=None, league=None) -> DataFrame:
    """Season standings per league with a unique rank, in rank order."""
    return standings.sorted_standings(standings.season_standings(_regatta_results(spark, folder), season, league))


def club_standings(spark: SparkSession, folder: str, season=None, league=None) -> DataFrame:
    """Club classification per league season: the points of each club's teams."""
    from sailleague.operators.clubs import explode_club_aliases
    from sailleague.sources.tables import club_registry

    teams = standings.season_standings(_regatta_results(spark, folder), season, league)
    return standings.club_standings(teams, explode_club_aliases(club_registry(spark, folder)))
