"""The league's questions as jobs over sheets, survey, registry and sailors.

Appearances come from the survey (distinct sailor, regatta and team); race
and regatta results come from the counted sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sailleague.operators import clubs, questions, results, survey
from sailleague.session import new_run_dir
from sailleague.sources.exports import write_table
from sailleague.sources.tables import club_registry, sailor_master, sheet_cells, survey_answers


def _apps(spark, folder) -> DataFrame:
    return survey.survey_appearances(survey_answers(spark, folder))


def _race_results(spark, folder) -> DataFrame:
    return results.race_results_detail(sheet_cells(spark, folder))


def _aliases(spark, folder) -> DataFrame:
    return clubs.explode_club_aliases(club_registry(spark, folder))


def _points(spark, folder) -> DataFrame:
    rr = results.build_regatta_results(sheet_cells(spark, folder))
    return questions.sailor_points(_apps(spark, folder), _race_results(spark, folder), rr)


def crew_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each survey appearance joined to its team's race results in the regatta."""
    return questions.crew_results(_apps(spark, folder), _race_results(spark, folder)).drop("boat_no")


def sailor_wins(spark: SparkSession, folder: str, sailor_id=None) -> DataFrame:
    """Per sailor, the regattas and races that the sailor's team won."""
    cells = sheet_cells(spark, folder)
    apps = _apps(spark, folder)
    crew = questions.crew_results(apps, results.race_results_detail(cells))
    return questions.sailor_wins(apps, crew, results.build_regatta_results(cells), sailor_id)


def club_race_places(spark: SparkSession, folder: str, club_id=None, regatta_id=None) -> DataFrame:
    """Every race place of every team of each registered club."""
    return questions.club_race_places(_race_results(spark, folder), _aliases(spark, folder), club_id, regatta_id)


def club_sailors(spark: SparkSession, folder: str, club_id=None) -> DataFrame:
    """Distinct sailors who sailed for each registered club."""
    return questions.club_sailors(_apps(spark, folder), _aliases(spark, folder), sailor_master(spark, folder), club_id)


def sailor_regattas(spark: SparkSession, folder: str, sailor_id=None) -> DataFrame:
    """Distinct regattas each sailor took part in."""
    regattas = results.build_regattas(sheet_cells(spark, folder))
    return questions.sailor_regattas(_apps(spark, folder), regattas, sailor_id)


def race_winner(spark: SparkSession, folder: str, regatta_id=None, race_no=None) -> DataFrame:
    """The winning team of every race."""
    return questions.race_winner(_race_results(spark, folder), regatta_id, race_no)


def regatta_participants(spark: SparkSession, folder: str, regatta_id=None) -> DataFrame:
    """Per regatta, the number of distinct sailors and their sorted names."""
    return questions.regatta_participants(_apps(spark, folder), sailor_master(spark, folder), regatta_id)


def best_sailor_in_club(spark: SparkSession, folder: str, club_id=None, season=None) -> DataFrame:
    """Per club and season, the sailor with the highest average points."""
    return questions.best_sailor_in_club(_points(spark, folder), _aliases(spark, folder), club_id, season)


def best_by_league(spark: SparkSession, folder: str, boat_role=None) -> DataFrame:
    """Per league and sailor, the best points of any regatta."""
    return questions.best_by_league(_points(spark, folder), sailor_master(spark, folder), boat_role)


def boat_average_place(spark: SparkSession, folder: str, regatta_id=None) -> DataFrame:
    """Average place per boat over each regatta's races."""
    return questions.boat_average_place(_race_results(spark, folder), regatta_id)


def best_sailor_on_worst_boat(spark: SparkSession, folder: str, regatta_id=None) -> DataFrame:
    """Per regatta, the worst boat and the best sailor who sailed it."""
    rr = _race_results(spark, folder).select("regatta_id", "code_key", *questions.RACE_KEY, "row_no", "place", "penalty", "boat_no")
    # Boats, their worst and the crews are all read from the results, so these are written once and not built each time.
    rr = write_table(rr, new_run_dir(spark, "race_results"))
    crew = questions.crew_results(_apps(spark, folder), rr)
    return questions.best_sailor_on_worst_boat(rr, crew, regatta_id)


def most_even_round(spark: SparkSession, folder: str, season=None) -> DataFrame:
    """Per season and league, the round with the most even boat averages."""
    return questions.most_even_round(_race_results(spark, folder), season)
