"""Tie-breaks, hot keys and question semantics on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from sailleague.operators import questions, standings

RR_SCHEMA = "season int, league string, round_no int, row_no int, regatta_id long, code_key string, place int"


def results_of(spark, places: dict[str, list[int]]):
    rows = []
    for team, ps in places.items():
        for rnd, p in enumerate(ps, start=1):
            rows.append((2030, "Test Liga", rnd, p, 1000 + rnd, team, p))
    return spark.createDataFrame(rows, RR_SCHEMA)


def test_tie_breaks(spark):
    rr = results_of(spark, {"ZZZ": [1, 3], "CCC": [3, 1, 19], "BBB": [2, 2], "DDD": [4, 5], "EEE": [5, 4]})
    got = [
        (r.code_key, r.season_points, r.best1, r.best2, r.best3, r.best4, r.season_rank)
        for r in standings.season_standings(rr).collect()
    ]
    assert got == [
        ("ZZZ", 34, 1, 3, None, None, 1),
        ("CCC", 34, 1, 3, 19, None, 2),
        ("BBB", 34, 2, 2, None, None, 3),
        ("DDD", 29, 4, 5, None, None, 4),
        ("EEE", 29, 4, 5, None, None, 5),
    ]


def test_ranks_are_unique_and_dense(spark):
    rr = results_of(spark, {f"T{i:02d}": [(i % 7) + 1, (i % 5) + 1] for i in range(30)})
    ranks = sorted(r.season_rank for r in standings.season_standings(rr).collect())
    assert ranks == list(range(1, 31))


def test_points_scale(spark):
    rr = results_of(spark, {"AAA": [1, 18, 19, 40]})
    pts = sorted(r.points for r in standings.award_points(rr).collect())
    assert pts == [0, 0, 1, 18]


def test_race_winner_ties(spark):
    rows = [
        (2030, "L", 1, "R1", 1, 11, "BBB", 2.0),
        (2030, "L", 1, "R1", 2, 11, "AAA", 2.0),
        (2030, "L", 1, "R1", 3, 11, "CCC", 5.0),
        (2030, "L", 1, "R2", 1, 12, "BBB", None),
        (2030, "L", 1, "R2", 2, 12, "AAA", 3.0),
    ]
    rr = spark.createDataFrame(
        rows, "season int, league string, round_no int, race_label string, row_no int, race_id long, code_key string, place double"
    ).withColumn("regatta_id", F.lit(7).cast("long")).withColumn("race_no", F.lit(1))
    got = {r.race_label: (r.code_key, r.place) for r in questions.race_winner(rr).collect()}
    assert got == {"R1": ("AAA", 2.0), "R2": ("AAA", 3.0)}


def test_hot_team_crew_results(spark):
    # A team that sails every race with many sailors: every appearance meets
    # every race result of its team in its regatta, and nothing else.
    apps = spark.createDataFrame([(s, 1, "HOT") for s in range(200)] + [(999, 1, "OTHER"), (998, 2, "HOT")],
                                 "sailor_id long, regatta_id long, code_key string")
    races = spark.createDataFrame(
        [(1, "HOT", 2030, "L", 1, f"R{i}", 1, float(i % 3 + 1), 0, 0) for i in range(10)]
        + [(1, "OTHER", 2030, "L", 1, f"R{i}", 2, 4.0, 0, 0) for i in range(10)],
        "regatta_id long, code_key string, season int, league string, round_no int, race_label string, row_no int, place double, penalty int, boat_no int",
    )
    crew = questions.crew_results(apps, races)
    assert crew.count() == 200 * 10 + 10
    assert crew.filter("sailor_id = 998").count() == 0


def test_sailor_wins_keeps_zeros(spark):
    apps = spark.createDataFrame([(1, 10, "AAA"), (2, 10, "BBB"), (3, 99, "CCC")], "sailor_id long, regatta_id long, code_key string")
    rr = spark.createDataFrame(
        [(2030, "L", 1, 1, 10, "AAA", 1), (2030, "L", 1, 2, 10, "BBB", 2)], RR_SCHEMA
    )
    crew = spark.createDataFrame(
        [(1, 10, "AAA", 2030, "L", 1, "R1", 1, 1.0, 0, 0), (2, 10, "BBB", 2030, "L", 1, "R1", 2, 2.0, 0, 0)],
        "sailor_id long, regatta_id long, code_key string, season int, league string, round_no int, race_label string, row_no int, place double, penalty int, boat_no int",
    )
    got = {r.sailor_id: (r.regatta_wins, r.race_wins) for r in questions.sailor_wins(apps, crew, rr).collect()}
    assert got == {1: (1, 1), 2: (0, 0), 3: (0, 0)}
