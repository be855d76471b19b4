"""The boat questions, with the team as the boat, against plain-Python aggregation of the same race results.

Race results and crew rows come from the library (both have reference SQL);
the averages, deviations and tie-breaks are recomputed here row by row.
Averages are compared to within 1e-6, since Spark rounds half up in decimal
and Python rounds the binary value.
"""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from helpers import data_dir
from sailleague.operators import questions, results, survey
from sailleague.plans import questions as qs
from sailleague.sources.tables import sheet_cells, survey_answers

TOL = 1e-6


def race_rows(spark, folder):
    return results.race_results_detail(sheet_cells(spark, folder)).collect()


def boat_averages(rows):
    places = defaultdict(list)
    for r in rows:
        places[(r.regatta_id, r.season, r.league, r.round_no, r.code_key)].append(float(r.place))
    return {k: (statistics.fmean(v), len(v)) for k, v in places.items()}


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= TOL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_boat_average_place(spark, folder):
    path = data_dir(folder)
    want = boat_averages(race_rows(spark, path))
    got = {
        (r.regatta_id, r.season, r.league, r.round_no, r.boat): (r.avg_place, r.n_results)
        for r in qs.boat_average_place(spark, path).collect()
    }
    assert got.keys() == want.keys()
    for k, (avg, n) in want.items():
        assert got[k][1] == n and close(got[k][0], avg), k


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_most_even_round(spark, folder):
    path = data_dir(folder)
    rows = race_rows(spark, path)
    boats = boat_averages(rows)
    by_round_boats, by_round_places = defaultdict(list), defaultdict(list)
    for (_, season, league, round_no, _), (avg, _) in boats.items():
        by_round_boats[(season, league, round_no)].append(avg)
    for r in rows:
        by_round_places[(r.season, r.league, r.round_no)].append(float(r.place))
    best = {}
    for (season, league, round_no), avgs in by_round_boats.items():
        cand = (round(statistics.pstdev(avgs), 6), round_no, statistics.pstdev(by_round_places[(season, league, round_no)]))
        if (season, league) not in best or cand[:2] < best[(season, league)][:2]:
            best[(season, league)] = cand
    got = {(r.season, r.league): r for r in qs.most_even_round(spark, path).collect()}
    assert got.keys() == best.keys()
    for k, (boat_sd, round_no, place_sd) in best.items():
        g = got[k]
        assert g.round_no == round_no and close(g.boat_stddev, boat_sd) and close(g.place_stddev, place_sd), k


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_sailor_on_worst_boat(spark, folder):
    path = data_dir(folder)
    rr = results.race_results_detail(sheet_cells(spark, path))
    rows = rr.collect()
    crew = questions.crew_results(survey.survey_appearances(survey_answers(spark, path)), rr).collect()
    worst = {}
    for (regatta_id, season, league, round_no, boat), (avg, _) in boat_averages(rows).items():
        key = (regatta_id, season, league, round_no)
        cand = (round(avg, 6), boat)
        if key not in worst or cand > worst[key]:
            worst[key] = cand
    sailor_places = defaultdict(list)
    for c in crew:
        key = (c.regatta_id, c.season, c.league, c.round_no)
        if key in worst and c.code_key == worst[key][1]:
            sailor_places[(key, c.sailor_id)].append(float(c.place))
    best = {}
    for (key, sailor_id), places in sailor_places.items():
        cand = (round(statistics.fmean(places), 6), sailor_id)
        if key not in best or cand < best[key]:
            best[key] = cand
    got = {(r.regatta_id, r.season, r.league, r.round_no): r for r in qs.best_sailor_on_worst_boat(spark, path).collect()}
    assert got.keys() == worst.keys()
    assert sum(1 for k in best) > 0
    for k, (avg, boat) in worst.items():
        g = got[k]
        assert g.boat == boat and close(g.boat_avg_place, avg), k
        if k in best:
            assert g.sailor_id == best[k][1] and close(g.sailor_avg_place, best[k][0]), k
        else:
            assert g.sailor_id is None, k
