"""Team ratings against a plain search for the same maximum.  Teams and results are made up for the tests."""

from __future__ import annotations

import math

from helpers import data_dir
from sailleague.plans import sheets as sh

PAIRS = "season int, league string, team_a string, team_b string, n_races long, a_ahead long, b_ahead long, level long"


def best_ratings(rows):
    """Logarithms of the strengths, one team at a time until none moves."""
    met = {}
    for r in rows:
        for a, b, ahead in ((r[2], r[3], r[5]), (r[3], r[2], r[6])):
            n, won = met.setdefault(a, {}).get(b, (0, 0.0))
            met[a][b] = (n + r[4], won + ahead + r[7] / 2)
    rating = dict.fromkeys(met, 0.0)
    for _ in range(20_000):
        most = 0.0
        for team, others in met.items():
            low, high = -60.0, 60.0
            slope = lambda x: sum(won - n / (1 + math.exp(rating[o] - x)) for o, (n, won) in others.items()) - x
            while high - low > 1e-12:
                middle = (low + high) / 2
                low, high = (middle, high) if slope(middle) > 0 else (low, middle)
            most = max(most, abs(low - rating[team]))
            rating[team] = low
        if most < 1e-10:
            return rating, met
    raise AssertionError("no maximum found")


def check(found, rows):
    want, met = best_ratings(rows)
    assert {r.code_key for r in found} == set(want) and len(found) == len(want)
    for r in found:
        assert abs(r.strength / math.exp(want[r.code_key]) - 1) < 1e-3
        assert (r.n_opponents, r.n_races) == (len(met[r.code_key]), sum(n for n, _ in met[r.code_key].values()))
    assert abs(sum(math.log(r.strength) for r in found)) < 1e-9


def test_slopes_vanish_over_the_sheets(spark):
    path = data_dir("sf0.001")
    found = {r.code_key: math.log(r.strength) for r in sh.rate_teams_across_leagues(spark, path).collect()}
    slopes = {team: -x for team, x in found.items()}
    for r in sh.team_head_to_head(spark, path).collect():
        more = r.a_ahead + r.level / 2 - r.n_races / (1 + math.exp(found[r.team_b] - found[r.team_a]))
        slopes[r.team_a] += more
        slopes[r.team_b] -= more
    assert found and math.sqrt(sum(x * x for x in slopes.values())) < 1e-3
