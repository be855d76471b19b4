"""Plan checks: no Python evaluation, no cross products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from helpers import data_dir
from sailleague.plans import appearances as ap
from sailleague.plans import clubs as cl
from sailleague.plans import people as pp
from sailleague.plans import questions as qs
from sailleague.plans import sheets as sh
from sailleague.plans import standings as st

PLANNED = {
    "season_standings": st.season_standings,
    "build_race_results": sh.build_race_results,
    "unpivot_race_cells": sh.unpivot_race_cells,
    "distinct_club_pairs": cl.distinct_club_pairs,
    "pick_variant_per_code": cl.pick_variant_per_code,
    "match_sailors": pp.match_sailors,
    "infer_appearances": ap.infer_appearances,
    "crew_results": qs.crew_results,
    "sailor_wins": qs.sailor_wins,
    "best_sailor_in_club": qs.best_sailor_in_club,
    "race_winner": qs.race_winner,
    "most_even_round": qs.most_even_round,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plan_is_jvm_side_and_has_no_cross_product(spark, name):
    text = plan_text(PLANNED[name](spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan contains {op}"


def test_catalog_scan_is_pruned(spark):
    # The sheet catalog reads only the path and header columns of the cells.
    text = plan_text(st.season_standings(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert any("path:string" in s and "header:string" in s and "value" not in s for s in schemas), schemas


def test_one_shuffle_of_cells_by_sheet(spark):
    text = plan_text(sh.build_race_results(spark, data_dir("sf0.001")))
    assert text.count("hashpartitioning(path") >= 1
    assert "SortAggregate" not in text
