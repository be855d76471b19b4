"""Large tables are shuffled no more often than a job needs."""

from __future__ import annotations

import datetime as dt
import glob
import re

from sailleague.operators import sheets, suggestions
from sailleague.operators.results import race_results_detail
from sailleague.plans.questions import best_sailor_on_worst_boat
from sailleague.plans.sheets import assign_stable_ids, audit_sheet_totals, build_regattas, conform_headers
from sailleague.streaming.sheets import CELL_SCHEMA, run_sheet_stream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def dealt_by(df) -> list[str]:
    """The keys of every hash shuffle in a plan."""
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan(df))]


def sheet(path: str) -> list[tuple]:
    row = zip(("M-sce", "Skrót", "Klub", "R1"), ("1", "AAA", "Klub A", "1 (OCS)"))
    return [(path, 1, i, header, value, dt.datetime(2030, 5, 1)) for i, (header, value) in enumerate(row)]


def test_shortened_names_are_never_broadcast(spark):
    names = spark.createDataFrame([("ada test",)], "name_key string")
    near = suggestions.near_names(names, spark.createDataFrame([("ada tset",), ("jan nowak",)], "name_key string"))
    assert "BroadcastHashJoin" not in plan(near)
    assert [tuple(r) for r in near.collect()] == [("ada test", "ada tset", 2)]


def test_stream_store_has_no_file_for_each_league(spark, tmp_dir):
    cells = [cell for n in range(30) for cell in sheet(f"2030/Liga {n}/Runda 1/a - Hel.csv")]
    spark.createDataFrame(cells, CELL_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/in")
    state = run_sheet_stream(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert len(glob.glob(f"{state.store}/**/*.parquet", recursive=True)) == 1
    assert state.read_results(spark).count() == state.read_standings(spark).count() == 30


def test_cells_are_shuffled_once_by_sheet(spark):
    cells = spark.createDataFrame(2 * sheet("2030/Liga/Runda 1/a - Hel.csv"), CELL_SCHEMA)
    scored = sheets.score_race_cells(cells)
    assert dealt_by(scored) == ["path"]
    assert [(int(r.place), r.penalty) for r in scored.collect()] == [(1, 1)]


def test_paths_are_taken_apart_once_for_each_sheet(spark, tmp_dir):
    spark.createDataFrame(sheet("2030/Liga/Runda 1/a - Hel.csv"), CELL_SCHEMA).write.parquet(f"{tmp_dir}/cells")
    results = race_results_detail(spark.read.parquet(f"{tmp_dir}/cells"))
    assert not re.search(r"DataFilters: \[[^]]*split", plan(results))
    assert [(r.season, r.league, r.round_no, r.code_key) for r in results.collect()] == [(2030, "Liga", 1, "AAA")]


def test_rows_and_rejected_sheets_come_from_one_pass(spark, tmp_dir):
    cells = sheet("2030/Liga/Runda 1/a - Hel.csv") + [("2030/Liga/Runda 2/b.csv", 1, i, "Klub", "Klub B", dt.datetime(2030, 5, 1)) for i in (0, 1)]
    spark.createDataFrame(cells, CELL_SCHEMA).write.parquet(f"{tmp_dir}/sheet_cells.parquet")
    rows = conform_headers(spark, tmp_dir, f"{tmp_dir}/out")
    assert "sheet_cells.parquet" not in plan(rows)
    assert [tuple(r) for r in rows.collect()] == [("2030/Liga/Runda 1/a - Hel.csv", 1, "AAA", "Klub A", "1")]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out/rejects").collect()] == [("2030/Liga/Runda 2/b.csv", "no code column", 2)]


def test_ids_are_minted_without_dealing_out_race_cells(spark, tmp_dir):
    cells = sheet("2030/Liga/Runda 1/a - Hel.csv") + [("2030/Liga/Runda 2/b.csv", 1, 0, "F2", "1", dt.datetime(2030, 5, 1))]
    spark.createDataFrame(cells, CELL_SCHEMA).write.parquet(f"{tmp_dir}/sheet_cells.parquet")
    ids = assign_stable_ids(spark, tmp_dir)
    dealt = re.findall(r"Exchange hashpartitioning\(path#\d+, \d+\), REPARTITION_BY_COL.*?\n(.*)", plan(ids))
    assert len(dealt) == 1 and "Filter (trim" in dealt[0]
    assert sorted((r.kind, r.key_text.split("|")[-1] if r.kind == "variant" else r.key_text.split("|")[2]) for r in ids.collect()) == [
        ("race", "index=1"), ("race", "index=2"), ("regatta", "rok=2030"), ("regatta", "rok=2030"), ("variant", "Skrot="), ("variant", "Skrot=AAA"),
    ]


def test_race_results_are_built_once_for_boats_and_crews(spark, tmp_dir):
    spark.createDataFrame(sheet("2030/Liga/Runda 1/a - Hel.csv"), CELL_SCHEMA).write.parquet(f"{tmp_dir}/sheet_cells.parquet")
    regatta = build_regattas(spark, tmp_dir).first().regatta_id
    answers = [("7", str(regatta), "aaa", "1", "nie"), ("5", str(regatta), "AAA", "1", "nie")]
    spark.createDataFrame(answers, "sailor_ref string, regatta_ref string, code string, regatta_place string, training string").write.parquet(f"{tmp_dir}/survey_answers.parquet")
    worst = best_sailor_on_worst_boat(spark, tmp_dir)
    assert "sheet_cells.parquet" not in plan(worst)
    assert [(r.regatta_id, r.boat, r.boat_avg_place, r.sailor_id, r.sailor_avg_place) for r in worst.collect()] == [(regatta, "AAA", 1.0, 5, 1.0)]


def test_written_and_scored_totals_come_from_one_pass(spark, tmp_dir):
    path = "Puchar/Liga/Runda 1/a - Hel.csv"  # a folder that names no season
    cells = sheet(path) + [(path, 1, 4, "Σ", "7", dt.datetime(2030, 5, 1))]
    spark.createDataFrame(cells, CELL_SCHEMA).write.parquet(f"{tmp_dir}/sheet_cells.parquet")
    wrong = audit_sheet_totals(spark, tmp_dir)
    assert plan(wrong).count("REPARTITION_BY_COL") == 1
    assert [(r.season, r.code_key, int(r.written_total), int(r.scored_total), r.total_wrong, r.place_wrong) for r in wrong.collect()] == [(None, "AAA", 7, 1, True, False)]
