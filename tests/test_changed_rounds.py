"""Ingest of changed rounds against full runs.  The sheets are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

from sailleague.operators import results
from sailleague.plans.changed_rounds import ingest_changed, read_rounds

SCHEMA = "path string, row_no int, col_no int, header string, value string, modified_at timestamp"
FULL = {
    "regattas": results.build_regattas, "races": results.build_races,
    "race_results": results.build_race_results, "regatta_results": results.build_regatta_results,
}


def sheet(round_no, rows, headers=("M-sce", "Skrót", "Klub", "F1", "Uwagi"), title="Hel", year="2030", day=1):
    path = f"{year}/1Liga/Runda {round_no}/{year} 1 Liga - {title}.csv"
    return [(path, i, c, h, v, dt.datetime(2030, 5, day)) for i, row in enumerate(rows, 1) for c, (h, v) in enumerate(zip(headers, row))]


def test_only_changed_rounds_are_written(spark, tmp_dir):
    table = lambda *sheets: spark.createDataFrame([cell for cells in sheets for cell in cells], SCHEMA)
    team = ("1", "ABC", "Klub Fala", "1", "")
    other = ("2", "XY", "Klub Żagiel", "2", "")
    first = [sheet(1, [team, other]), sheet(2, [team, other]), sheet(3, [team]), sheet(4, [team]), sheet(6, [team]), sheet(7, [team], year="old")]
    second = [
        sheet(1, [other, team][::-1], day=9) * 2,  # newer and repeated, but the same
        sheet(2, [team, ("2", "XY", "Klub Żagiel", "3", "")]),  # a corrected place
        sheet(3, [("1", "ABC", "Klub Fala", "1", "a remark")]),  # only a column that no table reads
        sheet(4, [team]), sheet(4, [("1", "ABC", "Klub Fala", "")], headers=("M-sce", "Skrót", "Klub", "Uwagi"), title="Puck"),  # now without races
        sheet(5, [team]), sheet(7, [team], year="old"), sheet(8, [team], headers=("M-sce", "Kod", "Klub", "F1", "Uwagi")),
    ]
    status = lambda df: {r.round_no: (r.status, r.n_results) for r in df.collect()}
    assert set(status(ingest_changed(table(*first), tmp_dir)).values()) == {("new", 2), ("new", 1)}
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_dir}/[re]*/run=0/**", recursive=True)}
    cells = table(*second)
    assert status(ingest_changed(cells, tmp_dir)) == {
        1: ("unchanged", 2), 2: ("changed", 2), 3: ("unchanged", 1), 4: ("changed", 0), 5: ("new", 1), 7: ("unchanged", 1),
    }
    assert files and files == {f: os.stat(f).st_mtime_ns for f in files}
    exported = {os.path.basename(f) for f in glob.glob(f"{tmp_dir}/exports/run=1/regattas/*/*/*")}
    assert exported == {"round_no=2", "round_no=4", "round_no=5"}
    for name, build in FULL.items():
        full = build(cells)
        assert sorted(map(str, read_rounds(spark, tmp_dir, name).select(*full.columns).collect())) == sorted(map(str, full.collect())), name
    assert [(r.path[-7:], r.reason) for r in spark.read.parquet(f"{tmp_dir}/rejects").filter("round_no = 8").collect()] == [("Hel.csv", "no code column")]
    assert {s for s, _ in status(ingest_changed(cells, tmp_dir)).values()} == {"unchanged"}
    assert not glob.glob(f"{tmp_dir}/*/run=2/*.parquet")
