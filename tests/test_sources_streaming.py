"""File sources and the streaming ingest, on small invented sheets."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sailleague.operators import results, standings
from sailleague.sources.sheet_files import cells_from_text, decode_sheet_files, unread_files
from sailleague.streaming.sheets import CELL_SCHEMA, SheetStreamState, run_sheet_stream

# Invented sheets: club names and places are made up for the tests.
SHEET_A = "\ufeffM-sce,Skrót,Klub,R1,F2,Σ\n1,ABC,Klub Ąę,1,\"3,5 (RDG)\",4\n2, ab2 ,Klub Żółw,2,DNF,9\n"
SHEET_B = "m-ce,Zespół,R1,FNL\n1,XYZ,1,2\n"


def write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_decode_and_read_cells(spark, tmp_dir):
    root = os.path.join(tmp_dir, "sheets")
    write(f"{root}/2030/1Liga/Runda 1/2030 1 Liga - Gdynia.csv", SHEET_A.encode("utf-8"))
    write(f"{root}/2030/1Liga/Runda 2/2030 1 Liga - Puck.csv", SHEET_B.encode("cp1250"))
    write(f"{root}/2030/1Liga/Runda 3/2030 1 Liga - Hel.csv", "M-sce,Skrót\n1,\x81BC\n".encode("latin-1"))
    write(f"{root}/2030/1Liga/Runda 4/empty.csv", b"")
    files = decode_sheet_files(spark, root)
    enc = {r.path: r.encoding for r in files.collect()}
    assert enc["2030/1Liga/Runda 1/2030 1 Liga - Gdynia.csv"] == "utf-8-sig"
    assert enc["2030/1Liga/Runda 2/2030 1 Liga - Puck.csv"] == "cp1250"
    assert enc["2030/1Liga/Runda 3/2030 1 Liga - Hel.csv"] == "latin-1"
    cells, rejects = cells_from_text(files)
    a = {(r.row_no, r.header): r.value for r in cells.filter(F.col("path").endswith("Gdynia.csv")).collect()}
    assert a[(1, "F2")] == "3,5 (RDG)"
    assert a[(2, "Skrót")] == " ab2 "
    assert a[(1, "Klub")] == "Klub Ąę"
    # An empty file is skipped without failing the run: it yields no cells.
    assert cells.filter(F.col("path").endswith("empty.csv")).count() == 0
    assert rejects.isEmpty()
    assert [tuple(r) for r in unread_files(spark, root, files).collect()] == [("2030/1Liga/Runda 4/empty.csv", "empty file")]


def test_decode_cp1250(spark, tmp_dir):
    root = os.path.join(tmp_dir, "cp")
    text = "M-sce,Skrót,Klub\n1,ŁÓD,Klub Łódź\n"
    write(f"{root}/a.csv", text.encode("cp1250"))
    row = decode_sheet_files(spark, root).first()
    assert (row.encoding, row.text) == ("cp1250", text)


def cells_rows(path, stamp, places):
    """Cells of one small sheet: code, name and place per team, two races."""
    rows = []
    headers = ["M-sce", "Skrót", "Klub", "R1", "R2"]
    for i, (code, place) in enumerate(places, start=1):
        values = [str(place), code, f"Klub {code}", str(place), ""]
        rows += [(path, i, c, h, v, stamp) for c, (h, v) in enumerate(zip(headers, values))]
    return rows


def stage(spark, rows, folder, mtime):
    before = set(glob.glob(f"{folder}/*.parquet"))
    spark.createDataFrame(rows, CELL_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    for p in set(glob.glob(f"{folder}/*.parquet")) - before:
        os.utime(p, (mtime, mtime))


def test_stream_replaces_and_restarts(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    t0 = dt.datetime(2030, 5, 1)
    p1 = "2030/Ekstraklasa/Runda 1/2030 Ekstraklasa - Sopot.csv"
    p2 = "2030/Ekstraklasa/Runda 1/2030 Ekstraklasa - Sopot (poprawione).csv"
    p3 = "2030/Ekstraklasa/Runda 2/2030 Ekstraklasa - Puck.csv"
    first = cells_rows(p2, t0, [("AAA", 1), ("BBB", 2)])
    second = cells_rows(p1, t0, [("AAA", 2), ("BBB", 1)]) + cells_rows(p3, t0, [("AAA", 1), ("BBB", 2)])
    # A corrected version of the counted sheet arrives last, with later time.
    correction = cells_rows(p2, t0 + dt.timedelta(days=400), [("AAA", 2), ("BBB", 1)])
    stage(spark, first, src, 1_700_000_000)
    run_sheet_stream(spark, src, out)
    stage(spark, second, src, 1_700_000_100)
    stage(spark, correction, src, 1_700_000_200)
    state = run_sheet_stream(spark, src, out)
    got = state.read_results(spark)
    latest = spark.createDataFrame(second + correction, CELL_SCHEMA)
    want = results.build_regatta_results(latest)
    cols = ["season", "league", "round_no", "row_no", "regatta_id", "variant_id", "code_key", "place"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    st_got = state.read_standings(spark).select("code_key", "season_points", "season_rank")
    st_want = standings.season_standings(want).select("code_key", "season_points", "season_rank")
    assert sorted(st_got.collect()) == sorted(st_want.collect())
    # A third sitting with nothing new changes nothing.
    again = run_sheet_stream(spark, src, out).read_results(spark)
    assert sorted(again.select(*cols).collect()) == sorted(got.select(*cols).collect())


@pytest.mark.parametrize("broken", ["round_results", "read_results"])
def test_a_batch_that_broke_off_is_written_again(spark, tmp_dir, monkeypatch, broken):
    """The second batch fails after the sheets, or after the results, are written; both touch one round."""
    src, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    t0 = dt.datetime(2030, 5, 1)
    paths = [f"2030/Ekstraklasa/Runda {n}/2030 Ekstraklasa - {city}.csv" for n, city in ((1, "Hel"), (1, "Sopot"), (2, "Puck"))]
    batches = [cells_rows(p, t0, [("AAA", 1 + i % 2), ("BBB", 2 - i % 2)]) for i, p in enumerate(paths)]
    stage(spark, batches[0], src, 1_700_000_000)
    run_sheet_stream(spark, src, out)
    for i in (1, 2):
        stage(spark, batches[i], src, 1_700_000_000 + i)

    def fail(*args):
        raise OSError("executor lost")

    monkeypatch.setattr(SheetStreamState, broken, staticmethod(fail) if broken == "round_results" else fail)
    with pytest.raises(StreamingQueryException):
        run_sheet_stream(spark, src, out)
    monkeypatch.undo()
    state = run_sheet_stream(spark, src, out)
    want = results.build_regatta_results(spark.createDataFrame(sum(batches, []), CELL_SCHEMA))
    columns = ["season", "league", "round_no", "row_no", "regatta_id", "variant_id", "code_key", "place"]
    assert sorted(state.read_results(spark).select(*columns).collect()) == sorted(want.select(*columns).collect())
    ranks = lambda df: sorted(df.select("code_key", "season_points", "season_rank").collect())
    assert ranks(state.read_standings(spark)) == ranks(standings.season_standings(want))
