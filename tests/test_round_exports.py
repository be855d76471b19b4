"""Per-round CSV exports: a rewrite replaces exactly the rounds it writes."""

from __future__ import annotations

import glob
import os

from sailleague.sources.exports import merge_regatta_results, read_by_header, read_round_exports, write_round_exports, write_rounds, write_table

SCHEMA = "team string, place int, season int, league string, round_no int"


def rows_of(spark, root):
    df = read_round_exports(spark, root, "results", SCHEMA)
    return sorted(tuple(r) for r in df.select("season", "league", "round_no", "team", "place").collect())


def test_rewrite_replaces_only_written_rounds(spark, tmp_dir):
    root = os.path.join(tmp_dir, "exports")
    first = spark.createDataFrame(
        [("AZS", 1, 2024, "1 Liga", 1), ("KBM", 2, 2024, "1 Liga", 1),
         ("AZS", 2, 2024, "1 Liga", 2), ("KBM", 1, 2024, "Łódzka Liga", 1)],
        "team string, place int, season int, league string, round_no int",
    )
    counts = write_round_exports({"results": first}, root)
    assert sorted(tuple(r) for r in counts.select("league", "round_no", "n_rows").collect()) == [
        ("1 Liga", 1, 2), ("1 Liga", 2, 1), ("Łódzka Liga", 1, 1)
    ]
    # Round 1 of "1 Liga" is corrected: one team fewer, a place changed.
    second = spark.createDataFrame([("KBM", 1, 2024, "1 Liga", 1)], first.schema)
    write_round_exports({"results": second}, root)
    assert rows_of(spark, root) == [
        (2024, "1 Liga", 1, "KBM", 1),
        (2024, "1 Liga", 2, "AZS", 2),
        (2024, "Łódzka Liga", 1, "KBM", 1),
    ]
    # Writing the same rows again changes nothing; every round keeps one file with a header.
    write_round_exports({"results": second}, root)
    assert len(rows_of(spark, root)) == 3
    files = glob.glob(os.path.join(root, "results", "season=*", "league=*", "round_no=*", "*.csv"))
    assert len(files) == 3
    for f in files:
        with open(f, encoding="utf-8") as fh:
            assert fh.readline().strip() == "team,place"


def test_rounds_are_written_as_spark_writes_them(spark, tmp_dir):
    """Same folders and lines, but no process and checksum file for each round; an earlier export is replaced."""
    key = "season int, league string, round_no int"
    rows = [
        ('KS "Fala", Puck', None, 2024, "A/B: 100% {x}", 1), ("", 1, 2024, "A/B: 100% {x}", 1), ("two\nlines \\", 2, None, "Łódzka Liga", 2), (" x ", 3, 2024, None, None),
    ]
    table = write_table(spark.createDataFrame(rows, f"team string, place int, {key}"), f"{tmp_dir}/table")
    table.coalesce(1).write.option("header", True).partitionBy("season", "league", "round_no").csv(f"{tmp_dir}/spark")

    def texts(root):
        found = {}
        for file in glob.glob(f"{root}/*/*/*/*.csv"):
            with open(file, encoding="utf-8", newline="") as fh:
                text = fh.read()
            if text:
                assert os.path.dirname(file) not in found
                found[os.path.dirname(file)] = sorted(text.split("\n"))
        return {os.path.relpath(folder, root): lines for folder, lines in found.items()}

    want = texts(f"{tmp_dir}/spark")
    write_rounds(table, f"{tmp_dir}/rounds")
    assert len(want) == 3 and texts(f"{tmp_dir}/rounds") == want
    assert not glob.glob(f"{tmp_dir}/rounds/*/*/*/.*")
    write_rounds(table, f"{tmp_dir}/spark")
    assert texts(f"{tmp_dir}/spark") == want


def write_file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_exports_are_read_by_column_name(spark, tmp_dir):
    """Files of one folder may order, write and leave out columns differently."""
    folder = os.path.join(tmp_dir, "results", "season=2024", "league=1 Liga", "round_no=1")
    write_file(folder, "a.csv", "team,place\nAZS,1\nAZS,1\n")
    write_file(folder, "b.csv", "\ufeffPlace, Team ,extra\n2,\"KBM, Puck\",x\n")
    write_file(folder, "c.csv", "team\nYKP\n\n")
    write_file(folder, "d.csv", "")
    got = read_round_exports(spark, tmp_dir, "results", SCHEMA).collect()
    key = (2024, "1 Liga", 1)
    assert sorted(((r.season, r.league, r.round_no), r.team, r.place or 0) for r in got) == [
        (key, "AZS", 1), (key, "AZS", 1), (key, "KBM, Puck", 2), (key, "YKP", 0)
    ]


def test_csv_files_are_read_once(spark, tmp_dir):
    write_file(tmp_dir, "a.csv", "team,place\nAZS,1\n")
    rows = read_by_header(spark, tmp_dir)
    write_file(tmp_dir, "a.csv", "team,place\nKBM,2\n")
    assert [r._fields for r in rows.collect()] == [["AZS", "1"]]
    assert not any(file.endswith("a.csv") for file in rows.inputFiles())


def test_regatta_results_are_merged_by_column_name(spark, tmp_dir):
    flat = os.path.join(tmp_dir, "flat")
    write_file(flat, "a.csv", "regatta_id,place,row_no\n11,1,5\n")
    write_file(flat, "b.csv", "PLACE,ROW_NO,REGATTA_ID,SEASON\n2.0,6,12,2024\n")
    got = merge_regatta_results(spark, [flat, flat + "/"]).select("regatta_id", "place", "row_no", "season", "league")
    assert sorted(map(tuple, got.collect())) == [(11, 1, 5, None, None), (12, 2, 6, 2024, None)]
