"""Inferred appearances against a plain-Python recomputation.

The rules are restated row by row in Python (name and code cleaning, league
and season from the roster file name, the round filter and both hashed IDs)
and compared with the Spark job as multisets, on clean and on odd tables.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from helpers import data_dir
from sailleague.operators import appearances
from sailleague.plans import appearances as ap
from sailleague.plans import sheets as sh

ROSTER_FILE = re.compile(r"^Zawodnicy_(.+)_([0-9]{4})\.csv$")


def stable_id(text: str) -> int:
    return int.from_bytes(hashlib.sha1(text.encode("utf-8")).digest()[:4], "big") % 100_000_000


def league_and_season(path: str) -> tuple[str, int]:
    m = ROSTER_FILE.match(path.split("/")[-1])
    if not m:
        return "Ekstraklasa", 2024
    league = "Ekstraklasa" if m.group(1) == "Ekstraklsa" else m.group(1)
    return league, int(m.group(2))


def display_league(league: str) -> str:
    return re.sub(r"^([0-9]+)([^\W\d_])", r"\1 \2", league)


def expected_rows(roster, results):
    by_team = {}
    for r in results:
        if r.round_no is not None:
            by_team.setdefault((r.season, r.league, r.code_key), []).append(r)
    out = Counter()
    for row in roster:
        if row.sailor is None:
            continue
        full = " ".join(row.sailor.split())
        if full in ("", "nan"):
            continue
        league, season = league_and_season(row.path)
        league = display_league(league)
        code = row.club.strip()
        key = "".join(row.club.split()).upper()
        digits = re.search(r"[0-9]+", (row["round"] or "").strip())
        roster_round = int(digits.group(0)) if digits else None
        sailor_id = stable_id(f"zawodnik|liga_poziom={league}|klub={code}|nazwisko_imie={full}|rok={season}")
        for res in by_team.get((season, league, key), []):
            if roster_round is not None and roster_round != res.round_no:
                continue
            app = stable_id(
                f"wystepowanie|liga_poziom={league}|klub={code}|rok={season}"
                f"|runda={res.round_no}|zawodnik={sailor_id:08d}"
            )
            out[(app, sailor_id, res.regatta_id, res.variant_id, key, season, league, res.round_no,
                 res.place, row.path, row.row_no)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_infer_appearances_matches_python(spark, folder):
    path = data_dir(folder)
    got = Counter(tuple(r) for r in ap.infer_appearances(spark, path).collect())
    roster = spark.read.parquet(f"{path}/roster_rows.parquet").collect()
    results = sh.build_regatta_results(spark, path).collect()
    want = expected_rows(roster, results)
    assert sum(want.values()) > 0
    assert got == want


def test_a_late_round_counts(spark):
    """Made-up roster: a row that names round 13, and one without a round."""
    roster = spark.createDataFrame(
        [("Zawodnicy/2024/Zawodnicy_Ekstraklasa_2024.csv", 0, "Ada Test", "ABC", "13"),
         ("Zawodnicy/2024/Zawodnicy_Ekstraklasa_2024.csv", 1, "Jan Test", "ABC", "")],
        "path string, row_no int, sailor string, club string, round string",
    )
    results = spark.createDataFrame(
        [(2024, "Ekstraklasa", "ABC", n, 100 + n, 7, 1) for n in (2, 13)],
        "season int, league string, code_key string, round_no int, regatta_id long, variant_id long, place int",
    )
    found = appearances.infer_appearances(roster, results)
    assert sorted((r.row_no, r.round_no) for r in found.collect()) == [(0, 13), (1, 2), (1, 13)]


def test_rows_can_give_their_league_season_and_sailor_id(spark):
    """Made-up roster: what a row gives goes before the file name, and what it leaves blank doesn't."""
    path = "Zawodnicy/2024/Zawodnicy_Ekstraklasa_2024.csv"
    roster = spark.createDataFrame(
        [(path, 0, "Ada Test", "ABC", "2", "1Liga", "2023", "42"),
         (path, 1, "Jan Test", "ABC", "2", " ", None, "none"),
         (path, 2, "Ewa Test", "ABC", "2", None, "soon", " 7 ")],
        "path string, row_no int, sailor string, club string, round string, level string, year string, id string",
    )
    results = spark.createDataFrame(
        [(2023, "1 Liga", "ABC", 2, 100, 7, 1), (2024, "Ekstraklasa", "ABC", 2, 200, 7, 3)],
        "season int, league string, code_key string, round_no int, regatta_id long, variant_id long, place int",
    )
    found = {r.row_no: r for r in appearances.infer_appearances(roster, results, "level", "year", "id").collect()}
    hashed = stable_id("zawodnik|liga_poziom=Ekstraklasa|klub=ABC|nazwisko_imie=Jan Test|rok=2024")
    assert {n: (r.regatta_id, r.sailor_id) for n, r in found.items()} == {0: (100, 42), 1: (200, hashed), 2: (200, 7)}
    assert found[0].appearance_id == stable_id("wystepowanie|liga_poziom=1 Liga|klub=ABC|rok=2023|runda=2|zawodnik=00000042")
    from_file = {r.row_no: r.regatta_id for r in appearances.infer_appearances(roster, results).collect()}
    assert from_file == {0: 200, 1: 200, 2: 200}
