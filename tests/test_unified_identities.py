"""Appearances of several sources under one identity, and IDs of older tables.  Names are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from helpers import data_dir
from sailleague.operators import rosters, suggestions
from sailleague.operators.appearances import unify_appearances
from sailleague.plans import appearances as ap
from sailleague.plans import people as pp


def test_a_sailor_of_all_sources_has_one_row(spark):
    sailors = spark.createDataFrame([(5, "Ada", "Żak"), (4, "ada", "Zak"), (9, "Jan", None)], "sailor_id long, first_name string, last_name string")
    regattas = spark.createDataFrame([(2024, "1 Liga", 2, 77)], "season int, league string, round_no int, regatta_id long")
    survey = spark.createDataFrame([("5", "77", " abc", None, None)] * 2 + [("123", "77", "XY", None, None)], "sailor_ref string, regatta_ref string, code string, regatta_place string, training string")
    roster = spark.createDataFrame([("Zawodnicy/2024/Zawodnicy_1Liga_2024.csv", 0, "Ada  Żak", "ABC", "2"), ("Zawodnicy/2024/Zawodnicy_1Liga_2024.csv", 1, "jan", "ABC", "2")], "path string, row_no int, sailor string, club string, round string")
    entries = spark.createDataFrame([("ADA", "Żak", "2", "Klub (ABC)", "1 Liga 2024 - Hel"), ("Jan", "", "2.0", "Klub (XY)", "1 Liga 2024"), ("Ewa", "Obca", "2", "Klub (XY)", "1 Liga 2024")], "first_name string, last_name string, round string, club string, event string")
    found, unlisted = unify_appearances(survey, roster, entries, sailors, regattas)
    assert {tuple(r) for r in found.collect()} == {
        (5, 77, "ABC", True, True, True, 1), (123, 77, "XY", True, False, False, 1),
        (9, 77, "ABC", False, True, False, 2), (9, 77, "XY", False, False, True, 2),
    }
    assert [r.first_name for r in unlisted.collect()] == ["Ewa"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unified_appearances_are_those_of_the_three_jobs(spark, folder, tmp_dir):
    path = data_dir(folder)
    found = ap.unify_appearances(spark, path, tmp_dir)
    key = ["sailor_id", "regatta_id", "code_key"]
    for flag, job in (("in_survey", ap.appearances_from_survey), ("in_roster", ap.appearances_from_roster_list)):
        want = {tuple(r) for r in job(spark, path).select(*key).collect()}
        assert {tuple(r) for r in found.filter(flag).select(*key).collect()} == want and want
    entries, unlisted = ap.appearances_from_entries(spark, path).count(), spark.read.parquet(f"{tmp_dir}/unlisted_entries").count()
    listed = found.filter("in_entries").count()
    assert 0 < listed <= entries - unlisted
    rows = found.collect()
    teams = Counter((r.sailor_id, r.regatta_id) for r in rows)
    assert len({(r.sailor_id, r.regatta_id, r.code_key) for r in rows}) == len(rows)
    assert all(r.n_teams == teams[r.sailor_id, r.regatta_id] and (r.in_survey or r.in_roster or r.in_entries) for r in rows)


def sha(text):
    return int(hashlib.sha1(text.encode()).hexdigest()[:8], 16) % 100_000_000


def test_old_ids_lead_to_the_listed_sailor(spark):
    sailors = spark.createDataFrame([(5, "Ada", "Żak"), (6, "Adam", "Żakowski")], "sailor_id long, first_name string, last_name string")
    rows = [("Ada Żak", "ABC"), ("Ada Żak", "ABC"), ("Adam Żakowski", " ABCD"), ("Ada  Żak", None), ("Obcy Jan", "ABC"), (None, "ABC")]
    roster = spark.createDataFrame([("Zawodnicy/2023/Zawodnicy_1Liga_2023.csv", i, s, c, "1") for i, (s, c) in enumerate(rows)], "path string, row_no int, sailor string, club string, round string")
    md5 = lambda text: int(hashlib.md5(text.encode()).hexdigest(), 16) % 100_000
    season = lambda code, name: sha(f"zawodnik|liga_poziom=1 Liga|klub={code}|nazwisko_imie={name}|rok=2023")
    assert {tuple(r) for r in rosters.sailor_id_crosswalk(roster, sailors).collect()} == {
        ("legacy", md5("ADAŻAKABC"), 5, 2), ("legacy", md5("ADAŻAKABC"), 6, 2), ("legacy", md5("ADAŻAK"), 5, 1),
        ("name", sha("zawodnik|name_norm=ada zak"), 5, 1), ("name", sha("zawodnik|name_norm=adam zakowski"), 6, 1),
        ("season", season("ABC", "Ada Żak"), 5, 1), ("season", season("ABCD", "Adam Żakowski"), 6, 1),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_old_ids_are_those_of_the_jobs(spark, folder):
    path = data_dir(folder)
    found = pp.sailor_id_crosswalk(spark, path)
    ids = {r[0] for r in found.filter("scheme = 'season'").select("old_id").distinct().collect()}
    inferred = ap.infer_appearances(spark, path).join(pp.match_sailors(spark, path).filter("matched").select("path", "row_no"), ["path", "row_no"])
    assert {r[0] for r in inferred.select("sailor_id").distinct().collect()} <= ids
    matched = {r[0] for r in pp.match_sailors(spark, path).filter("matched").select("sailor_id").distinct().collect()}
    assert {r[0] for r in found.filter("scheme = 'name'").select("sailor_id").distinct().collect()} == matched
    legacy = {r[0] for r in pp.assign_legacy_ids(spark, path).select("legacy_id").distinct().collect()}
    assert {r[0] for r in found.filter("scheme = 'legacy'").select("old_id").distinct().collect()} <= legacy


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_near_names_match_all_pairs(spark):
    names = ["", "a", "ab", "ba", "jan nowak", "jan nowak,", "jna nowak", "jan", "nowak jan", "aaaa", "aaaaaa", "aaaaaaa", "anna", "hanna", "hannah x"]
    table = spark.createDataFrame([(n,) for n in names], "name_key string")
    for most in (1, 2, 3):
        found = {(r.name_key, r.listed_key): r.distance for r in suggestions.near_names(table, table, most).collect()}
        assert found == {(a, b): edits(a, b) for a in names for b in names if edits(a, b) <= most}
