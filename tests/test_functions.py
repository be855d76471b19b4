"""Known answers and brute-force checks for the column functions."""

from __future__ import annotations

import hashlib
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sailleague.functions.ids import legacy_id, race_key, regatta_key, stable_id, variant_key
from sailleague.functions.labels import classify_league, extract_club_code, integral_number
from sailleague.functions.scoring import score_cell
from sailleague.functions.text import ascii_slug, clean_name, code_key, fold_name


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def many(spark, expr, values, schema="v string"):
    rows = spark.createDataFrame([(v,) for v in values], schema).select("v", expr.alias("r")).collect()
    return {r["v"]: r["r"] for r in rows}


def test_stable_ids_known_answers(spark):
    df = spark.createDataFrame(
        [("Ekstraklasa", 2024, 2, 2, "F2", "Pogoń Szczecin", "POG")],
        "league string, season int, round_no int, race_no int, header string, name string, code string",
    )
    row = df.select(
        stable_id(regatta_key("league", "season", "round_no")).alias("regatta"),
        stable_id(race_key("league", "season", "round_no", "race_no", "header")).alias("race"),
        stable_id(race_key("league", "season", "round_no", F.lit(0), F.lit("FNL"))).alias("final"),
        stable_id(variant_key("name", "code")).alias("variant"),
        stable_id(variant_key(F.lit(""), F.lit("HRM"))).alias("nameless"),
    ).first()
    assert row.asDict() == {
        "regatta": 70902597, "race": 6979461, "final": 26357905, "variant": 5060785, "nameless": 93352367,
    }


@settings(max_examples=30, deadline=None)
@given(st.text(min_size=0, max_size=30))
def test_stable_id_matches_python(spark, text):
    want = int.from_bytes(hashlib.sha1(text.encode()).digest()[:4], "big") % 100_000_000
    assert one(spark, stable_id(F.col("v")), text) == want


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet="ABCŁÓŻabcxyz0129 ", min_size=0, max_size=12))
def test_legacy_id_matches_python(spark, key):
    want = int.from_bytes(hashlib.md5(key.encode()).digest(), "big") % 100_000
    assert one(spark, legacy_id(F.col("v")), key) == want


# (cell, sheet max, place, penalty) worked by hand from the scoring rules.
SCORING_CASES = [
    ("3", 9, Decimal("3.00"), 0),
    ("4.5", 9, Decimal("4.50"), 0),
    ("", 7, Decimal("7.00"), 0),
    ("   ", 13, Decimal("13.00"), 0),
    ("7 (OCS)", 7, Decimal("7.00"), 1),
    ("4 (SCP)", 10, Decimal("10.00"), 1),
    ("2.5 (RDG)", 9, Decimal("2.50"), 1),
    ("3.4 (RDG)", 9, Decimal("3.40"), 0),
    ("10 (NSC)", 9, Decimal("10.00"), 0),
    ("13 (RET + SCP)", 9, Decimal("13.00"), 0),
    ("13 (TLE + SCP", 9, Decimal("13.00"), 0),
    ("DNF", 9, Decimal("9.00"), 0),
    ("13 (DSQ + SCP)", 9, Decimal("13.00"), 1),
    ("10 (OCS0", 9, Decimal("10.00"), 1),
    ("3,5 (RDG)", 9, Decimal("3.00"), 0),
    ("-", 11, Decimal("11.00"), 0),
    ("?", 11, Decimal("11.00"), 0),
]


def test_scoring_cases(spark):
    df = spark.createDataFrame([(c, m) for c, m, _, _ in SCORING_CASES], "v string, m int")
    got = {r["v"]: (r["s"]["place"], r["s"]["penalty"]) for r in df.select("v", score_cell("v", "m").alias("s")).collect()}
    for cell, _, place, penalty in SCORING_CASES:
        assert got[cell] == (place, penalty), cell


def test_imputed_flag(spark):
    df = spark.createDataFrame([("",), ("DNF",), ("5",), ("5 (OCS)",)], "v string")
    got = {r["v"]: r["i"] for r in df.select("v", score_cell("v", F.lit(9))["imputed"].alias("i")).collect()}
    assert got == {"": True, "DNF": True, "5": False, "5 (OCS)": False}


def test_club_labels(spark):
    assert one(spark, code_key(F.col("v")), " a b c ") == "ABC"
    assert one(spark, code_key(F.col("v")), "giż") == "GIŻ"
    assert one(spark, code_key(F.col("v")), None) == ""
    assert one(spark, clean_name(F.col("v")), "  Yacht  Klub\tMorski ") == "Yacht Klub Morski"


def test_fold_name_known(spark):
    assert one(spark, fold_name(F.col("v")), "Żaneta  Łąka") == "zaneta aka"
    assert one(spark, fold_name(F.col("v")), " Ada  Test, ") == "ada test,"
    assert one(spark, fold_name(F.col("v")), "ﬁ Œuvre ½") == "fi uvre 12"


def _python_fold(s: str) -> str:
    kept = "".join(c for c in unicodedata.normalize("NFKD", s) if ord(c) < 128)
    return " ".join(kept.split()).lower()


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.characters(max_codepoint=0x2FFF, exclude_categories=("Cs",)), max_size=20))
def test_fold_name_matches_python(spark, text):
    assert one(spark, fold_name(F.col("v")), text) == _python_fold(text)


def test_extract_club_codes(spark):
    got = many(spark, extract_club_code(F.col("v")), ["Blue Bay (BBY)", "KS Blue AB Bay", "Northern Lights 22", "Sea (X) "])
    assert got == {"Blue Bay (BBY)": "BBY", "KS Blue AB Bay": "AB", "Northern Lights 22": "NORTHERN L", "Sea (X) ": "X"}


def test_classify_leagues(spark):
    labels = ["Liga Młodzieżowa", "II liga", "Open Cup", "Regional final 2019", "1 Liga 2024 - Puck", "EKSTRAKLASA, runda 2"]
    got = many(spark, classify_league(F.col("v")), labels)
    assert got == {
        "Liga Młodzieżowa": "Youth", "II liga": "1 Liga", "Open Cup": "Ekstraklasa",
        "Regional final 2019": "Ligi Regionalne – Finał", "1 Liga 2024 - Puck": "1 Liga",
        "EKSTRAKLASA, runda 2": "Ekstraklasa",
    }


def test_integral_numbers(spark):
    got = many(spark, integral_number(F.col("v")), ["12", "12.0", "0042", " 7 ", "nan", "12a", "", "1.5", None, "-3.00"])
    assert got == {"12": 12, "12.0": 12, "0042": 42, " 7 ": 7, "nan": None, "12a": None, "": None,
                   "1.5": None, None: None, "-3.00": -3}


def test_slug(spark):
    assert one(spark, ascii_slug(F.col("v")), "1 Liga") == "1_liga"
    assert one(spark, ascii_slug(F.col("v")), "Liga Młodzieżowa") == "liga_modziezowa"


@pytest.mark.parametrize("law", ["spaces", "case"])
def test_code_key_laws(spark, law):
    base = ["abc", "Ab2", "ŻGL"]
    changed = [" a b c ", "  Ab 2", "Ż G L"] if law == "spaces" else ["ABC", "aB2", "ŻGL"]
    a = many(spark, code_key(F.col("v")), base)
    b = many(spark, code_key(F.col("v")), changed)
    assert [a[x] for x in base] == [b[x] for x in changed]
