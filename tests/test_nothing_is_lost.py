"""Hand-written answers for wide sheets, rare characters, reject lists, deletes and boats.  All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir
from sailleague.functions.text import fold_name
from sailleague.operators import questions
from sailleague.plans import appearances as ap
from sailleague.plans import sheets as sh
from sailleague.sources.sheet_files import cells_from_text


def test_wide_sheets_and_empty_headers_keep_every_cell(spark):
    wide = ",".join(f"F{i}" for i in range(100)) + "\n" + ",".join(map(str, range(100)))
    files = spark.createDataFrame([("wide.csv", wide), ("gap.csv", "Skrót,,F1,F2\nABC,x,1,2"), ("none.csv", " ")], "path string, text string")
    cells, rejects = cells_from_text(files)
    found = {(r.path, r.col_no): (r.header, r.value) for r in cells.collect()}
    assert {k[1]: v for k, v in found.items() if k[0] == "wide.csv"} == {i: (f"F{i}", str(i)) for i in range(100)}
    assert [found["gap.csv", i] for i in range(4)] == [("Skrót", "ABC"), ("", "x"), ("F1", "1"), ("F2", "2")]
    assert [r.path for r in rejects.collect()] == ["none.csv"]


def test_rare_characters_are_decomposed(spark):
    rows = spark.createDataFrame([("🄐da",), ("𝐀da Łąka",), ("ﬁn 😀",)], "name string")
    assert [r[0] for r in rows.select(fold_name("name")).collect()] == ["(a)da", "ada aka", "fin"]


def test_dropped_rows_are_listed(spark, tmp_dir):
    folder = data_dir("odd")
    kept = ap.coerce_survey_fields(spark, folder, f"{tmp_dir}/a").count()
    assert kept + spark.read.parquet(f"{tmp_dir}/a/rejects").count() == spark.read.parquet(f"{folder}/survey_answers.parquet").count()
    unknown = {r.code_key for r in ap.match_variants(spark, folder, f"{tmp_dir}/b").filter("NOT known AND code_key IS NOT NULL").collect()}
    assert {r[0] for r in spark.read.parquet(f"{tmp_dir}/b/unknown_codes").collect()} - {None, ""} == unknown - {""}
    rows = sh.conform_headers(spark, folder, f"{tmp_dir}/c")
    rejected = spark.read.parquet(f"{tmp_dir}/c/rejects")
    assert rejected.count() > 0 and rejected.join(rows, "path").isEmpty()


def test_the_most_even_round_and_the_worst_boat(spark):
    places = {1: {"A": [1, 1], "B": [2, 2], "C": [3, 3]}, 2: {"A": [1, 3], "B": [3, 1], "C": [2, 2]}}
    rows = [(n, 2024, "L", n, f"F{i}", t, float(p), 0) for n, teams in places.items() for t, own in teams.items() for i, p in enumerate(own)]
    results = spark.createDataFrame(rows, "regatta_id long, season int, league string, round_no int, race_label string, code_key string, place double, boat_no int")
    assert questions.most_even_round(results).first().round_no == 2
    crew = results.withColumn("sailor_id", F.ascii("code_key"))
    worst = questions.best_sailor_on_worst_boat(results, crew, 1).first()
    assert (worst.boat, worst.boat_avg_place, worst.sailor_id) == ("C", 3.0, ord("C"))
