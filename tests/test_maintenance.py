"""Row IDs, cascading deletes, upserts, audits and rerunnable writes."""

from __future__ import annotations
from pyspark.sql import functions as F

from helpers import data_dir
from sailleague.plans import clubs as cl


def test_load_club_codes_rerun(spark, tmp_dir):
    first = sorted(cl.load_club_codes(spark, data_dir("sf0.001"), out_dir=tmp_dir).collect())
    second = sorted(cl.load_club_codes(spark, data_dir("sf0.001"), out_dir=tmp_dir).collect())
    assert first == second


def test_race_results_are_team_rows_times_races(spark):
    from sailleague.operators import results, sheets
    from sailleague.sources.tables import sheet_cells

    cells = sheet_cells(spark, data_dir("odd"))
    rr = results.race_results_detail(cells)
    per_sheet = rr.groupBy("path").agg(
        F.count("*").alias("n"), F.count_distinct("row_no").alias("rows"), F.count_distinct("col_no").alias("cols")
    )
    annotated = sheets.annotate_cells(sheets.dedupe_cells(cells))
    present = annotated.filter(F.col("role").isin("race", "final")).groupBy("path").agg(F.count("*").alias("cells"))
    assert per_sheet.join(present, "path").filter(F.col("n") != F.col("cells")).count() == 0
