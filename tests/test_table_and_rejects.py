"""Appearance CSV with its reject list: slug names, headers and a round trip."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

import pytest

from helpers import data_dir
from sailleague.plans import appearances as ap


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip(spark, folder, tmp_dir):
    path = data_dir(folder)
    written = {r.kind: r for r in ap.write_table_and_rejects(spark, path, out_dir=tmp_dir, label="1 Liga").collect()}
    assert {r.slug for r in written.values()} == {"1_liga"}

    table_dir = os.path.join(tmp_dir, "appearances_1_liga")
    back = spark.read.option("header", True).schema(
        "sailor_id long, regatta_id long, code_key string, variant_id long, regatta_place int, training string"
    ).csv(table_dir)
    expected = ap.appearances_from_survey(spark, path, out_dir=tempfile.mkdtemp(prefix="apps-"))
    assert written["table"].n_rows == expected.count()
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in expected.collect())
    for f in glob.glob(os.path.join(table_dir, "*.csv")):
        with open(f, encoding="utf-8") as fh:
            first = fh.readline()
        assert first == "" or first.startswith("sailor_id,")

    rejects_dir = os.path.join(tmp_dir, "appearances_1_liga_rejects")
    if "rejects" in written:
        assert written["rejects"].n_rows > 0
        assert spark.read.option("header", True).csv(rejects_dir).count() == written["rejects"].n_rows
    else:
        assert not os.path.exists(rejects_dir)
