"""Roster-list appearances and the roster reject report against plain Python.

Sailor names are folded with Python's own ``unicodedata``; seasons, leagues
and rounds are read from the file path and the round text; regattas and club
variants are looked up in the library's regatta and variant tables, which
have their own reference SQL.  Both jobs are compared as multisets on clean
and on odd tables.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pytest

from helpers import data_dir
from sailleague.plans import appearances as ap
from sailleague.plans import clubs as cl
from sailleague.plans import people as pp
from sailleague.plans import sheets as sh

ROSTER_FILE = re.compile(r"^Zawodnicy_(.+)_([0-9]{4})\.csv$")
YEAR = re.compile(r"(?<![0-9])([0-9]{4})(?![0-9])")


def fold(text: str) -> str:
    ascii_only = "".join(c for c in unicodedata.normalize("NFKD", text) if ord(c) < 128)
    return " ".join(ascii_only.split()).lower()


def display_league(path: str) -> str:
    m = ROSTER_FILE.match(path.split("/")[-1])
    league = "Ekstraklasa" if not m or m.group(1) == "Ekstraklsa" else m.group(1)
    return re.sub(r"^([0-9]+)([^\W\d_])", r"\1 \2", league)


def keyed_rows(spark, folder):
    """Each roster row with its sailor, season, league, round and code key."""
    master = {}
    for s in spark.read.parquet(f"{folder}/sailor_master.parquet").collect():
        key = fold(f"{s.first_name or ''} {s.last_name or ''}")
        master[key] = max(master.get(key, s.sailor_id), s.sailor_id)
    out = []
    for r in spark.read.parquet(f"{folder}/roster_rows.parquet").collect():
        year = YEAR.search(r.path)
        rnd = (r["round"] or "").strip()
        out.append({
            "path": r.path, "row_no": r.row_no, "sailor": r.sailor,
            "sailor_id": master.get(fold(r.sailor)) if r.sailor is not None else None,
            "season": int(year.group(1)) if year else None,
            "league": display_league(r.path),
            "round_no": int(rnd) if rnd.isdigit() and rnd.isascii() else None,
            "code_key": "".join((r.club or "").split()).upper(),
        })
    return out


def regattas_by_key(spark, folder):
    found = {}
    for g in sh.build_regattas(spark, folder).collect():
        found.setdefault((g.season, g.league, g.round_no), []).append(g.regatta_id)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_roster_list_appearances_match_python(spark, folder):
    path = data_dir(folder)
    regattas = regattas_by_key(spark, path)
    last_variant = {p.code_key: p.last_variant_id for p in cl.pick_variant_per_code(spark, path).collect()}
    want = Counter()
    for row in keyed_rows(spark, path):
        if row["sailor_id"] is None:
            continue
        for regatta_id in regattas.get((row["season"], row["league"], row["round_no"]), []):
            want[(row["sailor_id"], regatta_id, row["code_key"], last_variant.get(row["code_key"]), None, None)] += 1
    got = Counter(tuple(r) for r in ap.appearances_from_roster_list(spark, path).collect())
    assert sum(want.values()) > 0
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_roster_reject_report_matches_python(spark, folder):
    path = data_dir(folder)
    regattas = regattas_by_key(spark, path)
    want = Counter()
    for row in keyed_rows(spark, path):
        name = (row["sailor"] or "").strip()
        if row["sailor"] is None or name in ("", "nan"):
            reason = "no_name"
        elif row["sailor_id"] is None:
            reason = "no_sailor"
        elif row["round_no"] is None:
            reason = "no_round"
        elif (row["season"], row["league"], row["round_no"]) not in regattas:
            reason = "no_regatta"
        else:
            continue
        want[(row["path"], row["row_no"], reason)] += 1
    got = Counter(tuple(r) for r in pp.roster_reject_report(spark, path).collect())
    assert set(reason for _, _, reason in want) >= {"no_sailor", "no_regatta"}
    assert got == want
