"""Roster identity jobs against plain Python: exact-name resolution, legacy
short IDs and first-generation appearances, on clean and on odd tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from helpers import data_dir
from sailleague.plans import people as pp

MISSING_SURNAME = "Brak"


def squish(s: str) -> str:
    return " ".join(s.split())


def legacy_parts(r):
    """(first, last, club) of a roster row as the first roster format split it, or None."""
    if r.sailor is None or r.sailor.strip() == "":
        return None
    tokens = r.sailor.split()
    last = " ".join(tokens[1:]) if len(tokens) > 1 else MISSING_SURNAME
    return tokens[0], last, (r.club or "").strip()


def legacy_id(first: str, last: str, club: str) -> int:
    key = (first[:3].upper() + last[:3].upper() + club[:3].upper()).encode("utf-8")
    return int.from_bytes(hashlib.md5(key).digest(), "big") % 100_000


def roster(spark, path):
    return spark.read.parquet(f"{path}/roster_rows.parquet").collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_legacy_ids_and_appearances(spark, folder):
    path = data_dir(folder)
    rows = roster(spark, path)
    want_ids, want_apps = set(), Counter()
    for r in rows:
        parts = legacy_parts(r)
        if parts is None:
            continue
        lid = legacy_id(*parts)
        want_ids.add((*parts, lid))
        rnd = (r["round"] or "").strip()
        if r["round"] is not None and re.fullmatch(r"[0-9]+", rnd):
            year = re.search(r"[0-9]{4}", r.path)
            season = year.group(0) if year else ""
            want_apps[(r.path, r.row_no, lid, f"{season}{rnd}1", f"{lid}{rnd}", parts[2])] += 1
    got_ids = [tuple(x) for x in pp.assign_legacy_ids(spark, path).collect()]
    assert len(got_ids) == len(set(got_ids))
    assert set(got_ids) == want_ids
    got_apps = Counter(tuple(x) for x in pp.build_legacy_appearances(spark, path).collect())
    assert sum(want_apps.values()) > 0
    assert got_apps == want_apps


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resolve_roster_ids(spark, folder, tmp_dir):
    path = data_dir(folder)
    master = {}
    for s in spark.read.parquet(f"{path}/sailor_master.parquet").collect():
        parts = [p.strip() for p in (s.first_name, s.last_name) if p is not None]
        master.setdefault(squish(" ".join(parts)), set()).add(s.sailor_id)
    resolved, unresolved = set(), set()
    for r in roster(spark, path):
        if r.sailor is None or squish(r.sailor) == "":
            continue
        name = squish(r.sailor)
        code = r.club.strip() if r.club is not None else None
        if name in master:
            resolved.update((name, sid, code, True) for sid in master[name])
        else:
            unresolved.add((name, None, None, False))
    got = [tuple(x) for x in pp.resolve_roster_ids(spark, path, out_dir=tmp_dir).collect()]
    assert len(got) == len(set(got))
    assert resolved and unresolved
    assert set(got) == resolved | unresolved
