"""Entry-form appearances: the job's lookups and reject reasons in plain Python.

The per-row label rules (league keywords, season year, club code, integral
round) have their own unit tests; here each entry is labelled with them and
the rest of the job is recomputed: the regatta lookup, the first variant of
the code, the reject reasons and the sailor ID hashed from the folded name.
Every entry row ends as exactly one appearance or one reject.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from sailleague.functions.labels import classify_league, extract_club_code, first_season, integral_number
from sailleague.operators import appearances
from sailleague.plans import clubs as cl
from sailleague.plans import sheets as sh
from sailleague.sources.tables import participant_entries


def fold(text: str) -> str:
    ascii_only = "".join(c for c in unicodedata.normalize("NFKD", text) if ord(c) < 128)
    return " ".join(ascii_only.split()).lower()


def sailor_id(first, last) -> int:
    key = "zawodnik|name_norm=" + fold(f"{first or ''} {last or ''}")
    return int.from_bytes(hashlib.sha1(key.encode("utf-8")).digest()[:4], "big") % 100_000_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entry_appearances_match_python(spark, folder):
    path = data_dir(folder)
    entries = participant_entries(spark, path)
    regattas = sh.build_regattas(spark, path)
    picks = cl.pick_variant_per_code(spark, path)
    labelled = entries.select(
        "first_name", "last_name", "club", "event",
        classify_league("event").alias("league"), first_season("event").alias("season"),
        integral_number("round", "int").alias("round_no"),
        F.upper(F.regexp_replace(extract_club_code("club"), r"\s", "")).alias("code_key"),
    ).collect()
    by_key = {}
    for g in regattas.collect():
        by_key.setdefault((g.season, g.league, g.round_no), []).append(g.regatta_id)
    first_variant = {p.code_key: p.first_variant_id for p in picks.collect()}

    want_apps, want_rejects = Counter(), Counter()
    for e in labelled:
        found = by_key.get((e.season, e.league, e.round_no), []) if None not in (e.season, e.round_no) else []
        if found:
            for regatta_id in found:
                want_apps[(sailor_id(e.first_name, e.last_name), regatta_id, e.code_key,
                           first_variant.get(e.code_key), None, None)] += 1
        else:
            reason = "no_round" if e.round_no is None else "no_season" if e.season is None else "no_regatta"
            want_rejects[(e.first_name, e.last_name, e.club, e.event, e.season, e.league, e.round_no, reason)] += 1

    apps, rejects = appearances.appearances_from_entries(entries, regattas, picks)
    got_apps = Counter(tuple(r) for r in apps.collect())
    got_rejects = Counter(tuple(r) for r in rejects.collect())
    assert sum(want_apps.values()) > 0 and sum(want_rejects.values()) > 0
    assert got_apps == want_apps
    assert got_rejects == want_rejects
    assert sum(got_apps.values()) + sum(got_rejects.values()) == len(labelled)
