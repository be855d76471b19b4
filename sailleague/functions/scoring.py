"""Scoring of race cells by the league's rules.

A race cell holds a place (``3``, ``4.5``), a penalty (``7 (OCS)``), a
redress (``2.5 (RDG)``) or nothing.  Blank cells and cells without a number
score the worst place of the sheet.
"""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sailleague.functions.text import strip_ws

# Penalty tags that score the sheet's worst place with the penalty flag set.
PENALTY_TAGS = ("DNF", "SCP", "DSQ", "OCS", "DNC", "DNE", "RET", "TLE")

# Cells scored as written, with the penalty flag set: (cell text, place).
SPECIAL_CELLS = (("2.5 (RDG)", 2.5), ("13 (DSQ + SCP)", 13.0), ("10 (OCS0", 10.0))

# The first number of a cell: digits, optionally a dot and more digits.  A
# comma is not a decimal mark, so ``3,5`` reads as 3.
FIRST_NUMBER = r"([0-9]+(\.[0-9]+)?)"

PLACE_TYPE = "decimal(5,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_number(value: Column | str) -> Column:
    """The first number in a cell as a double, NULL when there is none."""
    text = F.regexp_extract(_col(value), FIRST_NUMBER, 1)
    return F.when(text != "", text.try_cast("double"))


def score_cell(
    value: Column | str,
    max_place: Column | str,
    penalty_tags: tuple[str, ...] = PENALTY_TAGS,
    special_cells: tuple[tuple[str, float], ...] = SPECIAL_CELLS,
) -> Column:
    """Score one race cell; returns ``struct(place, penalty, imputed)``.

    First matching rule wins:

    1. blank or only white space: the sheet's worst place, no penalty, imputed;
    2. contains a bracketed penalty tag such as ``(OCS)``: worst place, penalty;
    3. one of the special cells: its place, penalty;
    4. contains a number: the first number, no penalty;
    5. anything else: worst place, no penalty, imputed.
    """
    # White space at the ends matters to the special cells alone, so only those
    # are trimmed; a blank cell is one of those without tag and number.
    raw = _col(value)
    worst = _col(max_place).try_cast(PLACE_TYPE)
    tagged = raw.contains("(") & raw.rlike(r"\((?:" + "|".join(map(re.escape, penalty_tags)) + r")\)")
    special = [(raw.contains(text) & (strip_ws(raw) == text), points) for text, points in special_cells]
    numbered = raw.rlike("[0-9]")

    place = F.when(tagged, worst)
    for is_cell, points in special:
        place = place.when(is_cell, F.lit(points).try_cast(PLACE_TYPE))
    place = place.when(numbered, F.regexp_extract(raw, FIRST_NUMBER, 1).try_cast(PLACE_TYPE)).otherwise(worst)
    penalized = F.coalesce(reduce(operator.or_, (is_cell for is_cell, _ in special), tagged), F.lit(False))
    penalty = penalized.cast("int")
    imputed = ~penalized & ~F.coalesce(numbered, F.lit(False))
    return F.struct(place.alias("place"), penalty.alias("penalty"), imputed.alias("imputed"))


def overall_place(value: Column | str) -> Column:
    """Overall regatta place written in a sheet: its first run of digits."""
    digits = F.regexp_extract(_col(value), "([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def league_points(place: Column | str, places_scored: int = 18) -> Column:
    """League points of a regatta place: ``19 - place`` for 1..18, else 0."""
    p = _col(place)
    return F.when(p.between(1, places_scored), F.lit(places_scored + 1) - p).otherwise(F.lit(0)).cast("int")
