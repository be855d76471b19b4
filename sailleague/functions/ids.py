"""Content-derived identifiers.

Every table of the league is keyed by IDs computed from the content of a row,
so separate jobs (and separate seasons) agree on an ID without a lookup table.

* Stable IDs: the first four bytes of the SHA-1 of a UTF-8 key text, read
  big-endian, modulo 10^8.  The key text is ``<kind>|name=value|...``.
* Legacy IDs: the MD5 of a short key read as an unsigned 128-bit integer,
  modulo 10^5, as the first roster format used.

An eight-digit ID space collides often once there are more than about ten
thousand keys; ``wide=True`` keeps 60 bits of the hash instead, and
``find_id_collisions`` reports collisions of the short form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STABLE_ID_MODULUS = 100_000_000
LEGACY_ID_MODULUS = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _txt(c: Column | str) -> Column:
    return _col(c).cast("string")


def stable_id(key_text: Column | str, wide: bool = False) -> Column:
    """Stable numeric ID of a key text (see module docstring)."""
    digest = F.sha1(_col(key_text).cast("binary"))
    if wide:
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(STABLE_ID_MODULUS)).cast("long")


def regatta_key(league: Column | str, season: Column | str, round_no: Column | str) -> Column:
    """Key text of a regatta: one round of one league in one season."""
    return F.concat(
        F.lit("regaty|liga_poziom="), _txt(league),
        F.lit("|rok="), _txt(season),
        F.lit("|runda="), _txt(round_no),
    )


def race_key(
    league: Column | str,
    season: Column | str,
    round_no: Column | str,
    race_no: Column | str,
    header: Column | str,
) -> Column:
    """Key text of a race column (``index`` is the race number, ``race`` the header)."""
    return F.concat(
        F.lit("wyscig|liga_poziom="), _txt(league),
        F.lit("|index="), _txt(race_no),
        F.lit("|race="), _txt(header),
        F.lit("|rok="), _txt(season),
        F.lit("|runda="), _txt(round_no),
    )


def variant_key(name: Column | str, code_key: Column | str) -> Column:
    """Key text of a club variant: a code key together with one name spelling."""
    return F.concat(
        F.lit("KLUB_WARIANT|liga_poziom=ALL|Nazwa="), _txt(name),
        F.lit("|Skrot="), _txt(code_key),
    )


def sailor_name_key(name_key: Column | str) -> Column:
    """Key text of a sailor identified by the folded name alone."""
    return F.concat(F.lit("zawodnik|name_norm="), _txt(name_key))


def roster_sailor_key(
    league: Column | str, code: Column | str, full_name: Column | str, season: Column | str
) -> Column:
    """Key text of a sailor identified within one club, league and season."""
    return F.concat(
        F.lit("zawodnik|liga_poziom="), _txt(league),
        F.lit("|klub="), _txt(code),
        F.lit("|nazwisko_imie="), _txt(full_name),
        F.lit("|rok="), _txt(season),
    )


def appearance_key(
    league: Column | str,
    code: Column | str,
    season: Column | str,
    round_no: Column | str,
    sailor_id: Column | str,
) -> Column:
    """Key text of one sailor's appearance in one round (sailor ID padded to 8)."""
    return F.concat(
        F.lit("wystepowanie|liga_poziom="), _txt(league),
        F.lit("|klub="), _txt(code),
        F.lit("|rok="), _txt(season),
        F.lit("|runda="), _txt(round_no),
        F.lit("|zawodnik="), F.lpad(_txt(sailor_id), 8, "0"),
    )


def legacy_id(key_text: Column | str) -> Column:
    """MD5 of the key read as an unsigned 128-bit big-endian number, mod 10^5.

    The 128-bit value is reduced 32 bits at a time (Horner's rule), so every
    intermediate value fits in a signed 64-bit integer.
    """
    digest = F.md5(_col(key_text).cast("binary"))
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(1 << 32) + chunk, F.lit(LEGACY_ID_MODULUS))
    return acc.cast("long")
