"""Rules that read structure out of free-text labels on entry forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sailleague.functions.text import WS_CLASS, strip_ws

# League levels and the keyword rules that map an event label to one.  Rules
# are tried in order on the trimmed, lower-cased label; each is a list of
# alternatives, and an alternative is a tuple of words that must all occur.
LEAGUE_RULES = (
    ("Youth", (("młodzież",), ("mlodziez",))),
    ("Ligi Regionalne – Finał", (("regional",),)),
    ("Ekstraklasa", (("ekstra",),)),
    ("1 Liga", (("1", "liga"), ("i liga",))),
)
DEFAULT_LEAGUE = "Ekstraklasa"

# Separators between tokens of a club label.
TOKEN_SEPARATORS = WS_CLASS[:-1] + r",/|\-]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_league(label: Column | str, rules=LEAGUE_RULES, default: str = DEFAULT_LEAGUE) -> Column:
    """League level of an event label by keyword rules; the first rule wins.

    ``II liga`` contains ``i liga`` and so maps to ``1 Liga``; a label that no
    rule matches gets the default.
    """
    t = F.lower(strip_ws(F.coalesce(_col(label), F.lit(""))))
    out = None
    for league, alternatives in rules:
        cond = F.lit(False)
        for words in alternatives:
            both = F.lit(True)
            for w in words:
                both = both & t.contains(w)
            cond = cond | both
        out = F.when(cond, F.lit(league)) if out is None else out.when(cond, F.lit(league))
    return out.otherwise(F.lit(default))


def extract_club_code(label: Column | str) -> Column:
    """Club code from a free-text club label.

    ``Blue Bay (BBY)`` gives ``BBY`` (text in trailing brackets); otherwise the
    last token of 2-4 characters written in capitals (``KS Blue AB Bay`` gives
    ``AB``); otherwise the first ten characters upper-cased.
    """
    s = strip_ws(F.coalesce(_col(label), F.lit("")))
    bracket = F.regexp_extract(s, r"\(([^)]+)\)" + WS_CLASS + "*$", 1)
    tokens = F.split(s, TOKEN_SEPARATORS)
    capitals = F.filter(
        tokens,
        lambda t: (F.length(t).between(2, 4)) & (t == F.upper(t)) & (t != F.lower(t)),
    )
    last_capital = F.try_element_at(capitals, F.lit(-1))
    return (
        F.when(s.rlike(r"\(([^)]+)\)" + WS_CLASS + "*$"), strip_ws(bracket))
        .when(last_capital.isNotNull(), last_capital)
        .otherwise(F.upper(F.substring(s, 1, 10)))
    )


def first_season(label: Column | str) -> Column:
    """The first four-digit number 2000-2099 in a label, as an integer."""
    y = F.regexp_extract(_col(label), r"(?<![0-9])(20[0-9]{2})(?![0-9])", 1)
    return F.when(y != "", y.cast("int"))


def integral_number(text: Column | str, target: str = "long") -> Column:
    """Trimmed text read as a decimal number, kept only when it is integral.

    ``12.0`` gives 12 and ``0042`` gives 42; ``nan``, ``12a``, blanks, NULL and
    fractions give NULL.
    """
    t = strip_ws(_col(text))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.rlike("[0-9]"), whole).otherwise(F.lit("0"))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.0*)?|\.0+)$"), whole.try_cast(target))
