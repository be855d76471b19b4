"""Text cleaning expressions for club labels, codes and person names.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() understands it: ASCII white space, the
# information separators U+001C-U+001F and the Unicode space characters
# (no-break space, en/em spaces, line and paragraph separators, ideographic
# space).  Written with \x{..} escapes so the class means the same in Java
# regular expressions and in RE2.
WS_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The characters of that class.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: Column | str) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    collapsed = F.regexp_replace(_col(c), WS_CLASS + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends only."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def remove_ws(c: Column | str) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(_col(c), WS_CLASS, "")


def code_key(c: Column | str) -> Column:
    """Comparison key of a club code: all white space removed, upper-cased.

    Accents are kept, so ``GIŻ`` and ``GIZ`` stay different; NULL becomes the
    empty string.
    """
    return F.upper(remove_ws(F.coalesce(_col(c), F.lit(""))))


def clean_name(c: Column | str) -> Column:
    """Display form of a club name: white space tidied, case and accents kept.

    NULL becomes the empty string.
    """
    return squish(F.coalesce(_col(c), F.lit("")))


def blank_to_null(c: Column | str) -> Column:
    """NULL for values that are empty after trimming or spell ``nan``."""
    t = strip_ws(_col(c))
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None)).otherwise(t)


@lru_cache(maxsize=1)
def _ascii_folding_tables() -> tuple[str, str, dict[str, str]]:
    """Per-character compatibility decomposition (NFKD) reduced to ASCII.

    Returns ``(from_chars, to_chars, multi)``: the characters whose
    decomposition keeps exactly one ASCII character (for ``translate``), and a
    map for the rarer characters that keep several (ligatures, fractions,
    roman numerals).  Decomposition works character by character, so mapping
    each code point on its own equals decomposing the whole string and then
    dropping every non-ASCII character.
    """
    src, dst, multi = [], [], {}
    for cp in range(0x80, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        kept = "".join(x for x in unicodedata.normalize("NFKD", ch) if ord(x) < 128)
        if not kept:
            continue
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept)
        else:
            multi[ch] = kept
    return "".join(src), "".join(dst), multi


def fold_ascii(c: Column | str) -> Column:
    """Decompose (NFKD) and drop every non-ASCII character.

    ``ł`` has no decomposition and therefore disappears (``Łąka`` -> ``aka``),
    matching how the league's name keys have always been formed.
    """
    src, dst, multi = _ascii_folding_tables()
    s = F.translate(_col(c), src, dst)
    lookup = F.create_map(*[F.lit(x) for kv in multi.items() for x in kv])
    expanded = F.array_join(
        F.transform(F.regexp_extract_all(s, F.lit("(?s)."), 0), lambda ch: F.coalesce(F.element_at(lookup, ch), ch)), ""
    )
    # Deleting the multi-letter characters with translate (a hash lookup per
    # character) tells cheaply whether a string holds any of them.
    has_multi = F.length(F.translate(s, "".join(multi), "")) < F.length(s)
    s = F.when(has_multi, expanded).otherwise(s)
    return F.regexp_replace(s, r"[^\x{00}-\x{7F}]", "")


def fold_name(c: Column | str) -> Column:
    """Accent-folded matching key of a person's name.

    NFKD, non-ASCII removed, white space collapsed and trimmed, lower-cased;
    punctuation is kept, so ``Ada Test,`` does not match ``Ada Test``.
    """
    return F.lower(squish(fold_ascii(_col(c))))


def full_name_key(first: Column | str, last: Column | str) -> Column:
    """``fold_name`` of first and last name joined by one space (NULL as empty)."""
    joined = F.concat_ws(" ", F.coalesce(_col(first), F.lit("")), F.coalesce(_col(last), F.lit("")))
    return fold_name(joined)


def ascii_slug(c: Column | str) -> Column:
    """File-name slug of a label: lower-cased, accents folded, spaces to ``_``.

    ``1 Liga`` gives ``1_liga``.
    """
    return F.regexp_replace(F.lower(squish(fold_ascii(_col(c)))), " ", "_")
