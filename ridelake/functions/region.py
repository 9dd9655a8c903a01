"""Service-region rules on the free-text pickup city."""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.text import _col, trim_unicode

# Lower-cased, precomposed (NFC) names whose presence puts a city in the region.
REGION_NAMES = ("đà nẵng", "quảng nam")

# Canonical label of the region's city.
CANONICAL_CITY = "Thành Phố Đà Nẵng"

# Ordered substring rules (lower-cased pattern, label): the first match wins.
REGION_RULES = (("quảng nam", CANONICAL_CITY), ("đà nẵng", CANONICAL_CITY))


def contains_any(c: Column | str, patterns=REGION_NAMES) -> Column:
    """True when the lower-cased value contains any pattern; NULL fails.

    Matching ignores case but not accents or Unicode composition, so
    ``Da Nang`` and decomposed spellings do not match.
    """
    c = _col(c)
    low = F.lower(c)
    hit = reduce(lambda a, b: a | b, [low.contains(p) for p in patterns])
    return c.isNotNull() & F.coalesce(hit, F.lit(False))


def in_region(c: Column | str, patterns=REGION_NAMES) -> Column:
    """Region filter on a pickup city."""
    return contains_any(c, patterns)


def canonicalize(c: Column | str, rules=REGION_RULES, fallback: Column | None = None) -> Column:
    """Map a label by ordered case-insensitive substring rules.

    The first rule whose pattern the lower-cased value contains gives the
    label; otherwise ``fallback`` (default: the value itself).
    """
    c = _col(c)
    low = F.lower(c)
    out = c if fallback is None else fallback
    for pattern, label in reversed(rules):
        out = F.when(low.contains(pattern), F.lit(label)).otherwise(out)
    return out


def _fold_table() -> tuple[str, str]:
    """Precomposed letters and their unaccented base letters.

    Built by rule from Unicode decomposition (NFD minus combining marks) of
    every letter that has a single base letter.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x10000):
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
        if ch.isalpha() and len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()


def fold_city(c: Column | str) -> Column:
    """Accent- and case-free form of a city name; NULL gives ''.

    Trim Unicode whitespace, strip accents from precomposed and decomposed
    letters, map ``đ``/``Đ`` to ``d``, lower-case and collapse inner
    whitespace runs to one space.
    """
    c = _col(c)
    t = trim_unicode(c)
    t = F.translate(t, _FOLD_SRC, _FOLD_DST)
    t = F.regexp_replace(t, r"\p{M}+", "")
    t = F.translate(t, "đĐ", "dd")
    t = F.lower(t)
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.coalesce(t, F.lit(""))
