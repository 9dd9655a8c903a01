"""Column expressions used throughout the jobs; all run inside the JVM."""

from ridelake.functions.amounts import clean_amount, compact_amount, is_bad_amount
from ridelake.functions.region import (
    CANONICAL_CITY,
    REGION_NAMES,
    REGION_RULES,
    canonicalize,
    contains_any,
    fold_city,
    in_region,
)
from ridelake.functions.text import BLANK_MARKERS, NULL_TOKENS, clean_text, is_null_token, trim_unicode
from ridelake.functions.times import EXPORT_TIME_FORMAT, parse_export_time, parse_raw_time

__all__ = [
    "BLANK_MARKERS",
    "CANONICAL_CITY",
    "EXPORT_TIME_FORMAT",
    "NULL_TOKENS",
    "REGION_NAMES",
    "REGION_RULES",
    "canonicalize",
    "clean_amount",
    "clean_text",
    "compact_amount",
    "contains_any",
    "fold_city",
    "in_region",
    "is_bad_amount",
    "is_null_token",
    "parse_export_time",
    "parse_raw_time",
    "trim_unicode",
]
