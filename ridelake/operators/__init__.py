"""Relational operators built from Spark's aggregations, windows and joins."""

from ridelake.operators.checks import duplicate_values, null_rows
from ridelake.operators.dedupe import (
    chunk_number,
    drop_full_duplicates,
    keep_first,
    keep_first_per_chunk,
    keep_last,
)
from ridelake.operators.ranking import rank_within_key, top_row_per_key

__all__ = [
    "chunk_number",
    "drop_full_duplicates",
    "duplicate_values",
    "keep_first",
    "keep_first_per_chunk",
    "keep_last",
    "null_rows",
    "rank_within_key",
    "top_row_per_key",
]
