"""Deduplication operators.

``keep_first`` is a ``row_number() == 1`` filter over a window. Spark turns
that shape into a ``WindowGroupLimit`` that already runs before the shuffle,
so a key that carries a large share of all rows (a missing order number, a
pooled profile) is cut to one row per task before it crosses the network.
Unlike an aggregate over a struct of all columns, the window lets Catalyst
prune the columns a query does not use (long address texts, for example).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_by(df: DataFrame, keys: Sequence[str], ordering: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ``order_by`` ascending deciding "first".

    NULL keys form one group. ``order_by`` must identify a row within its key
    (rows tied on it are copies, so either survivor is the same). Columns and
    their order are unchanged.
    """
    return _first_by(df, keys, [F.col(c).asc_nulls_first() for c in order_by])


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order_by`` ascending; see ``keep_first``."""
    return _first_by(df, keys, [F.col(c).desc_nulls_last() for c in order_by])


def chunk_number(source_row: Column | str, chunk_rows: int) -> Column:
    """Zero-based chunk of a 1-based line position within its file."""
    c = F.col(source_row) if isinstance(source_row, str) else source_row
    return F.floor((c - 1) / F.lit(chunk_rows)).cast("long")


def keep_first_per_chunk(
    df: DataFrame,
    key: str,
    chunk_rows: int,
    file_col: str = "source_file",
    row_col: str = "source_row",
) -> DataFrame:
    """Keep the first row per key within each ``chunk_rows``-line chunk of a file.

    This is how a loader that reads files in fixed-size chunks deduplicates:
    a key may survive once per chunk and file.
    """
    with_chunk = df.withColumn("_chunk", chunk_number(row_col, chunk_rows))
    out = keep_first(with_chunk, [file_col, "_chunk", key], [row_col])
    return out.drop("_chunk")


def drop_full_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal in every given column (all by default); NULL equals NULL."""
    cols = list(columns) if columns else df.columns
    return df.dropDuplicates(cols)
