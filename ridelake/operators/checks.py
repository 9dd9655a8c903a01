"""Data checks that return their violations; a check passes when empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_values(df: DataFrame, column: str, count_name: str = "lines") -> DataFrame:
    """Non-NULL values of ``column`` that occur on two or more rows, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_rows(df: DataFrame, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per (column, row) where that column is NULL, in one scan.

    ``carry`` columns identify the offending row. Empty strings are not NULL.
    """
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.select(F.explode(missing).alias("column_name"), *[F.col(k) for k in carry])
        .where(F.col("column_name").isNotNull())
    )
