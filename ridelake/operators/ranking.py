"""Ranking within a key and top row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_row_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]) -> DataFrame:
    """Keep the greatest row per key, comparing ``order_desc`` left to right
    (NULL lowest). Rows still tied are treated as copies.

    The ``row_number() == 1`` filter is planned as a ``WindowGroupLimit`` on
    both sides of the shuffle, so a hot key is reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order_desc: Sequence[str], name: str = "rn"
) -> DataFrame:
    """Number rows 1..n within each key, sorted by ``order_desc`` descending.

    NULLs sort lowest. Rows identical in every sort column get consecutive
    numbers in either order.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    return df.withColumn(name, F.row_number().over(w).cast("long"))
