"""Approximate reports for dashboards that cannot afford exact answers, and
repeatable samples.

Sketches are built by Spark's mergeable aggregates (HyperLogLog sketches,
quantile summaries, frequent-item summaries) with partial aggregation on
every task, so their cost does not grow with the size of the largest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.plans.kpis import is_done
from ridelake.plans.models import with_order_date

# log2 of the HLL sketch's bucket count: about 0.8% relative standard error;
# small sets stay in the sketch's exact list mode.
HLL_LG_K = 14

# Rank accuracy of the quantile summary: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_customers(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers with a completed order per date and service."""
    rows = with_order_date(fact.where(is_done() & F.col("created_at").isNotNull()))
    # the sketch skips empty strings, but a blank phone counts as one customer:
    # a fixed prefix keeps values distinct and never empty (NULL stays NULL)
    phone = F.concat(F.lit("phone:"), F.col("customer_phone_number"))
    agg = rows.groupBy("order_date", "service_name").agg(F.hll_sketch_agg(phone, lg_k).alias("_sketch"))
    return agg.select(
        "order_date", "service_name", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_customers")
    )


def approx_fee_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed fees per service."""
    rows = fact.where(is_done())
    agg = rows.groupBy("service_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.percentile_approx(F.col("gmv_raw").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "service_name",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` on at least ``min_share`` of the rows, with counts.

    A frequent-items summary (one pass, mergeable, at most ``1/support``
    candidates) proposes a superset of the heavy values; only those few
    candidates are then counted exactly. The candidate list is bounded by
    ``1/support`` entries, so it is safe to bring to the driver.
    """
    support = min_share * 0.9
    candidates = df.stat.freqItems([column], support).first()[0]
    total = df.count()
    candidates = [c for c in candidates if c is not None]
    counts = df.where(F.col(column).isin(candidates)).groupBy(column).agg(
        F.count(F.lit(1)).cast("long").alias("estimated_lines")
    )
    return counts.where(F.col("estimated_lines") >= F.lit(min_share * total))


def approx_top_pickup_addresses(raw_orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup addresses taking at least ``min_share`` of order lines."""
    rows = raw_orders.where(F.col("pickup_address") != "").select("pickup_address")
    return heavy_hitters(rows, "pickup_address", min_share)


def sampled_orders(fact: DataFrame, fraction: float = 0.01, seed: int = 20260101) -> DataFrame:
    """A repeatable sample: each row is kept with probability ``fraction``.

    A seeded hash of the whole row decides, so the sample doesn't depend on how
    the rows are partitioned. Equal rows are numbered and decided one by one.
    """
    rows = fact.withColumn("_row", F.xxhash64(*fact.columns))
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy("order_id", "_row").orderBy("_row")))
    chosen = F.pmod(F.xxhash64(F.lit(seed), "_row", "_copy"), F.lit(1_000_000)) < fraction * 1_000_000
    return rows.where(chosen).select("order_id", "service_name", "status", "gmv_raw")
