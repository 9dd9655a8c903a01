"""Operating KPIs over the order fact.

All measures of one grouping are computed together. Distinct counts are
exact and always recomputed from fact rows; they are never added up across
groups. Aggregations combine map-side before every shuffle, so a hot group
is reduced on each task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.plans.models import with_order_date
from ridelake.specs import MONEY

DONE_STATUS = "COMPLETED"
CANCELLED_STATUS = "CANCELLED"

DAILY_DIMS = ("order_date", "pickup_city", "service_name")

DAILY_KPI_COLUMNS = (
    "total_requests",
    "total_completed_trips",
    "pct_orders_completed",
    "pct_orders_canceled",
    "unique_completed_requests",
    "total_gmv",
    "tpd_chuan_orders",
    "aov_completed",
)


def is_done(done_status: str = DONE_STATUS) -> Column:
    return F.col("status") == F.lit(done_status)


def is_cancelled(cancelled_status: str = CANCELLED_STATUS) -> Column:
    return F.col("status") == F.lit(cancelled_status)


def ratio(a: Column, b: Column) -> Column:
    """a / b as a double; NULL when b is 0."""
    return F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double")))


def money_sum(c: Column) -> Column:
    """Sum of a money column; 0, never NULL, for an empty group."""
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY)).cast(MONEY)


def money_difference(a: Column, b: Column) -> Column:
    """a - b with all nine places; from 10^28 on the last place is lost."""
    narrow = "decimal(37,9)"
    return F.coalesce(a.try_cast(narrow) - b.try_cast(narrow), (a - b).try_cast(MONEY)).cast(MONEY)


def _tag(kind: int, value: Column) -> Column:
    """A customer or driver row of the tagged expansion: no flags, no money."""
    return F.struct(
        F.lit(kind).alias("kind"),
        value.alias("value"),
        F.lit(None).cast("int").alias("done"),
        F.lit(None).cast("int").alias("cancelled"),
        F.lit(None).cast(MONEY).alias("gmv"),
        F.lit(None).cast(MONEY).alias("done_gmv"),
    )


def order_kpis(
    fact: DataFrame,
    dims: Sequence[str] = DAILY_DIMS,
    blank_as_null: bool = False,
    done_status: str = DONE_STATUS,
    cancelled_status: str = CANCELLED_STATUS,
) -> DataFrame:
    """The eight daily KPIs per group of ``dims``.

    ``total_gmv`` sums every fact row of every status, so repeated attribute
    rows count repeatedly; ``aov_completed`` sums completed fees the same way
    over distinct completed orders. A blank phone or driver id counts as one
    customer or driver unless ``blank_as_null``.

    The three distinct counts over orders (all, completed, cancelled) come
    from one row per order carrying its flags, and customers and drivers from
    one row per distinct value: each fact row is tagged into at most three
    rows (order, customer, driver), combined map-side, then counted per
    group. That is half the rows Spark's generic rewrite of five distinct
    counts would shuffle.
    """
    if "order_date" in dims and "order_date" not in fact.columns:
        fact = with_order_date(fact)
    dims = list(dims)
    done = is_done(done_status)
    phone = F.col("customer_phone_number")
    driver = F.col("sap_id")
    if blank_as_null:
        phone = F.when(phone != "", phone)
        driver = F.when(driver != "", driver)
    gmv = F.col("gmv_raw")
    tagged = F.explode(
        F.array(
            F.struct(
                F.lit(0).alias("kind"),
                F.col("order_id").alias("value"),
                done.cast("int").alias("done"),
                is_cancelled(cancelled_status).cast("int").alias("cancelled"),
                gmv.alias("gmv"),
                F.when(done, gmv).alias("done_gmv"),
            ),
            _tag(1, F.when(done, phone)),
            _tag(2, F.when(done, driver)),
        )
    ).alias("_t")
    rows = fact.select(*dims, tagged).select(*dims, "_t.*").where(F.col("value").isNotNull())
    per_value = rows.groupBy(*dims, "kind", "value").agg(
        F.max("done").alias("done"),
        F.max("cancelled").alias("cancelled"),
        F.sum("gmv").alias("gmv"),
        F.sum("done_gmv").alias("done_gmv"),
    )
    order = F.col("kind") == 0
    agg = per_value.groupBy(*dims).agg(
        F.count(F.when(order, 1)).alias("_requests"),
        F.count(F.when(order & (F.col("done") == 1), 1)).alias("_completed"),
        F.count(F.when(order & (F.col("cancelled") == 1), 1)).alias("_cancelled"),
        F.count(F.when(F.col("kind") == 1, 1)).alias("_customers"),
        F.count(F.when(F.col("kind") == 2, 1)).alias("_drivers"),
        money_sum(F.col("gmv")).alias("_gmv"),
        money_sum(F.col("done_gmv")).alias("_done_gmv"),
    )
    completed = F.col("_completed")
    return agg.select(
        *dims,
        F.col("_requests").cast("long").alias("total_requests"),
        completed.cast("long").alias("total_completed_trips"),
        ratio(completed, F.col("_requests")).alias("pct_orders_completed"),
        ratio(F.col("_cancelled"), F.col("_requests")).alias("pct_orders_canceled"),
        F.col("_customers").cast("long").alias("unique_completed_requests"),
        F.col("_gmv").alias("total_gmv"),
        ratio(completed, F.col("_drivers")).alias("tpd_chuan_orders"),
        F.try_divide(F.col("_done_gmv"), F.when(completed != 0, completed.cast("decimal(20,0)")))
        .cast(MONEY)
        .alias("aov_completed"),
    )


def daily_kpis(fact: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """KPIs per order date, city and service."""
    return order_kpis(fact, DAILY_DIMS, blank_as_null=blank_as_null)


def daily_kpis_by_city(fact: DataFrame) -> DataFrame:
    """KPIs per order date and city, all services together."""
    return order_kpis(fact, ("order_date", "pickup_city"))
