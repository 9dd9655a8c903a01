"""How orders follow each other and end: payment changes, repeat customers and
the time to a cancellation.

A phone shared by many customers may hold a large part of all orders. Its orders are
therefore cut into hours, or reduced to the few that matter, before one task sees
them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import clean_text, parse_raw_time
from ridelake.plans.kpis import is_cancelled, is_done, ratio


def _customer_orders(fact: DataFrame) -> DataFrame:
    """Completed orders with a request time and a customer."""
    return fact.where(is_done() & F.col("created_at").isNotNull() & (F.col("customer_phone_number") != ""))


def payment_switching(fact: DataFrame) -> DataFrame:
    """Steps from each completed order of a customer to the next one, by the payment
    methods of both, with the share among all steps from the same method.

    Orders follow each other by request time, order number and payment method.
    Within an hour they are linked there; the last order of an hour is linked with
    the first one of the customer's next hour that has any.
    """
    rows = _customer_orders(fact).select(
        F.col("customer_phone_number").alias("phone"), F.date_trunc("hour", "created_at").alias("hour"), "created_at", "order_id", "payment_method"
    )
    within = Window.partitionBy("phone", "hour").orderBy("created_at", "order_id", "payment_method")
    later = rows.withColumn("next", F.lead(F.struct("payment_method")).over(within))
    inside = later.where("next is not null").select("phone", F.col("payment_method").alias("from_method"), F.col("next.payment_method").alias("to_method"))

    place = F.struct("created_at", "order_id", "payment_method")
    ends = rows.groupBy("phone", "hour").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    onward = F.lead("first").over(Window.partitionBy("phone").orderBy("hour"))
    between = ends.withColumn("next", onward).where("next is not null")
    between = between.select("phone", F.col("last.payment_method").alias("from_method"), F.col("next.payment_method").alias("to_method"))

    steps = inside.unionByName(between).groupBy("from_method", "to_method", "phone").agg(F.count("*").alias("steps"))
    steps = steps.groupBy("from_method", "to_method").agg(F.sum("steps").alias("steps"), F.count("*").alias("customers"))
    return steps.withColumn("share", ratio(F.col("steps"), F.sum("steps").over(Window.partitionBy("from_method"))))


def repeat_rate_by_platform(fact: DataFrame, days: int = 7) -> DataFrame:
    """Share of customers who complete another order within ``days`` of their first,
    by the platform of the first.

    Only the two earliest orders of a customer matter, and each task passes on no
    more than those.
    """
    orders = _customer_orders(fact).groupBy(F.col("customer_phone_number").alias("phone"), "order_id").agg(
        F.min(F.struct("created_at", "platform")).alias("first")
    )
    order = Window.partitionBy("phone").orderBy("created_at", "order_id")
    two = orders.select("phone", "order_id", "first.created_at", "first.platform").withColumn("place", F.row_number().over(order)).where("place <= 2")
    each = two.groupBy("phone").agg(
        F.min("created_at").alias("first_at"),
        F.max(F.when(F.col("place") == 2, F.col("created_at"))).alias("second_at"),
        F.max(F.when(F.col("place") == 1, F.struct("platform")))["platform"].alias("platform"),
    )
    soon = F.unix_micros("second_at") - F.unix_micros("first_at") <= days * 86_400_000_000
    out = each.groupBy("platform").agg(F.count("*").alias("customers"), F.count_if(soon).alias("repeat_customers"))
    return out.withColumn("repeat_rate", ratio(F.col("repeat_customers"), F.col("customers")))


def cancellation_times(lines: DataFrame) -> DataFrame:
    """The earliest readable cancellation time of each order number."""
    rows = lines.select(clean_text("order_id").alias("order_id"), parse_raw_time("cancel_time").alias("canceled_at"))
    return rows.where("order_id != '' and canceled_at is not null").groupBy("order_id").agg(F.min("canceled_at").alias("canceled_at"))


def cancellation_funnel(fact: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancelled orders by reason and party: how many had been accepted, and the
    seconds from request to acceptance and to cancellation.

    The exports fill in an acceptance time even where the order was cancelled
    first, so an order counts as accepted only if that time isn't after the
    cancellation. Orders without a known cancellation time stay.
    """
    rows = fact.where(is_cancelled()).join(cancellation_times(cancellations), "order_id", "left")
    accepted = F.col("ordered_at").isNotNull() & F.coalesce(F.col("ordered_at") <= F.col("canceled_at"), F.lit(True))
    start = F.unix_seconds("created_at")
    rows = rows.select(
        "cancel_reason",
        "cancel_by",
        "order_id",
        F.when(accepted, F.col("order_id")).alias("accepted"),
        F.when(accepted, F.unix_seconds("ordered_at") - start).alias("accept_seconds"),
        (F.unix_seconds("canceled_at") - start).alias("cancel_seconds"),
    )
    return rows.groupBy("cancel_reason", "cancel_by").agg(
        F.count_distinct("order_id").alias("canceled_orders"),
        F.count_distinct("accepted").alias("accepted_orders"),
        F.avg("accept_seconds").alias("mean_accept_seconds"),
        F.median("accept_seconds").alias("median_accept_seconds"),
        F.avg("cancel_seconds").alias("mean_cancel_seconds"),
        F.median("cancel_seconds").alias("median_cancel_seconds"),
    )
