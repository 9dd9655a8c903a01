"""Staged views and the order fact table.

* ``staged_orders``: the raw orders with the three text times parsed.
* ``staged_attributes``: one attribute row per order, the row with the best
  cancellation detail winning.
* ``order_fact``: in-region orders left-joined to attribute rows.

The fact joins two tables that both grow with the number of orders, so the
join is left to the planner (sort-merge or shuffled hash, AQE skew splits);
no side is forced to broadcast, and Spark broadcasts one only when its
measured size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import CANONICAL_CITY, in_region, parse_export_time
from ridelake.operators import rank_within_key, top_row_per_key

# Attribute columns compared, descending and in this order, to pick the best
# attribute row of an order: a real cancel reason beats a blank one.
ATTRIBUTE_PREFERENCE = (
    "cancel_reason",
    "platform",
    "customer_phone_number",
    "discount",
    "tip_amount",
    "cancel_key",
    "cancel_by",
)

STAGED_ORDER_COLUMNS = (
    "order_id",
    "sap_contract_type",
    "sap_id",
    "status",
    "service_type",
    "service_name",
    "payment_method",
    "pickup_city",
    "store_name",
    "pickup_address",
    "dropoff_address",
    "created_at",
    "ordered_at",
    "completed_at",
    "total_fee_display",
    "total_pay_display",
)

FACT_COLUMNS = (
    "order_id",
    "sap_contract_type",
    "sap_id",
    "status",
    "service_type",
    "service_name",
    "payment_method",
    "pickup_city",
    "pickup_address",
    "dropoff_address",
    "created_at",
    "ordered_at",
    "completed_at",
    "gmv_raw",
    "real_pay_raw",
    "platform",
    "discount",
    "tip_amount",
    "cancel_key",
    "cancel_by",
    "cancel_reason",
    "customer_phone_number",
)


def with_parsed_times(orders: DataFrame) -> DataFrame:
    return (
        orders.withColumn("created_at", parse_export_time("create_time"))
        .withColumn("ordered_at", parse_export_time("order_time"))
        .withColumn("completed_at", parse_export_time("completed_time"))
    )


def staged_orders(raw_orders: DataFrame) -> DataFrame:
    """Typed orders: times parsed, nothing filtered or deduplicated."""
    return with_parsed_times(raw_orders).select(*STAGED_ORDER_COLUMNS)


def staged_attributes(raw_attributes: DataFrame) -> DataFrame:
    """One attribute row per cleaned order id, with ``discount_amount`` and ``rn``."""
    best = top_row_per_key(raw_attributes, ["order_id"], ATTRIBUTE_PREFERENCE)
    return best.select(
        "order_id",
        "platform",
        "customer_phone_number",
        F.col("discount").alias("discount_amount"),
        "tip_amount",
        "cancel_reason",
        "cancel_key",
        "cancel_by",
        F.lit(1).cast("long").alias("rn"),
    )


def ranked_attributes(raw_attributes: DataFrame) -> DataFrame:
    """Every attribute row with its 1-based rank within its order.

    The input is the loaded table (one row per raw order number), so a
    cleaned order number holds at most as many rows as it has raw spellings
    (``77``, `` 77 ``, ``77.0``...), which bounds every window partition.
    """
    return rank_within_key(raw_attributes, ["order_id"], ATTRIBUTE_PREFERENCE)


def region_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders whose pickup city lies in the service region."""
    return raw_orders.where(in_region("pickup_city"))


def order_fact(raw_orders: DataFrame, attributes: DataFrame, dedupe_attributes: bool = False) -> DataFrame:
    """Order fact of the service region.

    Every in-region order row is joined to every attribute row with the same
    cleaned order id ('' matches ''); orders without one keep NULL attribute
    columns. Repeated attribute rows repeat the order unless
    ``dedupe_attributes`` first keeps the best row per order.
    """
    attrs = attributes
    if "discount_amount" in attrs.columns:
        attrs = attrs.withColumnRenamed("discount_amount", "discount")
    attrs = attrs.select("order_id", "platform", "customer_phone_number", "discount", "tip_amount",
                         "cancel_reason", "cancel_key", "cancel_by")
    if dedupe_attributes:
        attrs = top_row_per_key(attrs, ["order_id"], ATTRIBUTE_PREFERENCE)
    orders = with_parsed_times(region_orders(raw_orders)).select(
        "order_id",
        "sap_contract_type",
        "sap_id",
        "status",
        "service_type",
        "service_name",
        "payment_method",
        F.lit(CANONICAL_CITY).alias("pickup_city"),
        "pickup_address",
        "dropoff_address",
        "created_at",
        "ordered_at",
        "completed_at",
        F.col("total_fee_display").alias("gmv_raw"),
        F.col("total_pay_display").alias("real_pay_raw"),
    )
    return orders.join(attrs, "order_id", "left").select(*FACT_COLUMNS)


def with_order_date(fact: DataFrame) -> DataFrame:
    """Add ``order_date``, the date of ``created_at`` (NULL when unparsed)."""
    return fact.withColumn("order_date", F.to_date("created_at"))
