"""The dashboard's tables, all computed from one stored order fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.kpis import is_cancelled, is_done, money_sum
from ridelake.plans.loads import FACT_TABLE
from ridelake.plans.shifts import with_shift
from ridelake.sources import read_table, write_table

REPORTS = ("hour", "shift", "service_name", "payment_method", "platform", "cancel_reason")


def breakdowns(fact: DataFrame, shifts: DataFrame) -> DataFrame:
    """Requests, trips, cancellations and money by each value of each report.

    One pass over the fact: every row counts once in each report, and orders are
    made distinct before they are counted.
    """
    rows = with_shift(fact, shifts).withColumnRenamed("shift_code", "shift").withColumn("hour", F.hour("created_at"))
    values = F.array(*(F.struct(F.lit(r).alias("report"), F.col(r).cast("string").alias("value")) for r in REPORTS))
    paid = F.when(is_done(), F.col("real_pay_raw"))
    rows = rows.select(F.explode(values).alias("in"), "order_id", is_done().alias("done"), is_cancelled().alias("cancelled"), "gmv_raw", paid.alias("paid"))
    orders = rows.groupBy("in.report", "in.value", "order_id").agg(
        F.max("done").alias("done"), F.max("cancelled").alias("cancelled"), money_sum(F.col("gmv_raw")).alias("gmv"), money_sum(F.col("paid")).alias("paid")
    )
    return orders.groupBy("report", "value").agg(
        F.count("*").alias("requests"),
        F.count_if("done").alias("completed_trips"),
        F.count_if("cancelled").alias("canceled_orders"),
        money_sum(F.col("gmv")).alias("gmv"),
        money_sum(F.col("paid")).alias("net_revenue"),
    )


def refresh_dashboard(spark: SparkSession, root: str, fact: DataFrame, shifts: DataFrame) -> DataFrame:
    """Replace the order fact and one table for each report; return all reports.

    The reports read the fact as stored. ``dashboard_breakdowns`` has them all, and
    ``dashboard_<report>`` each one; every table is replaced in one step.
    """
    write_table(fact, root, FACT_TABLE)
    write_table(breakdowns(read_table(spark, root, FACT_TABLE), shifts), root, "dashboard_breakdowns")
    found = read_table(spark, root, "dashboard_breakdowns")
    for report in REPORTS:
        write_table(found.where(F.col("report") == report), root, f"dashboard_{report}")
    return reduce(DataFrame.unionByName, (read_table(spark, root, f"dashboard_{report}") for report in REPORTS))
