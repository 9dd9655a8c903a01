"""Dashboard reports over the order fact.

Every report is one or two aggregations. Distinct counts are recomputed on
the report's own groups, never summed across finer groups. Shares of a total
come from a grouping-sets aggregation (the group rows plus a total row in one
pass) followed by a window over that small aggregated result, so no report
needs a cross join and no fact rows are gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import compact_amount
from ridelake.plans.kpis import is_cancelled, is_done, money_difference, money_sum, ratio
from ridelake.plans.models import with_order_date
from ridelake.specs import MONEY


def _distinct(c: Column | str) -> Column:
    return F.count_distinct(F.col(c) if isinstance(c, str) else c)


def _dated(fact: DataFrame) -> DataFrame:
    return fact if "order_date" in fact.columns else with_order_date(fact)


def share_of_total(
    df: DataFrame,
    dims: Sequence[str],
    measure: Column,
    name: str,
    share_name: str = "share",
    within: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Groups of ``dims`` with ``measure`` and its share of the measure over
    the coarser groups ``within`` (the whole input when empty), plus any
    ``extra`` aggregate columns of the groups.

    The measure is computed for both levels in one grouping-sets
    aggregation, so distinct counts in the denominator are exact.
    """
    dims = list(dims)
    within = list(within)
    agg = df.groupingSets([dims, within], *dims).agg(
        measure.alias(name), *extra, F.grouping_id().alias("_level")
    )
    # grouping_id has one bit per dims column, 1 where the column is rolled up
    rolled = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in within)
    w = Window.partitionBy(*[F.col(c) for c in within]) if within else Window.partitionBy()
    total = F.max(F.when(F.col("_level") == rolled, F.col(name))).over(w)
    out = agg.withColumn("_total", total).where(F.col("_level") == 0)
    extra_names = [c for c in agg.columns if c not in (*dims, name, "_level")]
    return out.select(
        *dims,
        F.col(name).cast("long").alias(name),
        ratio(F.col(name), F.col("_total")).alias(share_name),
        *extra_names,
    )


# --- single KPI families per date and service (deduplicated fact) -------------

DATE_SERVICE = ("order_date", "service_name")


def kpi_order_counts(fact: DataFrame) -> DataFrame:
    return (
        _dated(fact)
        .groupBy(*DATE_SERVICE)
        .agg(
            _distinct("order_id").cast("long").alias("total_requests"),
            _distinct(F.when(is_done(), F.col("order_id"))).cast("long").alias("total_completed_trips"),
        )
    )


def kpi_status_rates(fact: DataFrame) -> DataFrame:
    agg = _dated(fact).groupBy(*DATE_SERVICE).agg(
        _distinct("order_id").alias("_n"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("_done"),
        _distinct(F.when(is_cancelled(), F.col("order_id"))).alias("_cancelled"),
    )
    return agg.select(
        *DATE_SERVICE,
        ratio(F.col("_done"), F.col("_n")).alias("pct_orders_completed"),
        ratio(F.col("_cancelled"), F.col("_n")).alias("pct_orders_canceled"),
    )


def kpi_unique_customers(fact: DataFrame) -> DataFrame:
    return (
        _dated(fact)
        .groupBy(*DATE_SERVICE)
        .agg(_distinct(F.when(is_done(), F.col("customer_phone_number"))).cast("long").alias("unique_completed_requests"))
    )


def kpi_gmv(fact: DataFrame, fact_deduped: DataFrame) -> DataFrame:
    """GMV per date and service with fan-out and over one row per order."""
    fan = _dated(fact).groupBy(*DATE_SERVICE).agg(money_sum(F.col("gmv_raw")).alias("total_gmv"))
    once = _dated(fact_deduped).groupBy(*DATE_SERVICE).agg(money_sum(F.col("gmv_raw")).alias("total_gmv_deduped"))
    out = fan.join(once, [fan[c].eqNullSafe(once[c]) for c in DATE_SERVICE], "full")
    return out.select(
        *[F.coalesce(fan[c], once[c]).alias(c) for c in DATE_SERVICE],
        F.coalesce(F.col("total_gmv"), F.lit(0).cast(MONEY)).alias("total_gmv"),
        F.coalesce(F.col("total_gmv_deduped"), F.lit(0).cast(MONEY)).alias("total_gmv_deduped"),
    )


def kpi_trips_per_driver(fact: DataFrame) -> DataFrame:
    agg = _dated(fact).groupBy(*DATE_SERVICE).agg(
        _distinct(F.when(is_done(), F.col("order_id"))).alias("_done"),
        _distinct(F.when(is_done(), F.col("sap_id"))).alias("completing_drivers"),
    )
    return agg.select(
        *DATE_SERVICE,
        F.col("completing_drivers").cast("long").alias("completing_drivers"),
        ratio(F.col("_done"), F.col("completing_drivers")).alias("tpd_chuan_orders"),
    )


def kpi_aov(fact: DataFrame) -> DataFrame:
    """Completed fees (every fan-out row) over distinct completed orders."""
    agg = _dated(fact).groupBy(*DATE_SERVICE).agg(
        money_sum(F.when(is_done(), F.col("gmv_raw"))).alias("_gmv"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("_done"),
    )
    aov = F.try_divide(F.col("_gmv"), F.when(F.col("_done") != 0, F.col("_done").cast("decimal(20,0)")))
    return agg.select(*DATE_SERVICE, aov.cast(MONEY).alias("aov_completed"))


def revenue_summary(fact: DataFrame) -> DataFrame:
    """GMV, discount amount (fee minus paid) and net revenue (paid on completed)."""
    return (
        _dated(fact)
        .groupBy(*DATE_SERVICE)
        .agg(
            money_sum(F.col("gmv_raw")).alias("gmv"),
            money_difference(money_sum(F.col("gmv_raw")), money_sum(F.col("real_pay_raw"))).alias("discount_amount"),
            money_sum(F.when(is_done(), F.col("real_pay_raw"))).alias("net_revenue"),
        )
    )


def ucr_rate(fact: DataFrame) -> DataFrame:
    """Share of requesting customers who completed an order, with cancel rate."""
    phone = F.col("customer_phone_number")
    agg = _dated(fact).groupBy(*DATE_SERVICE).agg(
        _distinct(F.when(is_done(), phone)).alias("completed_customers"),
        _distinct(phone).alias("requesting_customers"),
        _distinct(F.when(is_cancelled(), F.col("order_id"))).alias("_cancelled"),
        _distinct("order_id").alias("_n"),
    )
    return agg.select(
        *DATE_SERVICE,
        F.col("completed_customers").cast("long").alias("completed_customers"),
        F.col("requesting_customers").cast("long").alias("requesting_customers"),
        ratio(F.col("completed_customers"), F.col("requesting_customers")).alias("ucr_rate"),
        ratio(F.col("_cancelled"), F.col("_n")).alias("pct_orders_canceled"),
    )


# --- breakdowns with shares ---------------------------------------------------


def cancel_reasons(fact: DataFrame) -> DataFrame:
    cancelled = fact.where(is_cancelled())
    return share_of_total(
        cancelled, ["cancel_reason", "cancel_by"], _distinct("order_id"), "canceled_orders"
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    done = fact.where(is_done())
    return share_of_total(
        done, ["payment_method"], _distinct("order_id"), "transactions", extra=[money_sum(F.col("gmv_raw")).alias("gmv")]
    )


def platform_share(fact: DataFrame) -> DataFrame:
    return share_of_total(fact, ["platform"], _distinct("order_id"), "requests")


def cancel_by_party_hour(fact: DataFrame) -> DataFrame:
    rows = fact.where(is_cancelled() & F.col("created_at").isNotNull()).withColumn("hour", F.hour("created_at"))
    return share_of_total(
        rows, ["hour", "cancel_by"], _distinct("order_id"), "canceled_orders", "share_of_hour", within=["hour"]
    )


# --- time-of-day, shifts and periods -------------------------------------------


def gmv_by_hour(fact: DataFrame) -> DataFrame:
    return (
        fact.withColumn("hour", F.hour("created_at"))
        .groupBy("hour")
        .agg(
            _distinct("order_id").cast("long").alias("requests"),
            _distinct(F.when(is_done(), F.col("order_id"))).cast("long").alias("completed_trips"),
            money_sum(F.col("gmv_raw")).alias("gmv"),
        )
    )


def hourly_demand_grid(fact: DataFrame) -> DataFrame:
    """Requests, completed trips and GMV per weekday (1 Monday) and hour."""
    rows = fact.where(F.col("created_at").isNotNull())
    rows = rows.withColumn("weekday", ((F.dayofweek("created_at") + 5) % 7 + 1).cast("int")).withColumn(
        "hour", F.hour("created_at")
    )
    return rows.groupBy("weekday", "hour").agg(
        _distinct("order_id").cast("long").alias("requests"),
        _distinct(F.when(is_done(), F.col("order_id"))).cast("long").alias("completed_trips"),
        money_sum(F.col("gmv_raw")).alias("gmv"),
    )


def shift_of_hour(hour: Column, start: Column, end: Column) -> Column:
    """True when ``hour`` lies in [start, end), wrapping midnight when end < start."""
    return F.when(end >= start, (hour >= start) & (hour < end)).otherwise((hour >= start) | (hour < end))


def shift_allocation(fact: DataFrame, shifts: DataFrame) -> DataFrame:
    """Requests, completed trips, active drivers and GMV per driver shift.

    The shift table has a handful of rows and is expanded into an hour -> shift
    lookup of at most 24 rows, which is broadcast for an equi-join on the hour.
    """
    hours = F.broadcast(
        shifts.select("shift_code", "start_hour", "end_hour")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .where(shift_of_hour(F.col("hour"), F.col("start_hour"), F.col("end_hour")))
        .select("hour", "shift_code")
    )
    rows = fact.where(F.col("created_at").isNotNull()).withColumn("hour", F.hour("created_at"))
    per_shift = rows.join(hours, "hour").groupBy("shift_code").agg(
        _distinct("order_id").alias("requests"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("completed_trips"),
        _distinct(F.when(is_done() & (F.col("sap_id") != ""), F.col("sap_id"))).alias("active_drivers"),
        money_sum(F.col("gmv_raw")).alias("gmv"),
    )
    out = shifts.select("shift_code", "shift_name").join(per_shift, "shift_code", "left")
    return out.select(
        "shift_code",
        "shift_name",
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
        F.coalesce(F.col("completed_trips"), F.lit(0)).cast("long").alias("completed_trips"),
        F.coalesce(F.col("active_drivers"), F.lit(0)).cast("long").alias("active_drivers"),
        F.coalesce(F.col("gmv"), F.lit(0).cast(MONEY)).alias("gmv"),
    )


def sliced_kpis(fact: DataFrame, hour_ranges: Sequence[tuple[int, int]] = ((7, 9), (17, 19))) -> DataFrame:
    """Daily KPIs per service recomputed on a time-of-day slice (inclusive hour ranges)."""
    hour = F.hour("created_at")
    keep = F.lit(False)
    for lo, hi in hour_ranges:
        keep = keep | hour.between(lo, hi)
    rows = _dated(fact.where(F.col("created_at").isNotNull() & keep))
    agg = rows.groupBy(*DATE_SERVICE).agg(
        _distinct("order_id").alias("_n"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("_done"),
        _distinct(F.when(is_cancelled(), F.col("order_id"))).alias("_cancelled"),
        _distinct(F.when(is_done(), F.col("customer_phone_number"))).alias("_customers"),
        money_sum(F.col("gmv_raw")).alias("total_gmv"),
    )
    return agg.select(
        *DATE_SERVICE,
        F.col("_n").cast("long").alias("total_requests"),
        F.col("_done").cast("long").alias("total_completed_trips"),
        ratio(F.col("_done"), F.col("_n")).alias("pct_orders_completed"),
        ratio(F.col("_cancelled"), F.col("_n")).alias("pct_orders_canceled"),
        F.col("_customers").cast("long").alias("unique_completed_requests"),
        "total_gmv",
    )


def period_kpis(fact: DataFrame) -> DataFrame:
    """Weekly (Monday-start) and monthly KPIs per service, each recomputed."""
    rows = fact.where(F.col("created_at").isNotNull()).select(
        "order_id", "status", "service_name", "customer_phone_number", "gmv_raw",
        F.date_trunc("week", "created_at").cast("date").alias("_week"),
        F.date_trunc("month", "created_at").cast("date").alias("_month"),
    )
    # one row per (fact row, period kind): each period kind aggregates separately
    periods = rows.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit("week").alias("period_kind"), F.col("_week").alias("period_start")),
                F.struct(F.lit("month").alias("period_kind"), F.col("_month").alias("period_start")),
            )
        ).alias("_p"),
    ).select("_p.period_kind", "_p.period_start", "order_id", "status", "service_name",
             "customer_phone_number", "gmv_raw")
    agg = periods.groupBy("period_kind", "period_start", "service_name").agg(
        _distinct("order_id").alias("_n"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("_done"),
        _distinct(F.when(is_done(), F.col("customer_phone_number"))).alias("_customers"),
        money_sum(F.col("gmv_raw")).alias("total_gmv"),
    )
    return agg.select(
        "period_kind",
        "period_start",
        "service_name",
        F.col("_n").cast("long").alias("total_requests"),
        F.col("_done").cast("long").alias("total_completed_trips"),
        F.col("_customers").cast("long").alias("unique_completed_requests"),
        "total_gmv",
        ratio(F.col("_done"), F.col("_n")).alias("pct_orders_completed"),
    )


def kpi_grouping_sets(fact: DataFrame) -> DataFrame:
    """KPIs per date and service with date, service and grand-total subtotals."""
    rows = _dated(fact)
    agg = rows.groupingSets(
        [["order_date", "service_name"], ["order_date"], ["service_name"], []], "order_date", "service_name"
    ).agg(
        F.grouping_id().alias("_gid"),
        _distinct("order_id").cast("long").alias("total_requests"),
        _distinct(F.when(is_done(), F.col("order_id"))).cast("long").alias("total_completed_trips"),
        _distinct(F.when(is_done(), F.col("customer_phone_number"))).cast("long").alias("unique_completed_requests"),
        money_sum(F.col("gmv_raw")).alias("total_gmv"),
    )
    level = (
        F.when(F.col("_gid") == 0, "date_service")
        .when(F.col("_gid") == 1, "date")
        .when(F.col("_gid") == 2, "service")
        .otherwise("all")
    )
    return agg.select(
        level.alias("level"),
        "order_date",
        "service_name",
        "total_requests",
        "total_completed_trips",
        "unique_completed_requests",
        "total_gmv",
    )


def peak_hour_per_day(fact: DataFrame) -> DataFrame:
    """Hour with the highest GMV of each day (earliest on ties) and its share."""
    rows = _dated(fact.where(F.col("created_at").isNotNull())).withColumn("hour", F.hour("created_at"))
    hourly = rows.groupBy("order_date", "hour").agg(money_sum(F.col("gmv_raw")).alias("_gmv"))
    day = Window.partitionBy("order_date")
    best = Window.partitionBy("order_date").orderBy(F.col("_gmv").desc(), F.col("hour").asc())
    ranked = hourly.withColumn("day_gmv", F.sum("_gmv").over(day).cast(MONEY)).withColumn(
        "_rn", F.row_number().over(best)
    )
    return ranked.where(F.col("_rn") == 1).select(
        "order_date",
        F.col("hour").cast("int").alias("peak_hour"),
        F.col("_gmv").alias("peak_gmv"),
        "day_gmv",
        ratio(F.col("_gmv"), F.col("day_gmv")).alias("peak_share"),
    )


def kpi_day_over_day(daily: DataFrame) -> DataFrame:
    """Previous-day GMV, change and trailing 7-day average per service.

    ``daily`` holds one row per date and service (a daily KPI table); the
    windows run over that small table, by calendar day number, so missing
    days count as absent (previous day) or as 0 (7-day sum).
    """
    rows = daily.where(F.col("order_date").isNotNull()).groupBy("service_name", "order_date").agg(
        money_sum(F.col("total_gmv")).alias("total_gmv")
    )
    rows = rows.withColumn("_day", F.unix_date("order_date"))
    by_day = Window.partitionBy("service_name").orderBy("_day")
    prev = F.sum("total_gmv").over(by_day.rangeBetween(-1, -1)).cast(MONEY)
    week = F.sum("total_gmv").over(by_day.rangeBetween(-6, 0))
    out = rows.withColumn("prev_day_gmv", prev).withColumn("_week", week)
    return out.select(
        "service_name",
        "order_date",
        "total_gmv",
        "prev_day_gmv",
        (ratio(F.col("total_gmv"), F.col("prev_day_gmv")) - 1).alias("gmv_change"),
        (F.col("_week").cast("double") / 7).alias("gmv_7d_avg"),
    )


# --- drivers and customers ------------------------------------------------------


def driver_daily_performance(fact: DataFrame) -> DataFrame:
    rows = _dated(fact.where((F.col("sap_id") != "") & F.col("created_at").isNotNull()))
    return rows.groupBy("sap_id", "order_date").agg(
        _distinct("order_id").cast("long").alias("assigned_orders"),
        _distinct(F.when(is_done(), F.col("order_id"))).cast("long").alias("completed_trips"),
        _distinct(F.when(is_cancelled(), F.col("order_id"))).cast("long").alias("cancelled_orders"),
        money_sum(F.when(is_done(), F.col("gmv_raw"))).alias("completed_gmv"),
        F.min("created_at").alias("first_request_at"),
        F.max("created_at").alias("last_request_at"),
    )


def top_drivers_monthly(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` drivers by completed trips (then GMV, then id) per month.

    The rank filter is planned as a window group limit that also runs before
    the shuffle, so each task forwards at most ``top`` drivers per month.
    """
    rows = fact.where(is_done() & (F.col("sap_id") != "") & F.col("created_at").isNotNull())
    per_driver = rows.groupBy(F.date_trunc("month", "created_at").cast("date").alias("month"), "sap_id").agg(
        _distinct("order_id").cast("long").alias("completed_trips"),
        money_sum(F.col("gmv_raw")).alias("completed_gmv"),
    )
    w = Window.partitionBy("month").orderBy(
        F.col("completed_trips").desc(), F.col("completed_gmv").desc(), F.col("sap_id").asc()
    )
    ranked = per_driver.withColumn("driver_rank", F.row_number().over(w)).where(F.col("driver_rank") <= top)
    return ranked.select(
        "month", F.col("driver_rank").cast("int").alias("driver_rank"), "sap_id", "completed_trips", "completed_gmv"
    )


def trips_per_driver_day(fact: DataFrame) -> DataFrame:
    """Completed trips over active (driver, day) pairs per month and service."""
    rows = _dated(fact.where(is_done() & F.col("created_at").isNotNull()))
    agg = rows.groupBy(F.date_trunc("month", "created_at").cast("date").alias("month"), "service_name").agg(
        _distinct("order_id").alias("completed_trips"),
        _distinct(F.struct("sap_id", "order_date")).alias("driver_days"),
    )
    return agg.select(
        "month",
        "service_name",
        F.col("completed_trips").cast("long").alias("completed_trips"),
        F.col("driver_days").cast("long").alias("driver_days"),
        ratio(F.col("completed_trips"), F.col("driver_days")).alias("trips_per_driver_day"),
    )


def driver_work_sessions(fact: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Split each driver's requests into sessions separated by > ``gap_minutes``.

    Requests are first summarised per driver and ``gap_minutes``-wide time
    bucket: two requests in one bucket are less than the gap apart, so a new
    session can only start at a bucket's first request. Sessions are then
    formed over the bucket summaries, whose number per driver is bounded by
    the time span, not by the driver's order volume; a pooled profile with a
    large share of all orders never lands whole in one task.
    """
    gap = gap_minutes * 60
    rows = fact.where((F.col("sap_id") != "") & F.col("created_at").isNotNull()).select(
        "sap_id", "order_id", "status", "created_at",
        F.floor(F.unix_seconds("created_at") / gap).alias("_bucket"),
    )
    buckets = rows.groupBy("sap_id", "_bucket").agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last")
    )
    by_time = Window.partitionBy("sap_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(by_time)
    starts = (prev_last.isNull()) | (F.unix_seconds("_first") - F.unix_seconds(prev_last) > gap)
    buckets = buckets.withColumn("_start", starts.cast("int")).withColumn(
        "_session", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = buckets.groupBy("sap_id", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end")
    )
    counted = rows.join(buckets.select("sap_id", "_bucket", "_session"), ["sap_id", "_bucket"]).groupBy(
        "sap_id", "_session"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("completed_trips"),
    )
    return sessions.join(counted, ["sap_id", "_session"]).select(
        "sap_id",
        "session_start",
        "session_end",
        F.col("orders").cast("long").alias("orders"),
        F.col("completed_trips").cast("long").alias("completed_trips"),
    )


def customer_summary(fact: DataFrame) -> DataFrame:
    phone = F.col("customer_phone_number")
    rows = fact.where(phone.isNotNull() & (phone != ""))
    return rows.groupBy("customer_phone_number").agg(
        _distinct("order_id").cast("long").alias("requests"),
        _distinct(F.when(is_done(), F.col("order_id"))).cast("long").alias("completed_trips"),
        _distinct(F.when(is_cancelled(), F.col("order_id"))).cast("long").alias("cancelled_orders"),
        money_sum(F.when(is_done(), F.col("gmv_raw"))).alias("completed_gmv"),
        _distinct("service_name").cast("long").alias("services"),
        F.min("created_at").alias("first_request_at"),
        F.max("created_at").alias("last_request_at"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Monthly retention: customers by first completed month, active later on."""
    phone = F.col("customer_phone_number")
    active = (
        fact.where(is_done() & F.col("created_at").isNotNull() & phone.isNotNull() & (phone != ""))
        .select("customer_phone_number", F.date_trunc("month", "created_at").cast("date").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_phone_number").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(first, "customer_phone_number")
    offsets = joined.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        "customer_phone_number",
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
    )


def discount_tip_summary(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("payment_method", "platform").agg(
        _distinct("order_id").alias("orders"),
        money_sum(F.col("discount")).alias("discount_total"),
        money_sum(F.col("tip_amount")).alias("tip_total"),
        F.sum(F.when(is_done(), F.col("tip_amount"))).alias("_done_tip"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("_done"),
    )
    return agg.select(
        "payment_method",
        "platform",
        F.col("orders").cast("long").alias("orders"),
        "discount_total",
        "tip_total",
        F.when(F.col("_done") > 0, F.coalesce(F.col("_done_tip"), F.lit(0)).cast("double") / F.col("_done")).alias(
            "avg_tip_completed"
        ),
    )


def trip_duration_stats(fact: DataFrame) -> DataFrame:
    """Duration in minutes of completed trips per service.

    Median and 90th percentile interpolate linearly between neighbours
    (``percentile``, exact), which Spark computes per service with partial
    aggregation.
    """
    rows = fact.where(is_done() & F.col("created_at").isNotNull() & F.col("completed_at").isNotNull()).select(
        "service_name",
        ((F.unix_seconds("completed_at") - F.unix_seconds("created_at")) / 60.0).alias("minutes"),
    )
    return rows.groupBy("service_name").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.avg("minutes").alias("mean_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.percentile("minutes", 0.5).alias("median_minutes"),
        F.percentile("minutes", 0.9).alias("p90_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def compact_kpi_report(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("created_at").isNotNull())
    agg = rows.groupBy(F.date_trunc("month", "created_at").cast("date").alias("month"), "service_name").agg(
        money_sum(F.col("gmv_raw")).alias("gmv"),
        money_sum(F.when(is_done(), F.col("real_pay_raw"))).alias("net_revenue"),
    )
    return agg.select(
        "month",
        "service_name",
        "gmv",
        compact_amount("gmv").alias("gmv_label"),
        "net_revenue",
        compact_amount("net_revenue").alias("net_revenue_label"),
    )


def compact_amounts(daily: DataFrame) -> DataFrame:
    """Daily KPI GMV with its compact dashboard label."""
    return daily.select(
        "order_date", "pickup_city", "service_name", "total_gmv", compact_amount("total_gmv").alias("gmv_label")
    )


# --- raw-table reports (all cities) ------------------------------------------------


def store_performance(raw_orders: DataFrame) -> DataFrame:
    rows = raw_orders.where(F.col("store_name") != "")
    agg = rows.groupBy("store_name").agg(
        _distinct("order_id").alias("orders"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("completed_orders"),
        money_sum(F.when(is_done(), F.col("total_fee_display"))).alias("completed_gmv"),
        _distinct(F.when(is_cancelled(), F.col("order_id"))).alias("_cancelled"),
    )
    return agg.select(
        "store_name",
        F.col("orders").cast("long").alias("orders"),
        F.col("completed_orders").cast("long").alias("completed_orders"),
        "completed_gmv",
        ratio(F.col("_cancelled"), F.col("orders")).alias("cancel_rate"),
    )


def acceptance_funnel(fact: DataFrame) -> DataFrame:
    """Requests, accepted and completed orders per date and service, with the
    acceptance rate and the mean and median seconds from request to
    acceptance (orders with both times)."""
    rows = _dated(fact).withColumn(
        "_wait", (F.unix_seconds("ordered_at") - F.unix_seconds("created_at")).cast("double")
    )
    agg = rows.groupBy(*DATE_SERVICE).agg(
        _distinct("order_id").alias("requests"),
        _distinct(F.when(F.col("ordered_at").isNotNull(), F.col("order_id"))).alias("accepted"),
        _distinct(F.when(is_done(), F.col("order_id"))).alias("completed"),
        F.avg("_wait").alias("mean_accept_seconds"),
        F.percentile("_wait", 0.5).alias("median_accept_seconds"),
    )
    return agg.select(
        *DATE_SERVICE,
        F.col("requests").cast("long").alias("requests"),
        F.col("accepted").cast("long").alias("accepted"),
        F.col("completed").cast("long").alias("completed"),
        ratio(F.col("accepted"), F.col("requests")).alias("acceptance_rate"),
        "mean_accept_seconds",
        "median_accept_seconds",
    )


def driver_contract_mix(fact: DataFrame) -> DataFrame:
    """Completed trips, active drivers and GMV per month and driver contract
    type, with each contract type's share of the month's completed trips."""
    rows = fact.where(is_done() & F.col("created_at").isNotNull()).withColumn(
        "month", F.date_trunc("month", "created_at").cast("date")
    )
    out = share_of_total(
        rows,
        ["month", "sap_contract_type"],
        _distinct("order_id"),
        "completed_trips",
        "share_of_trips",
        within=["month"],
        extra=[
            _distinct(F.when(F.col("sap_id") != "", F.col("sap_id"))).cast("long").alias("drivers"),
            money_sum(F.col("gmv_raw")).alias("completed_gmv"),
        ],
    )
    return out.select("month", "sap_contract_type", "drivers", "completed_trips", "completed_gmv", "share_of_trips")
