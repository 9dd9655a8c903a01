"""Driver supply by shift: sign-ups, time on trips, and supply against demand.

A shift of a date lasts from its first hour to its end hour, which is on the next
date when it is the smaller one. Shifts begin and end at full hours, so time within
them is counted hour by hour: an hour of one driver has at most 3,600 seconds to
begin a trip at, whatever the number of trips, which keeps a pooled profile that
many drivers share from becoming one task's work.
"""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.plans import ingest
from ridelake.plans.kpis import is_done, ratio
from ridelake.plans.models import with_parsed_times
from ridelake.sources import scan_csv_folder, write_table
from ridelake.specs import REGISTRATIONS

REGISTRATIONS_TABLE = "registrations"
UNUSABLE_TABLE = "unusable_registrations"

# year-month-day, month and day padded or not
_WORK_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"
# Trips of more hours are matched with the hours of their driver's shifts.
_LONG_TRIP_HOURS = 48


def _hours(shift: str = "") -> Column:
    """The length of a shift in hours."""
    start, end = F.col(f"{shift}start_hour"), F.col(f"{shift}end_hour")
    return end - start + F.when(end < start, 24).otherwise(0)


def _at(day: Column, hour: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400 + hour * 3_600)


def checked_registrations(lines: DataFrame, shifts: DataFrame) -> DataFrame:
    """Every sign-up line with its cleaned values, its date and its shift's hours.

    ``start_hour`` is NULL on unusable lines: those without a driver, a real date
    written as year-month-day, or a shift of the table ``shifts``.
    """
    rows = ingest.clean_lines(lines, REGISTRATIONS)
    day = F.when(F.col("work_date").rlike(_WORK_DATE), F.try_to_timestamp("work_date", F.lit("yyyy-M-d")).cast("date"))
    rows = rows.withColumn("date", F.when(F.col("sap_id") != "", day))
    known = shifts.select(F.col("shift_code").alias("_code"), "start_hour", "end_hour")
    return rows.join(known, F.col("date").isNotNull() & (F.col("shift_code") == F.col("_code")), "left").drop("_code")


def registrations(checked: DataFrame) -> DataFrame:
    """One row per driver, date and shift, with the shift's first and last moment."""
    once = checked.where("start_hour is not null").groupBy("sap_id", "date", "shift_code").agg(F.min("start_hour").alias("start_hour"), F.min("end_hour").alias("end_hour"))
    return once.select(
        "sap_id",
        F.col("date").alias("work_date"),
        "shift_code",
        _at(F.col("date"), F.col("start_hour")).alias("shift_start"),
        _at(F.col("date"), F.col("start_hour") + _hours()).alias("shift_end"),
    )


def ingest_registrations(spark: SparkSession, folder: str, root: str, shifts: DataFrame) -> bool:
    """Load the folder of sign-up files into the table of registrations.

    The table is replaced in one step, and so is the table of unusable lines, which
    keeps their cleaned text with file and line number. A folder without CSV files
    leaves both as they were (returns False).
    """
    lines = scan_csv_folder(spark, folder, REGISTRATIONS.rename, multi_line=False)
    if lines is None:
        return False
    for column in REGISTRATIONS.columns:
        if column not in lines.columns:
            lines = lines.withColumn(column, F.lit(None).cast("string"))
    checked = checked_registrations(lines, shifts)
    write_table(checked.where("start_hour is null").drop("date", "start_hour", "end_hour"), root, UNUSABLE_TABLE)
    write_table(registrations(checked), root, REGISTRATIONS_TABLE)
    return True


def _seconds(c: str) -> Column:
    return F.unix_seconds(c)


def _trip_hours(trips: DataFrame, shift_hours: DataFrame) -> DataFrame:
    """Each hour touched by a trip, with the seconds (0 to 3600) it covers there."""
    trips = trips.withColumn("first", F.floor(F.col("start") / 3600)).withColumn("last", F.floor((F.col("end") - 1) / 3600))
    short = F.col("last") - F.col("first") < _LONG_TRIP_HOURS
    pieces = trips.where(short).withColumn("hour", F.explode(F.sequence("first", "last")))
    # long trips with the same first and last hour overlap, so together they are one
    long = trips.where(~short).groupBy("sap_id", "first", "last").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    hours = shift_hours.select(F.col("sap_id").alias("_driver"), "hour").distinct()
    long = long.join(hours, (F.col("sap_id") == F.col("_driver")) & F.col("hour").between(F.col("first"), F.col("last")))
    both = pieces.select("sap_id", "hour", "start", "end").unionByName(long.select("sap_id", "hour", "start", "end"))
    begin = F.col("hour") * 3600
    return both.select("sap_id", "hour", F.greatest(F.col("start") - begin, F.lit(0)).alias("begin"), F.least(F.col("end") - begin, F.lit(3600)).alias("end"))


def driver_utilization(registered: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each driver's registered time spent on a trip, for each shift.

    A trip runs from acceptance to completion, whatever its status; rows without
    both times, or that end before they begin, are no trips. Overlapping trips count
    once, and only what lies within a shift counts.
    """
    timed = with_parsed_times(orders).where("completed_at > ordered_at")
    trips = timed.select("sap_id", _seconds("ordered_at").alias("start"), _seconds("completed_at").alias("end"))
    first, last = F.floor(_seconds("shift_start") / 3600), F.floor(_seconds("shift_end") / 3600) - 1
    some = F.when(last >= first, F.sequence(first, last))
    shift_hours = registered.select("sap_id", "shift_code", F.explode(some).alias("hour"))

    pieces = _trip_hours(trips, shift_hours).groupBy("sap_id", "hour", "begin").agg(F.max("end").alias("end"))
    before = Window.partitionBy("sap_id", "hour").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    active = pieces.withColumn("new", new).groupBy("sap_id", "hour").agg(F.sum("new").alias("active"))

    worked = shift_hours.join(active, ["sap_id", "hour"]).groupBy("sap_id", "shift_code").agg(F.sum("active").alias("active_seconds"))
    supply = registered.groupBy("sap_id", "shift_code").agg(
        F.count("*").alias("registered_shifts"), F.sum(_seconds("shift_end") - _seconds("shift_start")).alias("shift_seconds")
    )
    out = supply.join(worked, ["sap_id", "shift_code"], "left").withColumn("active_seconds", F.coalesce("active_seconds", F.lit(0)).cast("long"))
    return out.select("sap_id", "shift_code", "registered_shifts", "shift_seconds", "active_seconds", ratio(F.col("active_seconds"), F.col("shift_seconds")).alias("utilization"))


def with_shift(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Orders with the date and code of the shift that holds their request time,
    NULL without one.

    After midnight that is the night shift of the date before. The lookup has a row
    for each hour of each shift, at most 24 for one.
    """
    hours = shifts.select("shift_code", "end_hour", F.explode(F.sequence("start_hour", F.col("start_hour") + _hours() - 1)).alias("_at"))
    hours = hours.select("shift_code", F.pmod("_at", F.lit(24)).alias("_hour"), F.floor(F.col("_at") / 24).cast("int").alias("_days"))
    rows = orders.withColumn("_hour", F.hour("created_at"))
    return rows.join(F.broadcast(hours), "_hour", "left").withColumn("work_date", F.date_sub(F.to_date("created_at"), F.col("_days"))).drop("_hour", "_days")


def shift_demand(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Requests, completed trips and requests without a driver per date and shift."""
    rows = with_shift(with_parsed_times(orders), shifts).where("shift_code is not null")
    per_order = rows.groupBy("work_date", "shift_code", "order_id").agg(
        F.max(is_done()).alias("done"), F.max(F.col("sap_id") == "").alias("no_driver")
    )
    return per_order.groupBy("work_date", "shift_code").agg(
        F.count("*").alias("requests"), F.count_if("done").alias("completed_trips"), F.count_if("no_driver").alias("requests_without_driver")
    )


def supply_demand_by_shift(registered: DataFrame, orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Registered drivers and hours against requests, for each date and shift that
    has either."""
    supply = registered.groupBy("work_date", "shift_code").agg(F.count("*").alias("registered_drivers"))
    both = supply.join(shift_demand(orders, shifts), ["work_date", "shift_code"], "full")
    both = both.join(F.broadcast(shifts.select("shift_code", _hours().alias("_hours"))), "shift_code")

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    out = both.select(
        "work_date",
        "shift_code",
        count("registered_drivers"),
        (count("registered_drivers") * F.col("_hours")).cast("long").alias("supply_hours"),
        count("requests"),
        count("completed_trips"),
        count("requests_without_driver"),
    )
    return out.withColumn("requests_per_supply_hour", ratio(F.col("requests"), F.col("supply_hours")))


def shift_staffing_plan(registered: DataFrame, orders: DataFrame, shifts: DataFrame, days: int = 7, service_level: float = 0.9, half_life_weeks: float = 4.0, until: date | None = None) -> DataFrame:
    """How many drivers each shift of the coming days needs.

    Expected requests are the mean of the same weekday and shift over the history, a
    week's weight halving every ``half_life_weeks`` of age. Demand varies by chance
    and from week to week; enough drivers are planned to serve all requests with a
    probability of about ``service_level``. What one driver serves is the number of
    completed trips per signed-up driver in that shift, over the same history.
    ``usual_drivers`` are those who signed up on average, ``more_drivers`` how many
    the plan asks for beyond them.

    The history ends with ``until``, by default the last date on which at least a
    tenth of the usual requests were made, so that a mistyped year moves nothing.
    """
    facts = supply_demand_by_shift(registered, orders, shifts).select("work_date", "shift_code", "registered_drivers", "requests", "completed_trips")
    daily = facts.groupBy("work_date").agg(F.sum("requests").alias("requests"))
    usual = daily.agg(F.percentile_approx("requests", 0.5).alias("usual"))
    if until is None:
        until = daily.join(F.broadcast(usual), F.col("requests") >= F.greatest(F.col("usual") / 10, F.lit(1))).agg(F.max("work_date")).first()[0]
    end = F.lit(until).cast("date")
    weeks = F.floor(F.datediff(end, "work_date") / 7)
    past = facts.where(F.col("work_date") <= end).withColumn("weight", F.pow(F.lit(0.5), weeks / half_life_weeks)).withColumn("weekday", F.dayofweek("work_date"))

    def mean(c: Column | str) -> Column:
        return F.sum(F.col("weight") * c) / F.sum("weight")

    profile = past.groupBy("weekday", "shift_code").agg(
        mean(F.col("requests")).alias("expected"),
        mean(F.col("requests") * F.col("requests")).alias("_square"),
        mean(F.col("registered_drivers")).alias("usual_drivers"),
    )
    each = past.groupBy("shift_code").agg(ratio(F.sum(F.col("completed_trips") * F.col("weight")), F.sum(F.col("registered_drivers") * F.col("weight"))).alias("trips_per_driver"))
    coming = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days)))
    plan = profile.join(F.broadcast(each), "shift_code").select("*", coming.alias("work_date")).where(F.dayofweek("work_date") == F.col("weekday"))
    spread = F.sqrt(F.greatest(F.col("_square") - F.col("expected") ** 2, F.col("expected")))
    needed = F.ceil(ratio(F.col("expected") + NormalDist().inv_cdf(service_level) * spread, F.col("trips_per_driver")))
    return plan.select(
        "work_date",
        "shift_code",
        F.col("expected").alias("expected_requests"),
        "trips_per_driver",
        needed.cast("long").alias("drivers_needed"),
        "usual_drivers",
        F.greatest(needed - F.round("usual_drivers"), F.lit(0)).cast("long").alias("more_drivers"),
    )

