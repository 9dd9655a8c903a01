"""Shifts, trips and orders that follow each other; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ridelake import jobs
from ridelake.plans import analytics, behaviour, dashboard, ingest, quality, shifts
from ridelake.sources import read_table, table_exists

CALENDAR = [("S1", "morning", 6, 12), ("S2", "midday", 12, 18), ("S3", "evening", 18, 22), ("S4", "night", 22, 6)]


@pytest.fixture()
def calendar(spark):
    return spark.createDataFrame(CALENDAR, "shift_code string, shift_name string, start_hour int, end_hour int")


def signed_up(spark, calendar, *rows):
    lines = spark.createDataFrame([(*r, "a.csv", i) for i, r in enumerate(rows)], "sap_id string, work_date string, shift_code string, source_file string, source_row long")
    return shifts.checked_registrations(lines, calendar)


def orders(spark, *rows):
    """Rows of (order_id, sap_id, status, create_time, order_time, completed_time)."""
    return spark.createDataFrame(rows, "order_id string, sap_id string, status string, create_time string, order_time string, completed_time string")


def test_registrations_need_a_driver_a_date_and_a_shift(spark, calendar):
    checked = signed_up(
        spark, calendar, (" 7.0", "2026-1-5", "S4"), ("7", "2026-01-05", "S4 "), ("7", "05/01/2026", "S1"), ("7", "2026-02-30", "S1"), ("7", "2026-01-05", "s1"), (None, "2026-01-05", "S1"), ("7", None, "OFF")
    )
    assert [tuple(r) for r in shifts.registrations(checked).collect()] == [("7", date(2026, 1, 5), "S4", datetime(2026, 1, 5, 22), datetime(2026, 1, 6, 6))]
    assert checked.where("start_hour is null").count() == 5


def test_registration_files(spark, calendar, scratch):
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as f:
        f.write("Shift Code,Sap Profile Id,Work Date\nS1,7,2026-01-05\nS1,7,2026-01-05\nOFF,7,2026-01-05\n")
    with open(f"{scratch}/_b.csv", "w", encoding="utf-8") as f:
        f.write("Sap Profile Id,Work Date\n8,2026-01-05\n")
    assert shifts.ingest_registrations(spark, scratch, f"{scratch}/tables", calendar)
    assert read_table(spark, f"{scratch}/tables", shifts.REGISTRATIONS_TABLE).count() == 1
    assert read_table(spark, f"{scratch}/tables", shifts.UNUSABLE_TABLE).count() == 2
    assert not shifts.ingest_registrations(spark, f"{scratch}/none", f"{scratch}/other", calendar)
    assert not table_exists(spark, f"{scratch}/other", shifts.REGISTRATIONS_TABLE)


def test_time_on_trips_counts_once_and_within_shifts(spark, calendar):
    registered = shifts.registrations(signed_up(spark, calendar, ("7", "2026-01-05", "S1"), ("7", "2026-01-05", "S4"), ("8", "2026-01-05", "S1"), ("9", "2026-01-05", "S1")))
    found = shifts.driver_utilization(
        registered,
        orders(
            spark,
            ("1", "7", "COMPLETED", "", "2026-01-05 05:50:00", "2026-01-05 06:10:00"),  # ten minutes within the shift
            ("2", "7", "CANCELLED", "", "2026-01-05 07:50:00", "2026-01-05 08:20:00"),
            ("3", "7", "COMPLETED", "", "2026-01-05 08:00:00", "2026-01-05 08:10:00"),  # lies within the last one
            ("4", "7", "COMPLETED", "", "2026-01-05 08:15:00", "2026-01-05 08:30:00"),
            ("5", "7", "COMPLETED", "", "2026-01-05 23:59:00", "2026-01-06 00:01:00"),
            ("6", "7", "COMPLETED", "", "2026-01-05 10:00:00", "2026-01-05 10:00:00"),
            ("7", "8", "COMPLETED", "", "2025-12-01 00:00:00", "2926-01-01 00:00:00"),  # a mistyped year
        ),
    )
    rows = {(r.sap_id, r.shift_code): (r.registered_shifts, r.shift_seconds, r.active_seconds, r.utilization) for r in found.collect()}
    assert rows == {
        ("7", "S1"): (1, 21600, 600 + 2400, 3000 / 21600),
        ("7", "S4"): (1, 28800, 120, 120 / 28800),
        ("8", "S1"): (1, 21600, 21600, 1.0),
        ("9", "S1"): (1, 21600, 0, 0.0),
    }


def test_requests_after_midnight_belong_to_the_night_before(spark, calendar):
    registered = shifts.registrations(signed_up(spark, calendar, ("7", "2026-01-05", "S4"), ("8", "2026-01-05", "S4"), ("7", "2026-01-07", "S1")))
    requests = orders(
        spark, ("1", "", "CANCELLED", "2026-01-06 02:00:00", "", ""), ("2", "7", "COMPLETED", "2026-01-05 22:00:00", "", ""), ("2", "7", "COMPLETED", "2026-01-05 22:00:00", "", ""), ("3", "7", "COMPLETED", "2026-01-06 06:00:00", "", ""), ("4", "7", "COMPLETED", "", "", "")
    )
    found = shifts.supply_demand_by_shift(registered, requests, calendar)
    assert sorted(tuple(r)[:7] for r in found.collect()) == [
        (date(2026, 1, 5), "S4", 2, 16, 2, 1, 1),
        (date(2026, 1, 6), "S1", 0, 0, 1, 1, 0),
        (date(2026, 1, 7), "S1", 1, 6, 0, 0, 0),
    ]


def test_staffing_plan_beats_the_week_before(spark, data_dir):
    """Planned for the last week of the history, from what came before it."""
    folder = f"{data_dir}/sf0.01"
    registered, requests, calendar = jobs.registrations(spark, folder), jobs.raw_orders(spark, folder), jobs.exports.shifts(spark, folder)
    end = date(2026, 3, 24)
    actual = {(r.work_date, r.shift_code): r.requests for r in shifts.shift_demand(requests, calendar).collect()}
    plan = shifts.shift_staffing_plan(registered, requests, calendar, until=end).collect()
    assert len(plan) == 28
    planned = sum(abs(r.expected_requests - actual[r.work_date, r.shift_code]) for r in plan)
    naive = sum(abs(actual[r.work_date - timedelta(7), r.shift_code] - actual[r.work_date, r.shift_code]) for r in plan)
    assert planned < naive
    enough = sum(r.drivers_needed * r.trips_per_driver >= actual[r.work_date, r.shift_code] for r in plan)
    assert enough >= 22


def fact(spark, *rows):
    """Rows of (order_id, phone, created_at, payment_method, platform)."""
    rows = [(o, p, t and datetime.fromisoformat(t), m, f, "COMPLETED") for o, p, t, m, f in rows]
    return spark.createDataFrame(rows, "order_id string, customer_phone_number string, created_at timestamp, payment_method string, platform string, status string")


def test_payment_steps_cross_hours(spark):
    rows = fact(
        spark, ("1", "a", "2026-01-05 07:10:00", "cash", ""), ("2", "a", "2026-01-05 07:10:00", "card", ""), ("3", "a", "2026-01-07 07:00:00", "card", ""), ("4", "a", "2026-01-07 07:59:59", "", ""), ("5", "b", "2026-01-05 07:10:00", "cash", ""), ("6", "", "2026-01-05 07:10:00", "cash", ""), ("7", None, "2026-01-05 07:10:00", "cash", "")
    )
    found = sorted(map(tuple, behaviour.payment_switching(rows).collect()))
    assert found == [("card", "", 1, 1, 0.5), ("card", "card", 1, 1, 0.5), ("cash", "card", 1, 1, 1.0)]


def test_repeat_within_seven_days_to_the_second(spark):
    rows = fact(
        spark, ("1", "a", "2026-01-05 07:00:00", "", "iOS"), ("2", "a", "2026-01-12 07:00:00", "", "Web"), ("3", "b", "2026-01-05 07:00:00", "", "iOS"), ("4", "b", "2026-01-12 07:00:01", "", "iOS"), ("5", "c", "2026-01-05 07:00:00", "", None), ("5", "c", "2026-01-05 08:00:00", "", None)
    )
    assert sorted(map(tuple, behaviour.repeat_rate_by_platform(rows).collect()), key=str) == [("iOS", 2, 1, 0.5), (None, 1, 0, 0.0)]


def test_median_of_groups(spark):
    fees = [("a", Decimal(x)) for x in ["1", "1", "1", "5", "7.000000001", "900"]] + [("b", Decimal("3"))] * 9 + [("", Decimal("0.000000001")), ("", Decimal("0.000000002"))]
    found = quality.median_fees(spark.createDataFrame(fees, "service_name string, fee decimal(38,9)"), "service_name", "fee")
    assert {r.service_name: r.median_fee for r in found.collect()} == {"a": Decimal(3), "b": Decimal(3), "": Decimal("0.000000002")}


def test_reconciliation_notices_a_changed_table(spark, small):
    lines = jobs.exports.ride_orders(spark, small)
    loaded = ingest.raw_orders(lines)
    assert quality.load_reconciliation(lines, loaded).count() > 1
    with pytest.raises(ValueError, match="the loaded table has"):
        quality.load_reconciliation(lines, loaded.where("order_id != ''"))


def test_dashboard_tables_are_replaced(spark, scratch, small, calendar):
    stored = jobs.order_fact_deduped(spark, small).limit(300).cache()
    first = dashboard.refresh_dashboard(spark, scratch, stored, calendar).collect()
    second = dashboard.refresh_dashboard(spark, scratch, stored, calendar).collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    for report in dashboard.REPORTS:
        rows = [r for r in first if r.report == report]
        assert sum(r.gmv for r in rows) == sum(r.gmv_raw for r in stored.collect())
        assert read_table(spark, scratch, f"dashboard_{report}").count() == len(rows)


def test_cancel_risk_without_two_outcomes(spark):
    rows = fact(spark, ("1", "a", "2026-01-05 07:00:00", "cash", "iOS"), ("2", "a", "2026-01-05 08:00:00", "cash", "iOS")).selectExpr("*", "'Bike' service_name")
    assert {r.cancel_probability for r in analytics.cancel_risk_model(rows).collect()} == {0.0}
    assert analytics.cancel_risk_model(rows.limit(0)).count() == 0
