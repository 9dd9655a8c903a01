"""Export folders whose files differ in form, and rare values; all rows are
made up for the tests."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake.functions import compact_amount, fold_city, parse_export_time
from ridelake.plans import analytics, approx, ingest, loads, reports
from ridelake.sources import read_table
from ridelake.specs import ATTRIBUTES, ORDERS


def put(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def headers(*columns: str) -> str:
    names = {column: header for header, column in ORDERS.rename.items()}
    return ",".join(names[c] for c in columns)


def test_no_line_is_lost(spark, scratch):
    folder = f"{scratch}/orders"
    put(folder, "a.csv", headers("order_id", "status") + "\n1,COMPLETED\n1,EXPIRED\n2,COMPLETED\n")
    put(folder, "b.csv", headers("status", "pickup_city") + "\nCOMPLETED,Hue\nEXPIRED,Hue\nCOMPLETED,Hue\nREJECTED,Hue\n")
    put(folder, "c.csv", "\n" + headers("status", "order_id") + "\nCOMPLETED,3\nCOMPLETED,2\n")
    assert ingest.ingest_folder(spark, folder, scratch, ORDERS)
    rows = read_table(spark, scratch, ORDERS.name).select("order_id", "status", "pickup_city").collect()
    assert sorted(map(tuple, rows)) == [
        ("", "COMPLETED", "Hue"),
        ("", "EXPIRED", "Hue"),
        ("", "REJECTED", "Hue"),
        ("1", "COMPLETED", ""),
        ("2", "COMPLETED", ""),
        ("3", "COMPLETED", ""),
    ]


def test_equal_lines_without_a_number_count_once_over_all_files(spark, scratch):
    for name in ("a.csv", "_b.csv"):
        put(f"{scratch}/orders", name, headers("status", "store_name") + "\nCOMPLETED,\nEXPIRED,Pho\n")
    put(f"{scratch}/orders", "c.csv", headers("order_id", "status") + "\n,COMPLETED\n,COMPLETED\n")
    assert ingest.ingest_folder(spark, f"{scratch}/orders", scratch, ORDERS)
    rows = read_table(spark, scratch, ORDERS.name).select("order_id", "status", "store_name").collect()
    assert sorted(map(tuple, rows)) == [("", "COMPLETED", ""), ("", "COMPLETED", ""), ("", "EXPIRED", "Pho")]


def test_first_refresh_without_attributes(spark, scratch):
    put(f"{scratch}/orders", "a.csv", headers("order_id", "status", "create_time", "pickup_city") + "\n1,COMPLETED,2026-01-05 07:08:09,Đà Nẵng\n")
    os.makedirs(f"{scratch}/attributes")
    found = loads.full_refresh(spark, f"{scratch}/orders", f"{scratch}/attributes", f"{scratch}/tables")
    assert [r.total_requests for r in found.collect()] == [1]


def lines(spark, spec, file: str, rows: list[dict]):
    columns = [*spec.columns, "source_file", "source_row", "exported_at"]
    schema = ", ".join(f"{c} {'long' if c == 'source_row' else 'string'}" for c in columns)
    return spark.createDataFrame([tuple(({"source_file": file, "source_row": i + 1} | r).get(c) for c in columns) for i, r in enumerate(rows)], schema)


def test_late_delivery_moves_an_order_to_another_date(spark, scratch):
    order = {"order_id": "1", "status": "COMPLETED", "pickup_city": "Đà Nẵng", "service_name": "Bike"}
    none = lines(spark, ATTRIBUTES, "x.csv", [])
    loads.update_daily_kpis(spark, scratch, lines(spark, ORDERS, "b.csv", [order | {"create_time": "2026-01-05 07:00:00"}]), none, "b")
    found = loads.update_daily_kpis(spark, scratch, lines(spark, ORDERS, "a.csv", [order | {"create_time": "2026-01-04 07:00:00"}]), none, "a")
    assert [(str(r.order_date), r.total_requests) for r in found.collect()] == [("2026-01-04", 1)]


def test_touched_dates_come_from_the_lines_alone(spark):
    """Made-up lines: order 1 moved to another date, order 2 has a new attribute line, order 3 neither."""
    dates = {"1": "2026-01-04 07:00:00", "2.0": "2026-01-05 07:00:00", "3": "2026-01-06 07:00:00"}
    known = lines(spark, ORDERS, "a.csv", [{"order_id": k, "create_time": v} for k, v in dates.items()])
    new = lines(spark, ORDERS, "b.csv", [{"order_id": "1", "create_time": "soon"}])
    found = loads.touched_dates(new, known.unionByName(new), lines(spark, ATTRIBUTES, "x.csv", [{"order_id": " 2 "}]))
    assert set(found) == {None, datetime.date(2026, 1, 4), datetime.date(2026, 1, 5)}


def test_rare_values(spark):
    row = spark.range(1).select(
        compact_amount(F.lit(Decimal("1249999.9999"))).alias("below"),
        compact_amount(F.lit(Decimal("1250000"))).alias("half"),
        parse_export_time(F.lit("2026-001-05 07:08:09")).alias("padded"),
        parse_export_time(F.lit("+12026-1-5 7:8:9")).alias("year"),
        parse_export_time(F.lit("2026-1-5 7:8:9")).isNotNull().alias("plain"),
        fold_city(F.lit("Йош")).alias("city"),
    ).first()
    assert tuple(row) == ("1.2M", "1.3M", None, None, True, "иош")


def test_discount_keeps_all_places(spark):
    fact = spark.sql("SELECT timestamp'2026-01-05 07:00:00' created_at, 'Bike' service_name, 'COMPLETED' status, cast(0.000000003 as decimal(38,9)) gmv_raw, cast(0.000000001 as decimal(38,9)) real_pay_raw")
    assert reports.revenue_summary(fact).first().discount_amount == Decimal("0.000000002")
    large = fact.selectExpr("* except (gmv_raw)", "cast(1234567890123456789012345 as decimal(38,9)) gmv_raw")
    assert reports.revenue_summary(large).first().discount_amount == Decimal("1234567890123456789012344.999999999")


def test_sample_does_not_depend_on_partitions(spark):
    fact = spark.range(5000).selectExpr("cast(id as string) order_id", "'Bike' service_name", "'COMPLETED' status", "1 gmv_raw")
    few, many = (approx.sampled_orders(fact.repartition(n), 0.05).select("order_id") for n in (2, 9))
    assert sorted(few.collect()) == sorted(many.collect())
    assert 150 < few.count() < 350


def test_equal_rows_are_sampled_one_by_one(spark):
    fact = spark.range(4000).selectExpr("'7' order_id", "'Bike' service_name", "'COMPLETED' status", "1 gmv_raw")
    assert 280 < approx.sampled_orders(fact, 0.1).count() < 520


def test_mistyped_years_do_not_move_the_forecast(spark):
    orders = spark.range(50).selectExpr("cast(id as string) order_id", "'Bike' service_name", "timestamp'2026-01-05 07:00:00' + make_interval(0, 0, 0, cast(id % 14 as int)) created_at")
    odd = spark.sql("SELECT 'x' order_id, 'Bike' service_name, explode(array(timestamp'2926-01-05 07:00:00', timestamp'1026-01-05 07:00:00')) created_at")
    until = datetime.date(2026, 1, 20)
    found = [sorted(analytics.demand_forecast(rows, until=until, history_weeks=2).collect()) for rows in (orders, orders.union(odd))]
    assert found[0][0].forecast_date == datetime.date(2026, 1, 19)
    assert len(found[0]) == 7 * 24 and sum(r.forecast_requests for r in found[0]) > 20
    assert len(found[1]) == len(found[0]) and found[1][-1].forecast_date == found[0][-1].forecast_date
