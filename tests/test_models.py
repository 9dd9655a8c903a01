"""The order fact and daily KPIs on a small hand-worked example."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ridelake.plans import kpis, models
from ridelake.plans.ingest import conform
from ridelake.specs import ATTRIBUTES, ORDERS

# Made-up export rows for the test: order id, driver, status, service, request
# time, pickup city, fee.
ORDER_ROWS = [
    ("o1", "d1", "COMPLETED", "Bike", "2026-01-05 08:00:00", "Đà Nẵng", "24000"),
    ("o2", "d1", "COMPLETED", "Bike", "2026-01-05 08:30:00", "TỈNH QUẢNG NAM", "36000"),
    ("o3", "", "CANCELLED", "Bike", "2026-01-05 09:00:00", "đà nẵng", "10000"),
    ("o4", "d2", "COMPLETED", "Bike", "2026-01-05 17:00:00", "Đà Nẵng", "30000"),
    ("o5", "d2", "IN_PROCESS", "Express", "2026-01-05 18:00:00", "Đà Nẵng", "15000"),
    ("o6", "d3", "COMPLETED", "Bike", "05/01/2026", "Đà Nẵng", "20000"),
    ("o7", "d4", "COMPLETED", "Bike", "2026-01-05 10:00:00", "Hà Nội", "99000"),
    ("o8", "d4", "COMPLETED", "Bike", "2026-01-05 11:00:00", "Da Nang", "50000"),
]
# o2 twice, o4 missing, o9 an orphan; made-up phone numbers.
ATTRIBUTE_ROWS = [
    ("o1", "iOS", "0901", ""),
    ("o2", "iOS", "0901", ""),
    ("o2", "iOS", "0901", "late"),
    ("o3", "Android", "0902", "changed_mind"),
    ("o5", "Android", "0903", ""),
    ("o6", "iOS", "", ""),
    ("o9", "iOS", "0909", ""),
]


@pytest.fixture()
def tables(spark):
    orders = spark.createDataFrame(
        ORDER_ROWS, "order_id string, sap_id string, status string, service_name string, "
        "create_time string, pickup_city string, total_fee_display string"
    )
    attrs = spark.createDataFrame(
        ATTRIBUTE_ROWS, "order_id string, platform string, customer_phone_number string, cancel_reason string"
    )
    return conform(orders, ORDERS), conform(attrs, ATTRIBUTES)


def _kpis(rows):
    return {(r.order_date, r.service_name): r for r in rows}


def test_staged_attributes_keep_real_reason(tables):
    _, attrs = tables
    staged = {r.order_id: r for r in models.staged_attributes(attrs).collect()}
    assert len(staged) == 6
    assert staged["o2"].cancel_reason == "late" and staged["o2"].rn == 1


def test_fact_rows(tables):
    orders, attrs = tables
    assert models.order_fact(orders, attrs).count() == 7
    assert models.order_fact(orders, attrs, dedupe_attributes=True).count() == 6
    assert {r.pickup_city for r in models.order_fact(orders, attrs).collect()} == {"Thành Phố Đà Nẵng"}


def test_daily_kpis_golden(tables):
    orders, attrs = tables
    got = _kpis(kpis.daily_kpis(models.order_fact(orders, attrs)).collect())
    day = datetime.date(2026, 1, 5)
    bike = got[(day, "Bike")]
    assert (bike.total_requests, bike.total_completed_trips) == (4, 3)
    assert (bike.pct_orders_completed, bike.pct_orders_canceled) == (0.75, 0.25)
    assert bike.unique_completed_requests == 1
    assert bike.total_gmv == Decimal("136000")
    assert bike.tpd_chuan_orders == 1.5 and bike.aov_completed == Decimal("42000")
    express = got[(day, "Express")]
    assert (express.total_requests, express.total_completed_trips, express.unique_completed_requests) == (1, 0, 0)
    assert express.tpd_chuan_orders is None and express.aov_completed is None
    assert express.total_gmv == Decimal("15000")
    nodate = got[(None, "Bike")]
    assert (nodate.total_requests, nodate.unique_completed_requests, nodate.total_gmv) == (1, 1, Decimal("20000"))


def test_daily_kpis_options(tables):
    orders, attrs = tables
    deduped = _kpis(kpis.daily_kpis(models.order_fact(orders, attrs, dedupe_attributes=True)).collect())
    bike = deduped[(datetime.date(2026, 1, 5), "Bike")]
    assert bike.total_gmv == Decimal("100000") and bike.aov_completed == Decimal("30000")
    blank = _kpis(kpis.daily_kpis(models.order_fact(orders, attrs), blank_as_null=True).collect())
    assert blank[(None, "Bike")].unique_completed_requests == 0
