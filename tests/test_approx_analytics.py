"""Approximate reports, samples and analytics checked against exact or
brute-force versions and held-out data."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

import ridelake.jobs as jobs
from ridelake.plans import analytics, approx


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    import os

    return jobs.order_fact_deduped(spark, os.path.join(data_dir, "sf0.01")).cache()


def test_approx_unique_customers(spark, fact):
    got = {(r.order_date, r.service_name): r.approx_customers for r in approx.approx_daily_unique_customers(fact).collect()}
    done = fact.where((F.col("status") == "COMPLETED") & F.col("created_at").isNotNull())
    exact = done.groupBy(F.to_date("created_at").alias("d"), "service_name").agg(
        F.count_distinct("customer_phone_number").alias("n")
    )
    want = {(r.d, r.service_name): r.n for r in exact.collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_fee_quantiles_rank_error(spark, fact):
    rows = approx.approx_fee_quantiles(fact).collect()
    by_service = {}
    for r in fact.where(F.col("status") == "COMPLETED").select("service_name", "gmv_raw").collect():
        by_service.setdefault(r.service_name, []).append(float(r.gmv_raw))
    assert by_service and len(rows) == len(by_service)
    for r in rows:
        values = by_service[r.service_name]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) / len(values) >= q - 0.01
            assert sum(x < v for x in values) / len(values) <= q + 0.01


def test_heavy_hitters(spark):
    rows = [("hub",)] * 300 + [("mid",)] * 15 + [(f"a{i}",) for i in range(700)]
    df = spark.createDataFrame(rows, "pickup_address string")
    got = {r.pickup_address: r.estimated_lines for r in approx.heavy_hitters(df, "pickup_address", 0.01).collect()}
    n = len(rows)
    assert got["hub"] == 300
    assert "mid" in got  # 15 / 1015 is above 1%
    assert all(c >= 0.005 * n for c in got.values())


def test_sample_is_repeatable_and_bounded(spark, fact):
    a = approx.sampled_orders(fact)
    b = approx.sampled_orders(fact)
    n = fact.count()
    got = sorted(map(tuple, a.collect()))
    assert got == sorted(map(tuple, b.collect()))
    assert abs(len(got) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_segments_follow_their_rules(spark, fact):
    seg = analytics.customer_segments(fact).collect()
    assert seg
    for r in seg:
        if r.requests >= 2 and r.cancel_rate >= 0.5:
            assert r.segment == "cancel_prone"
        elif r.r_score >= 3 and r.f_score >= 3 and r.m_score >= 3:
            assert r.segment == "champion"
        elif r.f_score >= 3:
            assert r.segment == "loyal"
        assert 1 <= r.r_score <= 4 and 1 <= r.f_score <= 4 and 1 <= r.m_score <= 4


def test_forecast_is_weighted_seasonal_average(spark, fact):
    orders = fact.select("order_id", "service_name", "created_at")
    hourly = analytics.hourly_requests(orders).collect()
    last = max(r.date for r in hourly)
    forecast = analytics.demand_forecast(orders, horizon_days=7, half_life_weeks=2).collect()
    assert len(forecast) == 7 * 24 * len({r.service_name for r in hourly})
    counts = {(r.date, r.hour, r.service_name): r.requests for r in hourly}
    week = datetime.timedelta(days=7)
    for r in forecast:
        assert last < r.forecast_date <= last + week
        # the same weekday and hour in every week of the history
        past = [(0.5 ** ((k - 1) / 2), counts.get((r.forecast_date - k * week, r.hour, r.service_name))) for k in range(1, 60)]
        past = [(w, n) for w, n in past if n is not None]
        assert abs(r.forecast_requests - sum(w * n for w, n in past) / sum(w for w, _ in past)) < 1e-9


def test_forecast_beats_last_week_on_a_held_out_week(spark, fact):
    orders = fact.select("order_id", "service_name", "created_at")
    counts = {(r.date, r.hour, r.service_name): r.requests for r in analytics.hourly_requests(orders).collect()}
    week = datetime.timedelta(days=7)
    cut = max(d for d, _, _ in counts) - week
    forecast = analytics.demand_forecast(orders.where(F.to_date("created_at") <= F.lit(cut))).collect()
    errors = [(0.0, 0.0)]
    for r in forecast:
        actual = counts.get((r.forecast_date, r.hour, r.service_name), 0)
        before = counts.get((r.forecast_date - week, r.hour, r.service_name), 0)
        errors.append(((r.forecast_requests - actual) ** 2, (before - actual) ** 2))
    ours, last_week = (sum(e) for e in zip(*errors))
    assert ours < last_week


def test_cancel_model_is_calibrated_on_held_out_orders(spark, fact):
    scored = analytics.cancel_risk_model(fact)
    held = scored.where(~F.col("in_training")).agg(
        F.avg("cancel_probability").alias("p"),
        F.avg(F.col("cancelled").cast("double")).alias("rate"),
        F.count("*").alias("n"),
    ).first()
    assert held.n > 0
    assert abs(held.p - held.rate) < 0.05
    assert scored.where(F.col("cancel_probability").isNull()).count() == 0
