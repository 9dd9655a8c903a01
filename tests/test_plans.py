"""Shape of the physical plans: JVM-only operators, pruned scans, filters
below the join and map-side reduction of hot keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import ridelake.jobs as jobs
from ridelake.functions import clean_text
from ridelake.plans import loads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name", ["daily_kpis", "order_fact_deduped", "cancel_reasons", "driver_work_sessions", "customer_cohorts", "conflicting_duplicates"]
)
def test_no_python_in_hot_path(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = jobs.daily_kpis(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "pickup_address" not in plan and "dropoff_address" not in plan and "store_name" not in plan


def test_dedupe_reduces_before_the_shuffle(spark, folder):
    plan = jobs.raw_orders(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_region_filter_below_join(spark, folder):
    plan = jobs.order_fact(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "đà nẵng" in plan[join_at:]


def test_delivery_in_one_split_is_cleaned_by_several_tasks(spark):
    lines = spark.range(1000).coalesce(1)
    dealt = loads._dealt(lines)
    assert dealt.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
    assert dealt.count() == 1000


def test_value_that_lost_its_zero_is_trimmed_again(spark):
    # made-up cells
    cells = {" 7 .0": "7", "nan.0": "", " nan ": "", "　a b　": "a b", "x.0.0": "x.0", " ": "", ".0": ""}
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", clean_text("c"), clean_text(F.col("c"))).collect()
    assert {r[0]: r[1] for r in rows} == {r[0]: r[2] for r in rows} == cells
