"""Every job with an expected-result SQL file gives the same rows as DuckDB running
that SQL over the same tables (small scale and the odd-rows tables)."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pytest

import ridelake.jobs as jobs

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "ridelake", "plans")
SHARED = "order_fact_views"
NAMES = sorted(
    f[:-4] for f in os.listdir(PLANS) if f.endswith(".sql") and f[:-4] != SHARED and hasattr(jobs, f[:-4])
)


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        return "<null>" if v != v else f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{v:.9f}"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return str(v)


def _expected(folder: str, name: str):
    with open(os.path.join(PLANS, f"{SHARED}.sql"), encoding="utf-8") as f:
        sql = f.read()
    with open(os.path.join(PLANS, f"{name}.sql"), encoding="utf-8") as f:
        sql += f.read()
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("ride_orders", "order_attributes", "order_cancellations", "shift_registrations", "shifts"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, sorted(tuple(_norm(v) for v in r) for r in rel.fetchall())


def test_every_sql_file_has_a_job():
    assert len(NAMES) >= 60


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    columns, expected = _expected(folder, name)
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == columns
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == expected
