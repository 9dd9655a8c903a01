"""Scalar cleaning, parsing, region and label expressions on hand-made rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake.functions import (
    NULL_TOKENS,
    canonicalize,
    clean_amount,
    clean_text,
    compact_amount,
    fold_city,
    in_region,
    parse_raw_time,
)


def _one_column(spark, values, expr_of):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr_of("v")).collect()]


AMOUNTS = [
    (" 24000 ", Decimal("24000")),
    ("24,000", Decimal("24000")),
    ("1,234,567", Decimal("1234567")),
    ("1,5", Decimal("15")),
    ("24.000", Decimal("24")),
    ("24000.0", Decimal("24000")),
    ("-500", Decimal("-500")),
    ("1e3", Decimal("1000")),
    ("1.234.567", Decimal("0")),
    ("12d", Decimal("0")),
    ("", Decimal("0")),
    (None, Decimal("0")),
    ("N/A", Decimal("0")),
    ("nan", Decimal("0")),
    ("Infinity", Decimal("0")),
    ("9" * 40, Decimal("0")),
    (" 24000　", Decimal("24000")),
]


@pytest.mark.parametrize("by_name", [True, False])
def test_clean_amount(spark, by_name):
    values = [v for v, _ in AMOUNTS]
    expr = (lambda c: clean_amount(c)) if by_name else (lambda c: clean_amount(F.col(c)))
    got = _one_column(spark, values, expr)
    assert got == [e for _, e in AMOUNTS]


TEXTS = [
    (" 123.0 ", "123"),
    ("1.00", "1.00"),
    ("1.0.0", "1.0"),
    ("Gate 2 .0", "Gate 2"),
    ("0901", "0901"),
    ("banana", "banana"),
    (" completed ", "completed"),
    ("2600000001234.0", "2600000001234"),
    ("nan", ""),
    (" None ", ""),
    ("<NA>", ""),
    ("nan.0", ""),
    (None, ""),
    ("NA", ""),
    (" NA ", "NA"),
    ("#N/A", ""),
    (" Đà Nẵng\t\n", "Đà Nẵng"),
    ("x​", "x​"),
    ("　", ""),
]


@pytest.mark.parametrize("by_name", [True, False])
def test_clean_text(spark, by_name):
    expr = (lambda c: clean_text(c)) if by_name else (lambda c: clean_text(F.col(c)))
    got = _one_column(spark, [v for v, _ in TEXTS], expr)
    assert got == [e for _, e in TEXTS]


def test_clean_text_idempotent_except_second_zero(spark):
    """Cleaning twice changes nothing, except that a second ``.0`` may go and
    a cleaned value that is itself a null token (`` NA `` -> ``NA``) blanks."""
    values = [v for v, _ in TEXTS] + ["7.0.0", " a b ", "x.0.0.0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_text("v").alias("v"))
    rows = once.select("v", clean_text("v").alias("w")).collect()
    for r in rows:
        assert r.w == r.v or (r.v.endswith(".0") and r.w == r.v[:-2]) or (r.v in NULL_TOKENS and r.w == "")


def test_parse_raw_time(spark):
    values = [
        "2026-01-05 07:08:09",
        "2026-1-5 7:8:9",
        " 2026-01-05 07:08:09 ",
        "2026-01-05",
        "2026-01-05T07:08:09",
        "2026-01-05 07:08:09.123",
        "2026-02-30 00:00:00",
        "05/01/2026 07:08",
        "",
        None,
        "nan",
    ]
    got = _one_column(spark, values, parse_raw_time)
    instant = datetime.datetime(2026, 1, 5, 7, 8, 9)
    assert got[:3] == [instant, instant, instant]
    assert got[3:] == [None] * 8


def test_region_rule(spark):
    values = ["ĐÀ NẴNG", "Tỉnh Quảng Nam", " Hội An, Quảng Nam ", "Da Nang", "Hà Nội", "", None,
              "Đà Nẵng", "Quang Nam"]
    got = _one_column(spark, values, in_region)
    assert got == [True, True, True, False, False, False, False, False, False]


def test_canonicalize(spark):
    values = ["Tp. Đà Nẵng", "QUẢNG NAM", "Da Nang", ""]
    got = _one_column(spark, values, canonicalize)
    assert got == ["Thành Phố Đà Nẵng", "Thành Phố Đà Nẵng", "Da Nang", ""]


def test_fold_city(spark):
    values = [" Đà  Nẵng ", "Da Nang", "Đà Nẵng", "THÀNH PHỐ ĐÀ NẴNG", None]
    got = _one_column(spark, values, fold_city)
    assert got == ["da nang", "da nang", "da nang", "thanh pho da nang", ""]


def test_compact_amount(spark):
    cases = [
        (None, "0"), ("0", "0"), ("999", "999"), ("1000", "1K"), ("1250", "1.3K"), ("999950", "1000K"),
        ("2500000", "2.5M"), ("1000000000", "1B"), ("-5000", "-5000"), ("12.5", "12.5"), ("1049", "1K"),
    ]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string").select(F.col("v").cast("decimal(38,9)").alias("v"))
    got = [r[0] for r in df.select(compact_amount("v")).collect()]
    assert got == [e for _, e in cases]
