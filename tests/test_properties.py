"""Randomised checks of the cleaning expressions against plain-Python
versions of the same rules."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions import NULL_TOKENS, clean_amount, clean_text

SPACES = [" ", "\t", "\n", "\u00a0", "\u3000", "\u2009", "\x1f"]
PIECES = ["7", "77", ".0", "0", "1", ",", ".", "-", "+", "e", "3", "nan", "None", "<NA>", "NA", "a", "Đà", "x"]

texts = st.one_of(
    st.none(),
    st.sampled_from(NULL_TOKENS + ["", "nan.0", " NA ", "1.0.0"]),
    st.lists(st.sampled_from(PIECES + SPACES), min_size=0, max_size=7).map("".join),
)


def python_clean_text(v):
    if v is None or v in NULL_TOKENS:
        return ""
    t = v.strip()
    if t.endswith(".0"):
        t = t[:-2]
    if t in ("nan", "None", "<NA>"):
        t = ""
    return t.strip()


def python_clean_amount(v):
    if v is None or v in NULL_TOKENS:
        return Decimal(0)
    t = v.strip().replace(",", "")
    try:
        d = Decimal(t)
    except InvalidOperation:
        return Decimal(0)
    if not d.is_finite():
        return Decimal(0)
    d = d.quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal(10) ** 29:
        return Decimal(0)
    return d


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_clean_text_matches_python_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(clean_text("v").alias("a"), clean_text(F.col("v")).alias("b")).collect()
    for v, r in zip(values, got):
        assert r.a == r.b == python_clean_text(v)


amounts = st.one_of(
    st.none(),
    st.sampled_from(NULL_TOKENS + ["", " 24000 ", "24,000", "1,5", "24.000", "1e3", "12d", "Infinity", "-0"]),
    st.lists(st.sampled_from(["1", "2", "0", "9", ",", ".", "-", "e", " ", "\u00a0", "x"]), min_size=1, max_size=8).map(
        "".join
    ),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amounts, min_size=1, max_size=40))
def test_clean_amount_matches_python_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(clean_amount("v").alias("a"), clean_amount(F.col("v")).alias("b")).collect()
    for v, r in zip(values, got):
        assert r.a == r.b == python_clean_amount(v), v
