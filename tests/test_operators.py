"""Deduplication, ranking and checks, against brute-force Python versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridelake.operators import (
    drop_full_duplicates,
    duplicate_values,
    keep_first,
    keep_first_per_chunk,
    null_rows,
    rank_within_key,
    top_row_per_key,
)

SCHEMA = "k string, source_file string, source_row long, v string"


def test_keep_first_in_file_order(spark):
    rows = [("a", "f1", 1, "x"), ("a", "f1", 2, "y"), ("b", "f1", 3, "z"), ("a", "f1", 4, "w")]
    out = keep_first(spark.createDataFrame(rows, SCHEMA), ["k"], ["source_file", "source_row"])
    assert sorted(r.source_row for r in out.collect()) == [1, 3]
    assert out.columns == ["k", "source_file", "source_row", "v"]


def test_keep_first_per_chunk(spark):
    rows = [("a", "f1", 1, "x"), ("a", "f1", 2, "y"), ("b", "f1", 3, "z"), ("a", "f1", 4, "w")]
    out = keep_first_per_chunk(spark.createDataFrame(rows, SCHEMA), "k", 2)
    assert sorted(r.source_row for r in out.collect()) == [1, 3, 4]


def test_keep_first_raw_keys_and_null(spark):
    rows = [("a", "f1", 1, "x"), ("a.0", "f1", 2, "y"), (None, "f2", 1, "n1"), (None, "f1", 9, "n2"), (" a", "f0", 5, "s")]
    out = keep_first(spark.createDataFrame(rows, SCHEMA), ["k"], ["source_file", "source_row"]).collect()
    got = {r.k: r.v for r in out}
    assert got == {"a": "x", "a.0": "y", None: "n2", " a": "s"}


def test_keep_first_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for f in range(4):
        for i in range(1, 200):
            key = rnd.choice(["hot"] * 30 + [None] * 3 + [f"k{j}" for j in range(40)])
            rows.append((key, f"file{f}", i, f"v{f}-{i}"))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.k: (r.source_file, r.source_row) for r in keep_first(df, ["k"], ["source_file", "source_row"]).collect()}
    want = {}
    for k, f, i, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        want.setdefault(k, (f, i))
    assert got == want


def test_top_row_and_rank(spark):
    rows = [
        ("o1", "", "iOS", "f1", 1),
        ("o1", "late", "iOS", "f1", 2),
        ("o1", "", "Web", "f2", 1),
        ("o2", None, "iOS", "f1", 3),
        ("o2", "", "iOS", "f1", 4),
    ]
    df = spark.createDataFrame(rows, "k string, reason string, platform string, source_file string, source_row long")
    top = {r.k: r.source_row for r in top_row_per_key(df, ["k"], ["reason", "platform", "source_file", "source_row"]).collect()}
    assert top == {"o1": 2, "o2": 4}
    ranked = rank_within_key(df, ["k"], ["reason", "platform", "source_file", "source_row"]).collect()
    by_key = {}
    for r in ranked:
        by_key.setdefault(r.k, []).append((r.rn, r.source_file, r.source_row))
    # code-point order: "iOS" sorts above "Web"
    assert sorted(by_key["o1"]) == [(1, "f1", 2), (2, "f1", 1), (3, "f2", 1)]
    assert sorted(by_key["o2"]) == [(1, "f1", 4), (2, "f1", 3)]


def test_drop_full_duplicates(spark):
    rows = [("a", None), ("a", None), ("a", ""), ("A", None), ("a ", None)]
    out = drop_full_duplicates(spark.createDataFrame(rows, "x string, y string"))
    assert sorted(out.collect(), key=str) == sorted({tuple(r) for r in rows}, key=str)


def test_checks(spark):
    rows = [("77", "f", 1), ("77", "f", 2), ("77.0", "f", 3), (None, "f", 4), (None, "f", 5)]
    df = spark.createDataFrame(rows, "order_id string, source_file string, source_row long")
    assert [tuple(r) for r in duplicate_values(df, "order_id").collect()] == [("77", 2)]
    nulls = null_rows(df.withColumn("status", F.when(F.col("source_row") == 5, None).otherwise("x")),
                      ["order_id", "status"], ["source_file", "source_row"]).collect()
    assert sorted(tuple(r) for r in nulls) == [("order_id", "f", 4), ("order_id", "f", 5), ("status", "f", 5)]
