"""CSV folder scans, loads, table writes, views and JSON Lines hand-off on
hand-written export files."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake.plans import ingest, loads
from ridelake.sources import (
    create_table_view,
    read_table,
    register_table,
    write_table,
)
from ridelake.specs import ORDERS, TableSpec


def _write(path, text, bom=False):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("\ufeff" if bom else "") + text)


@pytest.fixture()
def export_folder(scratch):
    """Made-up export files: a BOM, padded headers, reordered, missing and
    extra columns, quoted commas, quotes and line breaks, and a non-CSV file."""
    folder = os.path.join(scratch, "orders")
    os.makedirs(folder)
    _write(
        os.path.join(folder, "a.csv"),
        " Order ID ,Status,Pick Up Address,Total Fee Display,Store Name\n"
        '77,COMPLETED,"Số 1, Phường 2","24,000",\n'
        '77.0,completed,"line one\nline two",24.000,Shop\n'
        '78,CANCELLED,"say ""hi""", 1e3 ,\n',
        bom=True,
    )
    _write(
        os.path.join(folder, "b.csv"),
        "Status,Order ID,Note\tx,Total Fee Display\n"
        "COMPLETED,77,ignored,nan\n"
        "IN_PROCESS,,extra,5\n",
    )
    _write(os.path.join(folder, "notes.txt"), "Order ID\nnot an export\n")
    return folder


def test_ingest_first_line_per_raw_key(spark, export_folder, scratch):
    assert ingest.ingest_folder(spark, export_folder, scratch, ORDERS)
    table = read_table(spark, scratch, ORDERS.name)
    assert table.columns == ORDERS.columns
    rows = table.collect()
    # raw keys 77, 77.0, 78 and the missing key; b.csv's 77 repeats a.csv's
    assert sorted(r.order_id for r in rows) == ["", "77", "77", "78"]
    fees = sorted(r.total_fee_display for r in rows)
    assert fees == [Decimal("5"), Decimal("24"), Decimal("1000"), Decimal("24000")]
    assert all(v is not None for r in rows for v in r)
    # a second run gives the same table, not a doubled one
    assert ingest.ingest_folder(spark, export_folder, scratch, ORDERS)
    assert read_table(spark, scratch, ORDERS.name).count() == 4


def test_empty_folder_leaves_table(spark, export_folder, scratch):
    ingest.ingest_folder(spark, export_folder, scratch, ORDERS)
    before = sorted(read_table(spark, scratch, ORDERS.name).collect())
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    _write(os.path.join(empty, "readme.txt"), "nothing here")
    assert not ingest.ingest_folder(spark, empty, scratch, ORDERS)
    assert sorted(read_table(spark, scratch, ORDERS.name).collect()) == before


def test_header_only_file_loads_zero_rows(spark, scratch):
    folder = os.path.join(scratch, "hdr")
    os.makedirs(folder)
    _write(os.path.join(folder, "h.csv"), "Order ID,Status\n")
    assert ingest.ingest_folder(spark, folder, scratch, ORDERS)
    assert read_table(spark, scratch, ORDERS.name).count() == 0


def test_chunked_load(spark, scratch):
    folder = os.path.join(scratch, "chunks")
    os.makedirs(folder)
    _write(os.path.join(folder, "c.csv"), "Order ID\na\na\nb\na\n")
    assert ingest.ingest_folder_chunked(spark, folder, scratch, ORDERS, chunk_rows=2)
    assert sorted(r.order_id for r in read_table(spark, scratch, ORDERS.name).collect()) == ["a", "a", "b"]


def test_invalid_spec_fails_before_writing(spark, export_folder, scratch):
    bad = TableSpec("bad", (("Order ID", "order_id"), ("Status", "order_id")), frozenset())
    with pytest.raises(ValueError):
        ingest.ingest_folder(spark, export_folder, scratch, bad)
    assert not os.path.exists(os.path.join(scratch, "bad"))


def test_view_follows_reload(spark, scratch):
    first = spark.createDataFrame([("1", "COMPLETED"), ("2", "CANCELLED")], "order_id string, status string")
    write_table(first, scratch, ORDERS.name)
    view = create_table_view(spark, scratch, ORDERS.name, "done_orders", where="status = 'COMPLETED'")
    assert [r.order_id for r in view.collect()] == ["1"]
    write_table(spark.createDataFrame([("3", "COMPLETED")], "order_id string, status string"), scratch, ORDERS.name)
    assert [r.order_id for r in spark.table("done_orders").collect()] == ["3"]


def test_view_of_a_table_replaced_by_an_empty_one(spark, scratch):
    rows = spark.createDataFrame([("1", "COMPLETED")], "order_id string, status string")
    write_table(rows, scratch, ORDERS.name)
    create_table_view(spark, scratch, ORDERS.name, "any_orders")
    write_table(rows.limit(0), scratch, ORDERS.name)
    assert spark.table("any_orders").columns == ["order_id", "status"]
    assert spark.table("any_orders").count() == 0


def test_reader_opened_before_a_replacement_finishes(spark, scratch):
    write_table(spark.range(3), scratch, "t")
    opened = read_table(spark, scratch, "t")
    write_table(spark.range(5), scratch, "t")
    assert opened.count() == 3
    assert read_table(spark, scratch, "t").count() == 5
    # a table can be replaced by rows computed from itself
    write_table(read_table(spark, scratch, "t").where("id > 0"), scratch, "t")
    assert read_table(spark, scratch, "t").count() == 4


def test_version_without_commit_does_not_count(spark, scratch):
    """As after a writer that stopped between the rows and the commit."""
    path = write_table(spark.range(3), scratch, "t")
    spark.range(9).write.parquet(path[: path.index("_version=")] + "_version=v0000000002-stopped")
    assert read_table(spark, scratch, "t").count() == 3


def test_registering_leaves_other_tables_alone(spark, scratch):
    write_table(spark.range(3), scratch, "t")
    spark.sql(f"CREATE TABLE not_ours USING parquet LOCATION '{scratch}/elsewhere' AS SELECT 1 AS x")
    try:
        with pytest.raises(ValueError):
            register_table(spark, scratch, "t", "not_ours")
        assert spark.table("not_ours").columns == ["x"]
    finally:
        spark.sql("DROP TABLE not_ours")


def test_append_and_partitioned_write(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    write_table(df, scratch, "t")
    write_table(df, scratch, "t", mode="append")
    assert read_table(spark, scratch, "t").count() == 2
    fact = spark.createDataFrame(
        [("o1", "2026-01-05 08:00:00"), ("o2", None)], "order_id string, t string"
    ).select("order_id", F.to_timestamp("t").alias("created_at"))
    out = loads.write_fact_by_date(fact, scratch, "by_date")
    assert sorted((r.order_id, str(r.order_date)) for r in out.collect()) == [("o1", "2026-01-05"), ("o2", "None")]
    out = loads.write_fact_by_date(fact.where("order_id = 'o2'"), scratch, "by_date")
    assert [r.order_id for r in out.collect()] == ["o2"]


def test_json_lines_round_trip(spark, scratch):
    rows = [("0901", "", Decimal("1.123456789")), ("0901", "", Decimal("1.123456789")), ("x", None, Decimal("0"))]
    spec = TableSpec("t", (("A", "a"), ("B", "b"), ("C", "c")), frozenset({"c"}))
    df = spark.createDataFrame(rows, spec.schema)
    back = loads.json_lines_handoff(df, os.path.join(scratch, "jsonl"), spec)
    assert back.columns == ["a", "b", "c"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_starter_chain_and_its_checks(spark, scratch):
    """A table of literal rows (1 and NULL), a view of it filtered to id 1,
    and the uniqueness and not-null checks on both."""
    from pyspark.sql import functions as F

    from ridelake.operators import duplicate_values, null_rows
    from ridelake.sources import create_view, materialize_table

    rows = spark.range(1).select(F.lit(1).cast("long").alias("id")).unionAll(
        spark.range(1).select(F.lit(None).cast("long").alias("id"))
    )
    first = materialize_table(rows, scratch, "first_model")
    second = create_view(spark.table("first_model").where(F.col("id") == 1), "second_model")
    assert sorted(r.id for r in first.collect() if r.id is not None) == [1] and first.count() == 2
    assert [r.id for r in second.collect()] == [1]
    assert duplicate_values(first, "id").count() == 0
    assert null_rows(first.withColumn("row", F.col("id")), ["id"], ["row"]).count() == 1
    assert duplicate_values(second, "id").count() == 0
    assert null_rows(second, ["id"], ["id"]).count() == 0


def test_keyed_merges_do_not_depend_on_delivery(spark, scratch):
    """File by file, all at once, or a file delivered twice: same table."""
    import datetime

    t1, t2 = datetime.datetime(2026, 1, 9), datetime.datetime(2026, 1, 16)
    schema = "order_id string, status string, total_fee_display string, source_file string, source_row long, exported_at timestamp"
    # made-up export lines of two files
    lines = spark.createDataFrame(
        [
            ("1", "IN_PROCESS", "10", "a.csv", 1, t1),
            ("1.0", "COMPLETED", "10", "b.csv", 1, t2),
            (" 2", "CANCELLED", "20", "a.csv", 2, t1),
            (None, "COMPLETED", "5", "a.csv", 3, t1),
            ("3", "COMPLETED", "nan", "b.csv", 2, t2),
        ],
        schema,
    )
    by_file = os.path.join(scratch, "by_file")
    for name in ("a.csv", "b.csv", "a.csv"):
        loads.store_order_lines(lines.where(F.col("source_file") == name), by_file, "cur", name)
    at_once = os.path.join(scratch, "at_once")
    loads.store_order_lines(lines, at_once, "cur", "all")
    a = sorted(map(tuple, loads.current_orders(spark, by_file, "cur").collect()))
    b = sorted(map(tuple, loads.current_orders(spark, at_once, "cur").collect()))
    assert a == b
    assert [(r[0], r[3]) for r in a] == [("1", "COMPLETED"), ("2", "CANCELLED"), ("3", "COMPLETED")]
