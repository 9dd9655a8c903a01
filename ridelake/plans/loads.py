"""Table-writing jobs: full refresh, incremental and merge loads, hand-offs.

Tables live under a root folder shared by the cluster (see
``sources.tables``). Every full write replaces its table in one step, so a
job that dies half-way leaves the previous table readable and a rerun
produces exactly one copy of every row.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import clean_text, parse_export_time, parse_raw_time
from ridelake.operators import keep_first, keep_last, top_row_per_key
from ridelake.plans import ingest, kpis, models, quality
from ridelake.session import use_utc
from ridelake.sources import (
    create_table_view,
    read_json_lines,
    read_table,
    table_exists,
    write_json_lines,
    write_table,
)
from ridelake.specs import ATTRIBUTES, ORDERS, TableSpec

FACT_TABLE = "order_fact"
DAILY_KPI_TABLE = "daily_kpis"


def full_refresh(spark: SparkSession, orders_folder: str, attributes_folder: str, root: str) -> DataFrame:
    """Load both export folders, rebuild the order fact and the daily KPIs.

    A folder without CSV files leaves its raw table as it was; one never loaded
    counts as empty. Each table is
    replaced whole; the KPIs are computed from the fact table as written.
    Returns the daily KPI table as written.
    """
    use_utc(spark)
    ingest.ingest_folder(spark, orders_folder, root, ORDERS)
    ingest.ingest_folder(spark, attributes_folder, root, ATTRIBUTES)
    orders, attributes = (
        read_table(spark, root, spec.name) if table_exists(spark, root, spec.name) else spark.createDataFrame([], spec.schema)
        for spec in (ORDERS, ATTRIBUTES)
    )
    fact = models.order_fact(orders, attributes)
    write_table(fact, root, FACT_TABLE)
    write_table(kpis.daily_kpis(read_table(spark, root, FACT_TABLE)), root, DAILY_KPI_TABLE)
    return read_table(spark, root, DAILY_KPI_TABLE)


def write_fact_by_date(fact: DataFrame, root: str, name: str = "order_fact_by_date") -> DataFrame:
    """Write the fact partitioned by ``order_date`` (NULL dates in their own
    partition); a rewrite replaces every partition. Rows are dealt by date first,
    so a date gets a few files rather than one from each task. Returns the table
    read back whole."""
    spark = fact.sparkSession
    dated = models.with_order_date(fact).hint("rebalance", "order_date")
    write_table(dated, root, name, partition_by=["order_date"])
    return read_table(spark, root, name).withColumn("order_date", F.col("order_date").cast("date"))


def completed_orders_view(spark: SparkSession, root: str, view: str = "completed_orders") -> DataFrame:
    """A stored-nothing view of the completed rows of the raw orders table; it
    reads the table's current files each time, so reloads show through."""
    return create_table_view(spark, root, ORDERS.name, view, where="status = 'COMPLETED'")


def json_lines_handoff(df: DataFrame, path: str, spec: TableSpec = ORDERS) -> DataFrame:
    """Write rows as JSON Lines and read them back with the spec's schema."""
    write_json_lines(df, path)
    return read_json_lines(df.sparkSession, path, spec.schema)


def load_file_by_file(lines: DataFrame, root: str, spec: TableSpec = ORDERS) -> DataFrame:
    """Load each export file on its own (deduplicated within the file only):
    the first file replaces the table, the other files are appended.

    All later files go in one append job, so the number of jobs does not grow
    with the number of files. Rerunning replaces the table again.
    """
    spark = lines.sparkSession
    first_file = lines.agg(F.min("source_file")).first()[0]
    per_file = keep_first(lines, ["source_file", spec.key_column], ["source_row"])
    is_first = F.col("source_file") == F.lit(first_file)
    write_table(ingest.load_lines(per_file.where(is_first), spec, dedupe=False), root, spec.name)
    write_table(ingest.load_lines(per_file.where(~is_first), spec, dedupe=False), root, spec.name, mode="append")
    return read_table(spark, root, spec.name)


# --- keyed merges ---------------------------------------------------------------------

LATEST = ("exported_at", "source_file", "source_row")


def merge_latest_orders(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge cleaned order lines into a current-orders table keyed by cleaned
    order number: the latest export wins (then file name, then line).

    ``current`` is a previous result (with its line columns) or None. The
    merge is associative and idempotent, so merging file by file, all at
    once, or a file twice gives the same table.
    """
    rows = ingest.clean_lines(lines, ORDERS).where(F.col("order_id") != "")
    if current is not None:
        rows = current.unionByName(rows)
    return keep_last(rows, ["order_id"], list(LATEST))


def merge_best_attributes(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge cleaned attribute lines into a table with one row per cleaned
    order number, keeping the row with the best cancellation detail."""
    rows = ingest.clean_lines(lines, ATTRIBUTES, keep=())
    if current is not None:
        rows = current.unionByName(rows)
    return top_row_per_key(rows, ["order_id"], models.ATTRIBUTE_PREFERENCE)


def merge_into_table(root: str, name: str, merged: DataFrame) -> DataFrame:
    """Replace table ``name`` with a merge result in one step."""
    write_table(merged, root, name)
    return read_table(merged.sparkSession, root, name)


# A keyed table kept as a change log: every delivery is stored as its own
# partition, and the keyed rows are resolved when the table is read. Storing a
# delivery costs in proportion to the delivery, not to the table; storing the
# same delivery again replaces its partition, so it changes nothing.

CHANGE_COLUMN = "_delivery"


def _changes_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/changes"


def store_changes(rows: DataFrame, root: str, name: str, delivery: str) -> None:
    """Store one delivery's rows of keyed table ``name``."""
    (
        rows.withColumn(CHANGE_COLUMN, F.lit(delivery))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(CHANGE_COLUMN)
        .parquet(_changes_path(root, name))
    )


def _dealt(lines: DataFrame) -> DataFrame:
    """The lines of a delivery dealt out to all cores, as one file may come as one
    split and cleaning takes most of the time."""
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)


def store_order_lines(lines: DataFrame, root: str, name: str, delivery: str) -> None:
    """Merge one export file (or batch) of order lines into the current-orders
    table: cleaned lines with a non-blank order number."""
    rows = ingest.clean_lines(_dealt(lines), ORDERS).where(F.col("order_id") != "")
    store_changes(keep_last(rows, ["order_id"], list(LATEST)), root, name, delivery)


def current_orders(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One row per cleaned order number: its latest export line."""
    changes = spark.read.parquet(_changes_path(root, name)).drop(CHANGE_COLUMN)
    return keep_last(changes, ["order_id"], list(LATEST)).select(*ORDERS.columns, "exported_at")


def store_attribute_lines(lines: DataFrame, root: str, name: str, delivery: str) -> None:
    """Merge one export file (or batch) of attribute lines into the keyed
    attribute table."""
    rows = ingest.clean_lines(_dealt(lines), ATTRIBUTES, keep=())
    store_changes(top_row_per_key(rows, ["order_id"], models.ATTRIBUTE_PREFERENCE), root, name, delivery)


def current_attributes(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One row per cleaned order number: its best attribute row so far."""
    changes = spark.read.parquet(_changes_path(root, name)).drop(CHANGE_COLUMN)
    return top_row_per_key(changes, ["order_id"], models.ATTRIBUTE_PREFERENCE).select(*ATTRIBUTES.columns)


# --- incremental daily KPIs ------------------------------------------------------------

ORDER_LINES = "order_lines"
ATTRIBUTE_LINES = "attribute_lines"
BATCH_COLUMN = "_batch"


def touched_dates(new_order_lines: DataFrame, order_lines: DataFrame, new_attribute_lines: DataFrame) -> list[datetime.date | None]:
    """Request dates whose KPIs new lines can change (None for lines without one): those
    of all lines of the new lines' orders, as a new line may take the place of one on
    another date, and of all lines of orders named by new attribute lines. The list is
    bounded by the calendar."""
    lines = order_lines.select(F.col("order_id").alias("raw_id"), clean_text("order_id").alias("order_id"), "create_time")
    named = new_order_lines.select(F.col("order_id").alias("named")).distinct()
    described = new_attribute_lines.select(clean_text("order_id").alias("order_id")).distinct()
    touched = lines.join(named, F.col("raw_id").eqNullSafe(F.col("named")), "left_semi").select("create_time")
    touched = touched.unionByName(lines.join(described, "order_id", "left_semi").select("create_time"))
    return [r[0] for r in touched.select(F.to_date(parse_raw_time("create_time"))).distinct().collect()]


def _batches_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/batches"


def _write_batch_lines(lines: DataFrame, root: str, name: str, batch_id: str) -> None:
    """Store a batch of lines under its own partition; a replayed batch
    replaces its partition instead of adding the lines twice."""
    (
        lines.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(_batches_path(root, name))
    )


def update_daily_kpis(
    spark: SparkSession,
    root: str,
    new_order_lines: DataFrame,
    new_attribute_lines: DataFrame,
    batch_id: str,
) -> DataFrame:
    """Add a batch of export lines and recompute only the touched dates.

    The new lines are stored under ``batch_id`` in the line tables (running
    a batch again replaces its lines); the KPI rows of touched dates are
    recomputed from all lines so far (deduplicated fact) and the KPI table is
    replaced in one step with those rows plus the untouched rows. Returns the
    KPI table.
    """
    use_utc(spark)
    _write_batch_lines(new_order_lines, root, ORDER_LINES, batch_id)
    _write_batch_lines(new_attribute_lines, root, ATTRIBUTE_LINES, batch_id)
    order_lines, attribute_lines = (
        # the schema is given as a first batch without lines leaves no file to infer it from
        spark.read.schema(lines.withColumn(BATCH_COLUMN, F.lit(batch_id)).schema).parquet(_batches_path(root, name)).drop(BATCH_COLUMN)
        for name, lines in ((ORDER_LINES, new_order_lines), (ATTRIBUTE_LINES, new_attribute_lines))
    )
    dates = touched_dates(new_order_lines, order_lines, new_attribute_lines)
    touched = F.coalesce(F.col("order_date").isin([d for d in dates if d is not None]), F.lit(None in dates))
    # Orders are cut down to the touched dates before they meet their attributes.
    orders = ingest.raw_orders(order_lines).withColumn("order_date", F.to_date(parse_export_time("create_time"))).where(touched)
    attrs = models.staged_attributes(ingest.raw_attributes(attribute_lines))
    fresh = kpis.daily_kpis(models.order_fact(orders, attrs))
    if table_exists(spark, root, DAILY_KPI_TABLE):
        fresh = read_table(spark, root, DAILY_KPI_TABLE).where(~touched).unionByName(fresh)
    write_table(fresh, root, DAILY_KPI_TABLE)
    return read_table(spark, root, DAILY_KPI_TABLE)


# --- validated load ----------------------------------------------------------------------

QUARANTINE_TABLE = "orders_quarantine"


def load_with_quarantine(lines: DataFrame, root: str) -> DataFrame:
    """Write passing lines (cleaned) to the raw orders table and failing lines
    with the first rule they break to the quarantine table; every line goes
    to exactly one of them. Returns the quarantine table."""
    spark = lines.sparkSession
    write_table(quality.passing_lines(lines).select(*ORDERS.columns), root, ORDERS.name)
    write_table(quality.quarantine(lines), root, QUARANTINE_TABLE)
    return read_table(spark, root, QUARANTINE_TABLE)
