"""Data-quality jobs over the export lines: audits, validation and checks.

They read the landed export lines as they arrived (raw text) and report on
them with single-pass aggregations; none gathers a table in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import (
    canonicalize,
    clean_amount,
    clean_text,
    fold_city,
    in_region,
    is_bad_amount,
    parse_raw_time,
    trim_unicode,
)
from ridelake.functions.text import clean_text_sql, is_null_token
from ridelake.operators import duplicate_values, keep_first, null_rows
from ridelake.plans.ingest import clean_lines
from ridelake.plans.kpis import money_difference, money_sum
from ridelake.plans.models import region_orders, with_parsed_times
from ridelake.specs import MONEY, ORDERS

LINE_KEY = ("source_file", "source_row")


def check_unique(lines: DataFrame, column: str = "order_id") -> DataFrame:
    """Raw values of ``column`` found on two or more lines (NULL ignored)."""
    return duplicate_values(lines, column, "lines").select(column, F.col("lines").cast("long"))


def check_not_null(lines: DataFrame, columns=("order_id", "status", "create_time", "pickup_city")) -> DataFrame:
    """One row per line and key column that is NULL ('' and 'nan' are not NULL)."""
    return null_rows(lines, columns, LINE_KEY)


def data_quality_summary(tables: dict[str, DataFrame], exclude=("source_file", "source_row", "exported_at")) -> DataFrame:
    """Per table and text column: lines, NULL cells, blanks after cleaning and
    values the cleaning changed; one aggregation pass per table."""
    parts = []
    for table, df in tables.items():
        cols = [c for c, t in df.dtypes if t == "string" and c not in exclude]
        # clean every column once, then count flags in one aggregation
        measures = []
        for i, c in enumerate(cols):
            raw = F.col(c)
            cleaned = F.col(f"_c{i}")
            measures += [
                F.count(F.when(raw.isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(cleaned == "", 1)).alias(f"{c}__blank"),
                F.count(F.when(raw.isNotNull() & (cleaned != raw), 1)).alias(f"{c}__changed"),
            ]
        # each value is trimmed once, in a projection of its own
        trimmed = df.select(*cols, *[trim_unicode(c).alias(f"_t{i}") for i, c in enumerate(cols)])
        with_clean = trimmed.select(*cols, *[F.expr(clean_text_sql(c, f"_t{i}")).alias(f"_c{i}") for i, c in enumerate(cols)])
        wide = with_clean.agg(F.count(F.lit(1)).alias("__lines"), *measures)
        per_col = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__null").alias("null_cells"),
                        F.col(f"{c}__blank").alias("blank_after_clean"),
                        F.col(f"{c}__changed").alias("changed_by_clean"),
                    )
                    for c in cols
                ]
            )
        ).alias("_c")
        parts.append(
            wide.select(F.lit(table).alias("table_name"), F.col("__lines").alias("lines"), per_col).select(
                "table_name",
                "_c.column_name",
                F.col("lines").cast("long").alias("lines"),
                F.col("_c.null_cells").cast("long").alias("null_cells"),
                F.col("_c.blank_after_clean").cast("long").alias("blank_after_clean"),
                F.col("_c.changed_by_clean").cast("long").alias("changed_by_clean"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """Export lines with ``reason``: the first rule a line breaks, NULL if none.

    Rules in order: ``missing_order_id`` (cleaned order number is ''),
    ``bad_create_time`` (request time does not parse), ``bad_amount`` (a
    present fee that is not a finite decimal).
    """
    reason = (
        F.when(clean_text("order_id") == "", F.lit("missing_order_id"))
        .when(parse_raw_time("create_time").isNull(), F.lit("bad_create_time"))
        .when(is_bad_amount("total_fee_display"), F.lit("bad_amount"))
    )
    return lines.withColumn("reason", reason)


def quarantine(lines: DataFrame) -> DataFrame:
    """The failing lines with their reason."""
    return validate_order_lines(lines).where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")


def passing_lines(lines: DataFrame) -> DataFrame:
    """The passing lines, cleaned as the loader cleans them."""
    ok = validate_order_lines(lines).where(F.col("reason").isNull())
    return clean_lines(ok, ORDERS)


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per export file, lines requested before the latest request time of
    earlier files (in ``exported_at`` then name order).

    A per-file summary (one row per file) carries the running maximum; only
    that small table is windowed.
    """
    parsed = lines.select("source_file", "exported_at", parse_raw_time("create_time").alias("created_at"))
    files = parsed.groupBy("source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count("created_at").alias("parsed_lines"),
        F.max("created_at").alias("_max"),
    )
    earlier = Window.orderBy("exported_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_watermark", F.max("_max").over(earlier))
    late = (
        parsed.join(files.select("source_file", "_watermark"), "source_file")
        .where(F.col("created_at") < F.col("_watermark"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("late_lines"), F.min("created_at").alias("_earliest"))
    )
    out = files.join(late, "source_file", "left")
    return out.select(
        "source_file",
        "exported_at",
        F.col("lines").cast("long").alias("lines"),
        F.col("parsed_lines").cast("long").alias("parsed_lines"),
        F.coalesce(F.col("late_lines"), F.lit(0)).cast("long").alias("late_lines"),
        (F.unix_seconds("_watermark") - F.unix_seconds("_earliest")).cast("long").alias("max_lateness_seconds"),
    )


def conflicting_duplicates(lines: DataFrame) -> DataFrame:
    """Orders exported on several lines that disagree on status or fee."""
    rows = lines.select(
        clean_text("order_id").alias("order_id"),
        clean_text("status").alias("status"),
        clean_amount("total_fee_display").alias("fee"),
        "source_file",
        "source_row",
        "exported_at",
    ).where(F.col("order_id") != "")
    agg = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("status").alias("statuses"),
        (F.min("fee") != F.max("fee")).alias("_fees_differ"),
        F.min_by("status", F.struct("source_file", "source_row")).alias("first_status"),
        F.max_by("status", F.struct("exported_at", "source_file", "source_row")).alias("latest_status"),
    )
    return agg.where((F.col("lines") >= 2) & ((F.col("statuses") > 1) | F.col("_fees_differ"))).select(
        "order_id",
        F.col("lines").cast("long").alias("lines"),
        F.col("statuses").cast("long").alias("statuses"),
        "first_status",
        "latest_status",
    )


def orphan_attributes(order_lines: DataFrame, attribute_lines: DataFrame) -> DataFrame:
    """Cleaned attribute order numbers that match no export order line."""
    attrs = (
        attribute_lines.select(clean_text("order_id").alias("order_id"))
        .where(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).cast("long").alias("attribute_lines"))
    )
    orders = order_lines.select(clean_text("order_id").alias("order_id"))
    return attrs.join(orders, "order_id", "left_anti")


def orders_missing_attributes(raw_orders: DataFrame, raw_attributes: DataFrame) -> DataFrame:
    """In-region orders with no attribute row of the same cleaned order number."""
    orders = with_parsed_times(region_orders(raw_orders))
    missing = orders.join(raw_attributes.select("order_id"), "order_id", "left_anti")
    return missing.select("order_id", "service_name", "status", "created_at")


def region_alias_audit(lines: DataFrame) -> DataFrame:
    """City spellings grouped by their accent- and case-free form, with the
    lines the region rule keeps and drops."""
    rows = lines.select(
        fold_city("pickup_city").alias("folded_city"),
        "pickup_city",
        in_region("pickup_city").cast("int").alias("_kept"),
    )
    agg = rows.groupBy("folded_city").agg(
        F.count_distinct("pickup_city").alias("spellings"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_kept").alias("kept_lines"),
    )
    return agg.select(
        "folded_city",
        F.col("spellings").cast("long").alias("spellings"),
        F.col("lines").cast("long").alias("lines"),
        F.col("kept_lines").cast("long").alias("kept_lines"),
        (F.col("lines") - F.col("kept_lines")).cast("long").alias("dropped_lines"),
    )


def canonicalize_region(raw_orders: DataFrame) -> DataFrame:
    """Each cleaned pickup city with its canonical label and line count."""
    agg = raw_orders.groupBy("pickup_city").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    return agg.select("pickup_city", canonicalize("pickup_city").alias("canonical_city"), "lines")


def load_reconciliation(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per export file, what the load kept and what it dropped as repeats.

    ``loaded`` is the raw orders table as written. A ValueError says so when its rows
    or its fees don't add up to what the files hold. ``defaulted_fees`` counts kept
    lines whose fee became 0 because the export has no readable number there.
    """
    fee = F.col("total_fee_display")
    rows = lines.select("order_id", "source_file", "source_row", clean_amount("total_fee_display").alias("fee"), (is_null_token(fee) | is_bad_amount(fee)).alias("defaulted"))
    every = rows.groupBy("source_file").agg(F.count("*").alias("lines"), money_sum(F.col("fee")).alias("_fee"))
    kept = keep_first(rows, ["order_id"], ["source_file", "source_row"]).groupBy("source_file").agg(
        F.count("*").alias("loaded_lines"), money_sum(F.col("fee")).alias("loaded_fee"), F.count_if("defaulted").alias("defaulted_fees")
    )
    kept_lines, kept_fee = F.coalesce("loaded_lines", F.lit(0)), F.coalesce("loaded_fee", F.lit(0)).cast(MONEY)
    report = every.join(kept, "source_file", "left").select(
        "source_file",
        "lines",
        kept_lines.cast("long").alias("loaded_lines"),
        (F.col("lines") - kept_lines).cast("long").alias("repeated_lines"),
        kept_fee.alias("loaded_fee"),
        money_difference(F.col("_fee"), kept_fee).alias("repeated_fee"),
        F.coalesce("defaulted_fees", F.lit(0)).cast("long").alias("defaulted_fees"),
    )
    want = report.agg(F.coalesce(F.sum("loaded_lines"), F.lit(0)), money_sum(F.col("loaded_fee"))).first()
    found = loaded.agg(F.count("*"), money_sum(F.col("total_fee_display"))).first()
    if tuple(want) != tuple(found):
        raise ValueError(f"the loaded table has {found[0]} rows and fees of {found[1]}; the export files give {want[0]} and {want[1]}")
    return report


def median_fees(fees: DataFrame, group: str, fee: str) -> DataFrame:
    """The exact median of each group, also of one that holds most rows.

    Equal fees are counted first. Then the counts of narrow ranges of fees tell in
    which range the middle lies, and only the fees of that range are put in order.
    """
    counts = fees.groupBy(group, fee).agg(F.count("*").alias("times"))
    counts = counts.withColumn("range", F.floor(F.log2(F.col(fee).cast("double")) * 256))
    upto = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counts.groupBy(group, "range").agg(F.sum("times").alias("in_range"))
    ranges = ranges.withColumn("until", F.sum("in_range").over(upto)).withColumn("all", F.sum("in_range").over(Window.partitionBy(group)))
    lower, upper = F.expr("(all + 1) div 2"), F.expr("all div 2 + 1")
    ranges = ranges.select("*", lower.alias("lower"), upper.alias("upper")).where("until >= lower and until - in_range < upper")

    within = Window.partitionBy(group, "range").orderBy(fee).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = counts.join(ranges, [group, "range"]).withColumn("last", F.col("until") - F.col("in_range") + F.sum("times").over(within))

    def at(place: str):
        return F.max(F.when(F.col(place).between(F.col("last") - F.col("times") + 1, F.col("last")), F.col(fee)))

    ends = middle.groupBy(group).agg(at("lower").alias("low"), at("upper").alias("high"))
    half = F.round(money_difference(F.col("high"), F.col("low")).try_cast("decimal(30,9)") * F.lit(Decimal("0.5")), 9)
    return ends.select(group, F.coalesce(money_difference(F.col("low"), -half.cast(MONEY)), "low").alias(f"median_{fee}"))


def fee_outliers(orders: DataFrame, factor: int = 20) -> DataFrame:
    """Orders whose fee is at least ``factor`` times the median fee of their service,
    or at most that part of it. Fees of 0 or less don't count."""
    rows = orders.where("total_fee_display > 0").select("order_id", "service_name", "total_fee_display")
    medians = median_fees(rows.select("service_name", F.col("total_fee_display").alias("fee")), "service_name", "fee")

    def times(c: str):
        """Exact; NULL, and so no outlier, where it would need over 38 digits."""
        return F.col(c).try_cast("decimal(33,9)") * F.lit(factor)

    problem = F.when(F.col("total_fee_display") >= times("median_fee"), "too_large").when(times("total_fee_display") <= F.col("median_fee"), "too_small")
    found = rows.join(medians, "service_name").withColumn("problem", problem).where("problem is not null")
    return found.select("order_id", "service_name", "total_fee_display", "median_fee", "problem")
