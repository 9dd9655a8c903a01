"""Entry points that run one job over a folder of landed export tables.

Each function takes a ``SparkSession`` and the folder holding the export
tables (``ride_orders``, ``order_attributes``, ``order_cancellations``,
``shift_registrations``, ``shifts``) and returns the
job's result as a DataFrame. The order fact and the daily KPIs replace their
tables under ``session.tables_dir``; other jobs that write tables put them in a
fresh folder under the cluster's shared folder (``spark.checkpoint.dir``). The
loaders read the landed export lines, which hold exactly the text of the CSV
export files together with each line's file name and position, so they give
the same tables as loading the CSV folders with
``plans.ingest.ingest_folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import functions, operators
from ridelake.plans import analytics, approx, behaviour, dashboard, ingest, kpis, loads, models, quality, reports, shifts
from ridelake.session import run_dir, tables_dir, use_utc
from ridelake.sources import create_view, exports, read_table, write_table
from ridelake.sources import materialize_table as materialize_table_as
from ridelake.specs import ORDERS


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The typed raw orders table: first line per raw order number, cleaned."""
    use_utc(spark)
    return ingest.raw_orders(exports.ride_orders(spark, folder))


def raw_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The typed raw attributes table: first line per raw order number, cleaned."""
    use_utc(spark)
    return ingest.raw_attributes(exports.order_attributes(spark, folder))


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """In-region orders joined to every attribute row of the same order."""
    return models.order_fact(raw_orders(spark, folder), raw_attributes(spark, folder))


def order_fact_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """In-region orders joined to the one best attribute row of the order."""
    attrs = models.staged_attributes(raw_attributes(spark, folder))
    return models.order_fact(raw_orders(spark, folder), attrs)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per date, city and service over the fact with fan-out."""
    return kpis.daily_kpis(order_fact(spark, folder))


def order_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the order fact table in full and return it."""
    root = tables_dir(spark)
    write_table(order_fact(spark, folder), root, loads.FACT_TABLE)
    return read_table(spark, root, loads.FACT_TABLE)


def order_fact_deduped_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the order fact table (one attribute row per order) and return it."""
    root = tables_dir(spark)
    write_table(order_fact_deduped(spark, folder), root, loads.FACT_TABLE)
    return read_table(spark, root, loads.FACT_TABLE)


def daily_kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the daily KPI table in full and return it."""
    root = tables_dir(spark)
    write_table(daily_kpis(spark, folder), root, loads.DAILY_KPI_TABLE)
    return read_table(spark, root, loads.DAILY_KPI_TABLE)


def daily_kpis_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per date, city and service over the deduplicated fact."""
    return kpis.daily_kpis(order_fact_deduped(spark, folder))


def daily_kpis_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per date and city, services together."""
    return kpis.daily_kpis_by_city(order_fact(spark, folder))


def daily_kpis_blank_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs where blank phones and driver ids are not counted."""
    return kpis.daily_kpis(order_fact(spark, folder), blank_as_null=True)


def _fact_d(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated fact the reports read."""
    return order_fact_deduped(spark, folder)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed order export lines, as exported."""
    use_utc(spark)
    return exports.ride_orders(spark, folder)


def _attribute_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed attribute export lines, as exported."""
    use_utc(spark)
    return exports.order_attributes(spark, folder)


# --- staged views ------------------------------------------------------------


def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The staged orders view (times parsed) over the raw orders."""
    return create_view(models.staged_orders(raw_orders(spark, folder)), "staged_orders")


def staged_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The staged attributes view: one best attribute row per order."""
    return create_view(models.staged_attributes(raw_attributes(spark, folder)), "staged_attributes")


def rank_within_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded attribute row numbered within its order, best cancellation detail first."""
    return models.ranked_attributes(raw_attributes(spark, folder))


def top_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One raw attribute line per raw order number: greatest cancel reason,
    ties to the latest export line."""
    return operators.top_row_per_key(
        _attribute_lines(spark, folder), ["order_id"], ["cancel_reason", "source_file", "source_row"]
    )


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first export line per raw order number, in file-name then line order."""
    return operators.keep_first(_lines(spark, folder), ["order_id"], ["source_file", "source_row"])


def dedupe_full_row(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute lines without an order number column, repeated rows dropped."""
    data = _attribute_lines(spark, folder).drop("order_id", "source_file", "source_row", "exported_at")
    return operators.drop_full_duplicates(data)


# --- scalar cleaning on every line ---------------------------------------------


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Fee and paid amounts of every line parsed leniently, next to their raw text."""
    return _lines(spark, folder).select(
        "source_file",
        "source_row",
        F.col("total_fee_display").alias("fee_text"),
        functions.clean_amount("total_fee_display").alias("fee"),
        F.col("total_pay_display").alias("pay_text"),
        functions.clean_amount("total_pay_display").alias("pay"),
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Key text fields of every line cleaned as the loader cleans them."""
    cols = ["order_id", "sap_id", "status", "pickup_city", "payment_method"]
    return _lines(spark, folder).select(
        "source_file", "source_row", *[functions.clean_text(c).alias(c) for c in cols]
    )


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Request, acceptance and completion times of every line parsed, with the order date."""
    out = _lines(spark, folder).select(
        "source_file",
        "source_row",
        functions.parse_raw_time("create_time").alias("created_at"),
        functions.parse_raw_time("order_time").alias("ordered_at"),
        functions.parse_raw_time("completed_time").alias("completed_at"),
    )
    return out.withColumn("order_date", F.to_date("created_at"))


def canonicalize_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned pickup-city spelling with its canonical label and line count."""
    return quality.canonicalize_region(raw_orders(spark, folder))


def region_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines whose raw pickup city lies in the service region."""
    return _lines(spark, folder).where(functions.in_region("pickup_city")).select(
        "source_file", "source_row", "pickup_city"
    )


def equality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines whose raw status is exactly COMPLETED."""
    return _lines(spark, folder).where(F.col("status") == "COMPLETED").select("source_file", "source_row", "status")


def enrich_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order line left-joined to all raw attribute lines of the same
    raw order number (NULL matches nothing)."""
    o = _lines(spark, folder).select(
        "order_id", F.col("source_file").alias("o_source_file"), F.col("source_row").alias("o_source_row")
    )
    a = _attribute_lines(spark, folder).select(
        "order_id",
        F.col("source_file").alias("a_source_file"),
        F.col("source_row").alias("a_source_row"),
        "platform",
    )
    # lines without an order number match nothing, so they need no shuffle
    joined = o.where(F.col("order_id").isNotNull()).join(a, "order_id", "left")
    joined = joined.unionByName(o.where(F.col("order_id").isNull()), allowMissingColumns=True)
    return joined.select("o_source_file", "o_source_row", "a_source_file", "a_source_row", "platform")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order numbers of both export tables stacked, repeats and NULLs kept."""
    o = _lines(spark, folder).select("order_id", F.lit("orders").alias("origin"))
    a = _attribute_lines(spark, folder).select("order_id", F.lit("attributes").alias("origin"))
    return o.unionAll(a)


# --- KPI families ----------------------------------------------------------------


def kpi_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and completed trips per date and service."""
    return reports.kpi_order_counts(_fact_d(spark, folder))


def kpi_status_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Completed and cancelled shares of requests per date and service."""
    return reports.kpi_status_rates(_fact_d(spark, folder))


def kpi_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with a completed order per date and service."""
    return reports.kpi_unique_customers(_fact_d(spark, folder))


def kpi_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """GMV per date and service with and without attribute fan-out."""
    return reports.kpi_gmv(order_fact(spark, folder), _fact_d(spark, folder))


def kpi_trips_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Completed trips per completing driver, per date and service."""
    return reports.kpi_trips_per_driver(_fact_d(spark, folder))


def kpi_aov(spark: SparkSession, folder: str) -> DataFrame:
    """Average completed order value per date and service, over fan-out fact rows."""
    return reports.kpi_aov(order_fact(spark, folder))


def compact_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily GMV with its compact K/M/B dashboard label."""
    return reports.compact_amounts(daily_kpis_deduped(spark, folder))


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """GMV, discount amount and net revenue per date and service."""
    return reports.revenue_summary(_fact_d(spark, folder))


def ucr_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requesting customers who completed an order, with the cancel rate."""
    return reports.ucr_rate(_fact_d(spark, folder))


def cancel_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled orders per reason and cancelling party with their share."""
    return reports.cancel_reasons(_fact_d(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Completed transactions per payment method with share and GMV."""
    return reports.payment_mix(_fact_d(spark, folder))


def platform_share(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per booking platform with their share."""
    return reports.platform_share(_fact_d(spark, folder))


def cancel_by_party_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations per request hour and party with the share within the hour."""
    return reports.cancel_by_party_hour(_fact_d(spark, folder))


def gmv_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, completed trips and GMV per request hour."""
    return reports.gmv_by_hour(_fact_d(spark, folder))


def hourly_demand_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, completed trips and GMV per weekday and hour."""
    return reports.hourly_demand_grid(_fact_d(spark, folder))


def shift_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, completed trips, active drivers and GMV per driver shift."""
    return reports.shift_allocation(_fact_d(spark, folder), exports.shifts(spark, folder))


def sliced_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPIs per service recomputed on the morning and evening peak hours."""
    return reports.sliced_kpis(_fact_d(spark, folder))


def period_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly KPIs per service, each recomputed."""
    return reports.period_kpis(_fact_d(spark, folder))


def kpi_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs per date and service with date, service and grand-total subtotals."""
    return reports.kpi_grouping_sets(_fact_d(spark, folder))


def peak_hour_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's highest-GMV hour and its share of the day."""
    return reports.peak_hour_per_day(_fact_d(spark, folder))


def kpi_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily GMV per service with previous day, change and 7-day average."""
    return reports.kpi_day_over_day(daily_kpis_deduped(spark, folder))


def driver_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and day: assigned, completed and cancelled orders, GMV, first and last request."""
    return reports.driver_daily_performance(_fact_d(spark, folder))


def top_drivers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten drivers with the most completed trips per month."""
    return reports.top_drivers_monthly(_fact_d(spark, folder))


def trips_per_driver_day(spark: SparkSession, folder: str) -> DataFrame:
    """Completed trips per active driver-day, per month and service."""
    return reports.trips_per_driver_day(_fact_d(spark, folder))


def driver_work_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's requests split into sessions separated by more than an hour."""
    return reports.driver_work_sessions(_fact_d(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer phone: requests, outcomes, spend, services, first and last request."""
    return reports.customer_summary(_fact_d(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention cohorts by month of first completed order."""
    return reports.customer_cohorts(_fact_d(spark, folder))


def discount_tip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion and tip amounts per payment method and platform."""
    return reports.discount_tip_summary(_fact_d(spark, folder))


def trip_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Completed trip duration statistics per service, in minutes."""
    return reports.trip_duration_stats(_fact_d(spark, folder))


def compact_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly GMV and net revenue per service with compact labels."""
    return reports.compact_kpi_report(_fact_d(spark, folder))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant store over all cities: orders, completions, GMV, cancel rate."""
    return reports.store_performance(raw_orders(spark, folder))


# --- data quality -------------------------------------------------------------------


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order numbers found on two or more export lines."""
    return quality.check_unique(_lines(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines missing an order number, status, request time or city."""
    return quality.check_not_null(_lines(spark, folder))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export column: lines, NULL cells, blanks after cleaning, values cleaning changed."""
    return quality.data_quality_summary(
        {"ride_orders": _lines(spark, folder), "order_attributes": _attribute_lines(spark, folder)}
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file, lines requested before the latest request time of earlier files."""
    return quality.late_arrivals(_lines(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders exported on several lines that disagree on status or fee."""
    return quality.conflicting_duplicates(_lines(spark, folder))


def orphan_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute order numbers that match no export order line."""
    return quality.orphan_attributes(_lines(spark, folder), _attribute_lines(spark, folder))


def orders_missing_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """In-region orders without any attribute row."""
    return quality.orders_missing_attributes(raw_orders(spark, folder), raw_attributes(spark, folder))


def region_alias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """City spellings grouped by an accent- and case-free form, kept and dropped lines."""
    return quality.region_alias_audit(_lines(spark, folder))


# --- approximate, sampled and model-based ----------------------------------------------


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct completed customers per date and service (HLL sketch)."""
    return approx.approx_daily_unique_customers(_fact_d(spark, folder))


def approx_fee_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed fees per service."""
    return approx.approx_fee_quantiles(_fact_d(spark, folder))


def approx_top_pickup_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup addresses on at least one percent of order lines."""
    return approx.approx_top_pickup_addresses(raw_orders(spark, folder))


def sampled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one-percent sample of the deduplicated fact."""
    return approx.sampled_orders(_fact_d(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored on recency, frequency and spend and assigned a segment."""
    return analytics.customer_segments(_fact_d(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly requests per service forecast from the raw orders of every city.

    The history ends with the newest export; a day is added as export times are in UTC.
    """
    orders = models.with_parsed_times(raw_orders(spark, folder))
    newest = _lines(spark, folder).agg(F.date_add(F.max("exported_at"), 1)).first()[0]
    return analytics.demand_forecast(orders, until=newest)


def cancel_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation probability per order from a model trained on earlier orders."""
    return analytics.cancel_risk_model(_fact_d(spark, folder))


# --- table-writing jobs (tables go to a fresh folder under the shared folder) ----------


def jsonl_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders handed over as JSON Lines and read back with the schema."""
    path = run_dir(spark, "jsonl-handoff")
    return loads.json_lines_handoff(raw_orders(spark, folder), path)


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated order fact stored as a catalog table and read by name."""
    return materialize_table_as(_fact_d(spark, folder), run_dir(spark, "fact-table"), "order_fact_table")


def materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders as a view over the raw orders table."""
    root = run_dir(spark, "materialize-view")
    write_table(raw_orders(spark, folder), root, ORDERS.name)
    return loads.completed_orders_view(spark, root)


def load_overwrite_append(spark: SparkSession, folder: str) -> DataFrame:
    """Orders loaded file by file: the first file replaces the table, the rest append."""
    return loads.load_file_by_file(_lines(spark, folder), run_dir(spark, "file-by-file"))


def partitioned_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated fact written partitioned by order date and read back."""
    return loads.write_fact_by_date(_fact_d(spark, folder), run_dir(spark, "fact-by-date"))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validated load: passing lines to the raw table, failing lines with a reason to quarantine."""
    return loads.load_with_quarantine(_lines(spark, folder), run_dir(spark, "validated-load"))


def acceptance_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, accepted and completed orders per date and service, with time to accept."""
    return reports.acceptance_funnel(_fact_d(spark, folder))


def driver_contract_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Completed trips, drivers and GMV per month and driver contract type."""
    return reports.driver_contract_mix(_fact_d(spark, folder))


# --- driver supply and customer behaviour -----------------------------------------------


def registrations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per driver, date and shift signed up for, with the shift's times."""
    use_utc(spark)
    lines = exports.shift_registrations(spark, folder)
    return shifts.registrations(shifts.checked_registrations(lines, exports.shifts(spark, folder)))


def driver_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each driver's registered time spent on a trip, for each shift."""
    return shifts.driver_utilization(registrations(spark, folder), raw_orders(spark, folder))


def supply_demand_by_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Registered drivers and hours against requests, for every date and shift."""
    return shifts.supply_demand_by_shift(registrations(spark, folder), raw_orders(spark, folder), exports.shifts(spark, folder))


def shift_staffing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers that each shift of the coming week needs."""
    return shifts.shift_staffing_plan(registrations(spark, folder), raw_orders(spark, folder), exports.shifts(spark, folder))


def payment_switching(spark: SparkSession, folder: str) -> DataFrame:
    """How customers change payment method from one completed order to the next."""
    return behaviour.payment_switching(_fact_d(spark, folder))


def repeat_rate_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers who complete a second order within a week of their first."""
    return behaviour.repeat_rate_by_platform(_fact_d(spark, folder))


def cancellation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Time from request to acceptance and to cancellation, by reason and party."""
    return behaviour.cancellation_funnel(_fact_d(spark, folder), exports.order_cancellations(spark, folder))


def fee_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose loaded fee is far from the usual one of their service."""
    return quality.fee_outliers(raw_orders(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the orders table and account for every line and fee of each file."""
    root = run_dir(spark, "reconciled-load")
    write_table(raw_orders(spark, folder), root, ORDERS.name)
    return quality.load_reconciliation(_lines(spark, folder), read_table(spark, root, ORDERS.name))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order fact once and replace every table of the dashboard from it."""
    return dashboard.refresh_dashboard(spark, tables_dir(spark), order_fact_deduped(spark, folder), exports.shifts(spark, folder))
