"""Readers of the landed export tables.

The export tables hold the CSV export lines as they arrived: every business
field is text, plus ``source_file``, ``source_row`` and ``exported_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS_TABLE = "ride_orders"
ATTRIBUTES_TABLE = "order_attributes"
SHIFTS_TABLE = "shifts"
REGISTRATIONS_TABLE = "shift_registrations"
CANCELLATIONS_TABLE = "order_cancellations"


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landed export table (a Parquet folder or file) from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def ride_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, ORDERS_TABLE)


def order_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, ATTRIBUTES_TABLE)


def shifts(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, SHIFTS_TABLE)


def shift_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, REGISTRATIONS_TABLE)


def order_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, CANCELLATIONS_TABLE)
