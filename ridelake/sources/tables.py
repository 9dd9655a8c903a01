"""Table sinks and sources: Parquet tables under a shared root folder.

Every full write of a table ``name`` under ``root`` makes a version of its own,
``root/name/versions/_version=<version>``. The version counts from the moment its
name stands in the list ``root/name/commits``, which one small file adds to. So a
reader sees the previous rows or the new rows, never a mix; one that began before
a replacement still finishes; and a write stopped half-way leaves the table as it
was. Pruning old versions is left to the retention policy of the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.sources import files

#: Property of catalog tables that this library registered.
_OWN = "ridelake.registered"


def _folder(root: str, name: str, part: str) -> str:
    return f"{root.rstrip('/')}/{name}/{part}"


def _latest(spark: SparkSession, root: str, name: str) -> str | None:
    """The version that counts, or None if the table was never written."""
    commits = _folder(root, name, "commits")
    if not files.exists(spark, commits):
        return None
    return spark.read.schema("value string").text(commits).agg(F.max("value")).first()[0]


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder of the table's latest version."""
    version = _latest(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no table {name!r} under {root}")
    return _folder(root, name, f"versions/_version={version}")


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return _latest(spark, root, name) is not None


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as table ``name``; ``overwrite`` replaces it in one step.

    ``append`` adds the rows to the latest version through Spark's commit
    protocol, which publishes the new files only when the whole job succeeds.
    Returns the folder written to.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    latest = _latest(spark, root, name)
    adds = mode == "append" and latest is not None
    number = int(latest[1:11]) + 1 if latest else 1
    version = latest if adds else f"v{number:010d}-{uuid.uuid4().hex}"
    path = _folder(root, name, f"versions/_version={version}")
    writer = df.write.mode("append" if adds else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if not adds:
        commit = spark.range(1).coalesce(1).select(F.lit(version).alias("value"))
        commit.write.mode("append").text(_folder(root, name, "commits"))
    return path


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name``; partition columns come back as columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, root, name))


def register_table(spark: SparkSession, root: str, name: str, table: str | None = None) -> DataFrame:
    """Register the table's latest version in the session catalog under a
    name, so SQL and ``spark.table`` can read it by name; returns it.

    A catalog table of that name is replaced only if this function made it; any
    other one is an error.
    """
    table = table or name
    path = table_path(spark, root, name).replace("'", "\\'")
    if spark.catalog.tableExists(f"`{table}`"):
        properties = {r.key for r in spark.sql(f"SHOW TBLPROPERTIES `{table}`").collect()}
        if _OWN not in properties:
            raise ValueError(f"the catalog has another table {table!r}")
        spark.sql(f"DROP TABLE `{table}`")  # its files stay, as it has a location of its own
    spark.sql(f"CREATE TABLE `{table}` USING parquet LOCATION '{path}' TBLPROPERTIES ('{_OWN}' = 'true')")
    return spark.table(table)


def materialize_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing it in one step) and read it
    back through the catalog by name."""
    write_table(df, root, name)
    spark = df.sparkSession
    register_table(spark, root, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view: a stored-nothing definition that is
    re-evaluated on every read, so it reflects the latest table contents."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_table_view(spark: SparkSession, root: str, name: str, view: str, where: str | None = None) -> DataFrame:
    """A SQL view over the latest version of a table, optionally filtered.

    The view looks up the version on every read, so a reload of the table shows
    through without redefining the view; other versions are pruned as partitions.
    """
    versions, commits = (_folder(root, name, part).replace("`", "``") for part in ("versions", "commits"))
    sql = f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS SELECT * EXCEPT (_version) FROM parquet.`{versions}`"
    sql += f" WHERE _version = (SELECT max(value) FROM text.`{commits}`)"
    if where:
        sql += f" AND ({where})"
    spark.sql(sql)
    return spark.table(view)


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write rows as JSON Lines files, one object per row.

    NULL fields are written as ``null`` so they stay apart from ''.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema and no type inference."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
