"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Export times carry no zone; the jobs read them as UTC wall-clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Written tables and lineage cuts go there, never to a machine-local
    temporary folder, so they survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return d.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ridelake/{purpose}-{uuid.uuid4().hex[:12]}"


def tables_dir(spark: SparkSession) -> str:
    """The root of the tables that the jobs keep: the session's
    ``ridelake.tables.root``, or a fixed folder under the shared folder."""
    return spark.conf.get("ridelake.tables.root", None) or f"{shared_dir(spark)}/ridelake/tables"
