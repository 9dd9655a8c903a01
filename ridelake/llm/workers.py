"""Lets Python workers import this package."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def share_package(spark: SparkSession) -> None:
    """Name the folder that holds the package to the Python workers.

    Workers on machines where the package is installed, or where it was sent
    along with ``--py-files``, don't need this; those that share the driver's
    file system then find it wherever the driver was started.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])
