"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import run_dir


class Scratch:
    """A fresh folder under ``spark.checkpoint.dir`` for one run.

    A table written here cuts the lineage of what is computed from it and
    outlives the executors that wrote it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_dir(spark, purpose)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back from the written files."""
        path = f"{self.folder}/{name}"
        schema = df.schema
        df.write.mode("errorifexists").parquet(path)
        self._made.add(name)
        return self.spark.read.schema(schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        if name not in self._made:
            raise KeyError(name)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._made.discard(name)
