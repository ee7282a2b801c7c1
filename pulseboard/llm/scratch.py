"""Intermediate tables of one job run, kept in the cluster's shared folder.

A table written here cuts the lineage: a later stage, or a task retried after
an executor was lost, reads the files instead of computing everything again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import store_path


class Scratch:
    """A folder of its own for each run, under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = store_path(spark, "runs", f"{job}-{uuid.uuid4().hex}")
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the DataFrame that reads it back."""
        path = self.path(name)
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run saved and no longer needs."""
        if name in self._made:
            self._made.discard(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            path.getFileSystem(conf).delete(path, True)
