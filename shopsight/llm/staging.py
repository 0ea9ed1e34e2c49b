"""Intermediate tables in the cluster's shared folder.

Iterative operators write each step there and read it back.  That cuts the plan's
lineage, and the rows outlive any executor.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from shopsight.session import scratch_path


class Stages:
    """Writes tables under ``spark.checkpoint.dir`` and removes those no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.written = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` once and return a reader of the stored rows."""
        self.written += 1
        path = f"{self.root}/{self.written}"
        df.write.parquet(path)
        # Spark removes a finished step's shuffle files once the driver has collected its garbage.
        gc.collect()
        self.spark._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_older(self, keep: int = 1) -> None:
        """Delete this object's own tables, all but the last ``keep`` ones."""
        jvm = self.spark._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for n in range(1, self.written - keep + 1):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{n}")
            path.getFileSystem(conf).delete(path, True)
