"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pubrecon.session import work_dir


class Stage:
    """One run's folder of intermediate Parquet tables.

    A written table cuts the lineage: a lost executor costs a re-read, not a re-run. ``drop``
    deletes a table of this run once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self.made: dict[int, str] = {}

    def put(self, df: DataFrame) -> DataFrame:
        path = posixpath.join(self.folder, f"{len(self.made)}")
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(out)] = path
        self.made[-len(self.made)] = ""  # the next table gets a new name even after a drop
        return out

    def drop(self, df: DataFrame) -> None:
        path = self.made.pop(id(df), None)
        if path:
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
