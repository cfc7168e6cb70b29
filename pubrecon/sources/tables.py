"""Load the export tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame (Parquet column pruning and filter pushdown apply)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


class Tables:
    """The five tables of a reconciliation: raw rows of both exports, their files, institutions, review labels."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """The table as a DataFrame, read once per instance (the plan still scans it where used)."""
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @property
    def wos_records(self) -> DataFrame:
        return self.read("wos_records")

    @property
    def dim_records(self) -> DataFrame:
        return self.read("dim_records")

    @property
    def export_files(self) -> DataFrame:
        return self.read("export_files")

    @property
    def institutions(self) -> DataFrame:
        return self.read("institutions")

    @property
    def review_labels(self) -> DataFrame:
        return self.read("review_labels")


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Path for a file stream over ``<root>/<name>.parquet``: the folder itself, or a pattern matching the file."""
    path = os.path.join(root, f"{name}.parquet")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(p).isDirectory() else path + "*"
