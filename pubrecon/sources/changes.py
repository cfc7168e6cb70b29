"""Tables that outlive a run, kept as a log of changed rows in Parquet.

A job appends only the rows it has changed, as a partition numbered after the last one. The current
state is an ordinary grouped aggregate: each key's latest row, unless that one says the key is gone.
So a small change costs a small write, nothing is deleted, and appending the same rows again changes
nothing. One job at a time may write to a log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubrecon.session import ensure_checkpoint_dir

CHANGE, REMOVED = "change", "removed"
#: Tasks that may write one partition of a staged table side by side.
SPREAD = 4


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def matching(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``other`` (``left_anti``: do not occur); NULL equals NULL."""
    a, b = df.alias("a"), other.select(*keys).distinct().alias("b")
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    return a.join(b, condition, how)


def append_changes(path: str, rows: DataFrame, gone: DataFrame | None = None) -> None:
    """Add ``rows`` as the latest of their keys; ``gone`` holds the keys that no longer have a row."""
    spark = rows.sparkSession
    last = spark.read.parquet(path).agg(F.max(CHANGE)).first()[0] if path_exists(spark, path) else None
    rows = rows.withColumn(REMOVED, F.lit(False))
    if gone is not None:
        rows = rows.unionByName(gone.withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
    rows.withColumn(CHANGE, F.lit((last or 0) + 1)).write.mode("append").partitionBy(CHANGE).parquet(path)


def current_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The log's state: one row per key, the latest."""
    log = read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField(REMOVED, T.BooleanType()), T.StructField(CHANGE, T.IntegerType())]))
    values = [c for c in (*schema.fieldNames(), REMOVED) if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), CHANGE).alias("row"))
    return latest.where(~F.col(f"row.{REMOVED}")).select(*keys, "row.*").select(*schema.fieldNames())


def update_to(path: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make ``rows`` the state of the log by appending only what differs; returns the state read back."""
    now = current_rows(rows.sparkSession, path, rows.schema, keys)
    append_changes(path, rows.subtract(now), now.select(*keys).join(rows.select(*keys), list(keys), "left_anti"))
    return current_rows(rows.sparkSession, path, rows.schema, keys)


def append_new(rows: DataFrame, path: str, keys: Sequence[str], partitions: Sequence[str]) -> None:
    """Append the rows whose ``keys`` the table at ``path`` lacks; an earlier copy, or a replayed batch, adds nothing.

    The check reads the table's key columns only. Rows are spread by their keys within each partition,
    so that no task writes a large one alone.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    exists = path_exists(spark, path)
    if exists:
        have = spark.read.schema(rows.schema).parquet(path).join(rows.select(*partitions).distinct(), list(partitions), "left_semi")
        rows = rows.join(have.select(*keys), list(keys), "left_anti")
    # rows with equal keys meet where they are written, so they are moved once
    place = [*partitions, "spread"]
    rows = rows.withColumn("spread", F.pmod(F.xxhash64(*keys), F.lit(SPREAD))).repartition(*place).dropDuplicates([*keys, *(c for c in place if c not in keys)]).drop("spread")
    if exists:
        rows = rows.checkpoint()
    rows.write.mode("append").partitionBy(*partitions).parquet(path)
