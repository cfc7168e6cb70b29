"""Restartable ingest of export files and the WoS master table of re-exported records.

Pending files are staged in batches, in exported_at then export_id order. Each
attempt at a batch appends its rows as a partition of its own
(``batch=<n>/attempt=<id>``); Spark's commit protocol publishes them only when
all tasks have succeeded, so a lost executor or a stop mid-batch leaves no
partial file. A file enters the ledger, with its batch and attempt, only after
its rows are committed; a restart skips ledgered files, and reads see only rows
whose (file, batch, attempt) the ledger holds, so an abandoned attempt is never
read and nothing has to be deleted. Each batch is one pass over the record tables
(with row-group pruning on export_id when the source is laid out by file),
and writes one partition however many files it holds.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubrecon.schema import PRIMARY, PRIMARY_COLUMNS, SECONDARY
from pubrecon.session import ensure_checkpoint_dir
from pubrecon.sources.changes import path_exists, read_or_empty
from pubrecon.sources.ingest import CLEAN_SCHEMAS, attach_files, clean_records

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("database", T.StringType()),
        T.StructField("rows_staged", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]
)
#: What counting a batch's rows reads of the staged tables.
STAGED_KEYS = T.StructType([T.StructField("export_id", T.LongType()), T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
#: Files staged per pass over the record tables; the list of their ids is broadcast.
BATCH_FILES = 100_000


class ExportIngest:
    """Stage export files batch by batch into ``store``, resuming where a previous run stopped."""

    def __init__(self, spark: SparkSession, store: str, batch_files: int = BATCH_FILES):
        self.spark = spark
        self.store = store
        self.batch_files = batch_files

    def path(self, database: str) -> str:
        return posixpath.join(self.store, "staged_wos" if database == PRIMARY else "staged_dimensions")

    @property
    def ledger_path(self) -> str:
        return posixpath.join(self.store, "ledger")

    def ledger(self) -> DataFrame:
        """Completed files (a ledger row written twice by a retried job counts once)."""
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).dropDuplicates(["export_id"])

    def staged(self, database: str, export_files: DataFrame) -> DataFrame:
        """Committed staged rows: those of (file, batch) pairs the ledger holds.

        File ranks follow ``export_files`` as it is now, so a file staged late but
        exported early takes its place among the others.
        """
        schema = CLEAN_SCHEMAS[database]
        p = self.path(database)
        if not path_exists(self.spark, p):
            return attach_files(self.spark.createDataFrame([], schema), export_files, database)
        extra = [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
        rows = self.spark.read.schema(T.StructType([*schema.fields, *extra])).parquet(p)
        done = self.ledger().select("export_id", "batch", "attempt")
        rows = rows.join(done, ["export_id", "batch", "attempt"], "left_semi")
        return attach_files(rows, export_files, database)

    def next_batch(self) -> int:
        """Number of the next batch: one more than the highest ledgered one."""
        top = self.ledger().agg(F.max("batch")).first()[0]
        return 1 if top is None else int(top) + 1

    def pending(self, export_files: DataFrame) -> DataFrame:
        """The next files not yet in the ledger, at most ``batch_files``, by exported_at then export_id."""
        todo = export_files.join(self.ledger().select("export_id"), "export_id", "left_anti")
        return todo.orderBy("exported_at", "export_id").select("export_id", "database").limit(self.batch_files)

    def _stage(self, database: str, files: DataFrame, records: DataFrame, batch: int, attempt: str) -> DataFrame:
        """Append the rows of ``files`` as partition (``batch``, ``attempt``); returns their per-file counts."""
        rows = records.join(F.broadcast(files.where(F.col("database") == database).select("export_id")), "export_id", "left_semi")
        (
            clean_records(rows, database).withColumn("batch", F.lit(batch).cast("long"))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("batch", "attempt")
            .parquet(self.path(database))
        )
        own = (F.col("batch") == batch) & (F.col("attempt") == attempt)
        written = read_or_empty(self.spark, self.path(database), STAGED_KEYS).where(own)
        return written.groupBy("export_id").agg(F.count(F.lit(1)).alias("rows_staged"))

    def run(
        self,
        wos_records: DataFrame,
        dim_records: DataFrame,
        export_files: DataFrame,
        max_batches: int | None = None,
    ) -> DataFrame:
        """Stage pending files in order, ``batch_files`` at a time; stop early after ``max_batches``."""
        ensure_checkpoint_dir(self.spark)
        done = 0
        while max_batches is None or done < max_batches:
            files = self.pending(export_files).checkpoint()
            if files.isEmpty():
                break
            batch = self.next_batch()
            attempt = uuid.uuid4().hex
            counts = self._stage(PRIMARY, files, wos_records, batch, attempt).unionByName(self._stage(SECONDARY, files, dim_records, batch, attempt))
            entries = files.join(counts, "export_id", "left").select(
                "export_id",
                "database",
                F.coalesce(F.col("rows_staged"), F.lit(0)).cast("long").alias("rows_staged"),
                F.lit(batch).cast("long").alias("batch"),
                F.lit(attempt).alias("attempt"),
            )
            entries.write.mode("append").parquet(self.ledger_path)
            done += 1
        return self.report(export_files)

    def report(self, export_files: DataFrame) -> DataFrame:
        """One row per export file: its database, rows staged and whether it is complete."""
        led = self.ledger().drop("batch", "attempt").withColumnRenamed("database", "ledger_database")
        j = export_files.select("export_id", "database").join(led, "export_id", "left")
        return j.select(
            "export_id",
            "database",
            F.coalesce(F.col("rows_staged"), F.lit(0)).cast("long").alias("rows_staged"),
            F.col("ledger_database").isNotNull().alias("loaded"),
        )


# ---- master table of WoS records ----------------------------------------------

MASTER_VALUES = [c for c in PRIMARY_COLUMNS if c != "wos_id"]
MASTER_COLUMNS = ["institution_id", "wos_id", "source_export_id", "source_row_num", "exports", *MASTER_VALUES]


def reexport_versions(staged: DataFrame) -> DataFrame:
    """Staged WoS rows as master-table candidates: values, the ordering key and the holding file."""
    return staged.select(
        "institution_id",
        "wos_id",
        F.struct("exported_at", "export_id", "row_num").alias("version"),
        F.struct(*MASTER_VALUES).alias("vals"),
        F.array("export_id").alias("files"),
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per (institution_id, wos_id): the latest version by exported_at, export_id and row_num.

    ``files`` keeps the distinct exporting files, so merging merged rows again, a file twice, or
    files in any grouping gives the same table. Partial merging before the shuffle bounds the cost of
    a record exported many times.
    """
    return versions.groupBy("institution_id", "wos_id").agg(
        F.max_by(F.struct("version", "vals"), "version").alias("win"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("files")))).alias("files"),
    ).select("institution_id", "wos_id", F.col("win.version").alias("version"), F.col("win.vals").alias("vals"), "files")


def master_view(master: DataFrame) -> DataFrame:
    """The published master columns."""
    return master.select(
        "institution_id",
        "wos_id",
        F.col("version.export_id").alias("source_export_id"),
        F.col("version.row_num").alias("source_row_num"),
        F.size("files").cast("long").alias("exports"),
        *[F.col(f"vals.{c}").alias(c) for c in MASTER_VALUES],
    )


class WosMaster:
    """The persistent master table at ``path``: every merge appends its own merged rows, and a read merges them all.

    A merge therefore costs what it brings. One that stops part way has appended nothing, since Spark
    publishes a job's files together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self) -> DataFrame:
        return merge_versions(self.spark.read.parquet(self.path))

    def merge(self, staged: DataFrame) -> DataFrame:
        merge_versions(reexport_versions(staged)).write.mode("append").parquet(self.path)
        return self.table()
