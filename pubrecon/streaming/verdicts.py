"""Review verdicts applied as they arrive.

The label stream is made distinct by ``label_id`` and aggregated per reviewed
row with ``max_by`` over (reviewed_at, submitted_at, label_id), both stateful
streaming operators whose state is checkpointed. The deciding label is
therefore the latest reviewed one whatever the arrival order: a verdict that
arrives late but was reviewed later replaces the current one. Updated rows are
appended to the verdict table, a log of changed rows whose latest row per key counts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubrecon.session import work_dir
from pubrecon.sources.changes import append_changes, current_rows
from pubrecon.sources.tables import read_table, stream_path

ROW_KEY = ["database", "export_id", "row_num"]
VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("database", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("label_id", T.LongType()),
        T.StructField("is_research_article", T.BooleanType()),
        T.StructField("ca_institution_id", T.LongType()),
        T.StructField("labels", T.LongType()),
    ]
)


def verdict_updates(labels: DataFrame) -> DataFrame:
    """Per labelled row: the deciding label and the number of distinct labels (streaming or batch)."""
    d = labels.dropDuplicates(["label_id"])
    order = F.struct("reviewed_at", "submitted_at", "label_id")
    g = d.groupBy(*ROW_KEY).agg(
        F.max_by(F.struct("label_id", "is_research_article", "ca_institution_id"), order).alias("win"),
        F.count(F.lit(1)).alias("labels"),
    )
    return g.select(*ROW_KEY, "win.label_id", "win.is_research_article", "win.ca_institution_id", "labels")


class VerdictStream:
    """Streaming verdict table under ``store``: the table itself and the query checkpoint."""

    def __init__(self, spark: SparkSession, root: str, store: str):
        self.spark = spark
        self.root = root
        self.store = store

    @property
    def verdicts(self) -> str:
        return posixpath.join(self.store, "verdicts")

    def run(self, max_files: int | None = None) -> None:
        schema = read_table(self.spark, self.root, "review_labels").schema
        opts = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
        labels = self.spark.readStream.options(**opts).schema(schema).parquet(stream_path(self.spark, self.root, "review_labels"))
        q = (
            verdict_updates(labels)
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: append_changes(self.verdicts, df))
            .option("checkpointLocation", posixpath.join(self.store, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def table(self) -> DataFrame:
        return current_rows(self.spark, self.verdicts, VERDICT_SCHEMA, ROW_KEY)


def stream_review_verdicts(spark: SparkSession, root: str, store: str | None = None, max_files: int | None = None) -> DataFrame:
    """The verdict table after applying every label that has arrived."""
    s = VerdictStream(spark, root, store or work_dir(spark, "stream_verdicts"))
    s.run(max_files)
    return s.table()
