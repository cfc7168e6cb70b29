"""Streaming ingest and reconciliation of export rows as files land.

Both record tables are read as file streams and unioned into one stream, so
one query with one checkpoint drives every sink. Each micro-batch

1. stages its rows (null tokens cleaned) into staged tables partitioned by
   file, appending only rows not yet staged;
2. finds the title keys whose result its rows can change, reconciles the staged
   rows that decide those keys, and appends the new results to logs of changed
   rows (:mod:`pubrecon.sources.changes`).

A row can change the result of other titles through DOIs: a WoS row that wins or
loses its title makes Dimensions records with its DOI go or come back. So the
keys of a batch are those of its own titles and those of Dimensions records that
share a DOI with any WoS row of these titles.

Rows may land before the file table lists their file. They are staged all the
same, and each read attaches the files listed by then; at the end of a run, the
keys of rows in newly listed files are reconciled as well.

Winners follow record order, not arrival, because all staged rows of a key are
reconciled together. A restart resumes from the checkpoint; a replayed batch
stages nothing twice and appends equal results again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubrecon.functions.text import normalize_doi, title_key
from pubrecon.plans.reconcile import Result, combined_output, count_keys, reconcile, sum_counts
from pubrecon.schema import COMBINED_COLUMNS, PRIMARY, PRIMARY_SCHEMA, SECONDARY, SECONDARY_RAW_SCHEMA
from pubrecon.session import ensure_checkpoint_dir, work_dir
from pubrecon.sources.changes import append_changes, append_new, current_rows, matching, path_exists, read_or_empty
from pubrecon.sources.ingest import CLEAN_SCHEMAS, FILE_COLUMNS, attach_files, clean_records
from pubrecon.sources.tables import Tables, read_table, stream_path

STAGE_KEYS = ["export_id", "row_num"]
STAGE_PARTITIONS = ["export_id"]
STAGED_NAMES = {PRIMARY: "staged_wos", SECONDARY: "staged_dimensions"}
TITLE, DOI, KEY = (["institution_id", c] for c in ("article_title", "doi", "title_key"))


def export_row_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Raw rows of both record tables as one stream, tagged with their table's database."""
    opts = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    w = spark.readStream.options(**opts).schema(PRIMARY_SCHEMA).parquet(stream_path(spark, root, "wos_records"))
    d = spark.readStream.options(**opts).schema(SECONDARY_RAW_SCHEMA).parquet(stream_path(spark, root, "dim_records"))
    w = w.select(F.lit(PRIMARY).alias("source"), F.struct(*PRIMARY_SCHEMA.fieldNames()).alias("wos"))
    d = d.select(F.lit(SECONDARY).alias("source"), F.struct(*SECONDARY_RAW_SCHEMA.fieldNames()).alias("dim"))
    return w.unionByName(d, allowMissingColumns=True)


def affected_keys(primary: DataFrame, secondary: DataFrame, arrived: DataFrame) -> DataFrame:
    """Title keys whose result the ``arrived`` rows (``institution_id, article_title``) can change."""
    titles = arrived.select(*TITLE)
    dois = matching(primary, titles, TITLE).where("doi is not null")
    titles = titles.unionByName(secondary.join(dois.select(*DOI).distinct(), DOI, "left_semi").select(*TITLE))
    return titles.select("institution_id", title_key("article_title").alias("title_key")).distinct()


def reconcile_keys(primary: DataFrame, secondary: DataFrame, keys: DataFrame, institutions: DataFrame) -> Result:
    """The reconciliation as far as it concerns ``keys``, from the staged rows that decide them.

    Those are the rows of the keys themselves, and WoS rows of other titles that may make a DOI of
    theirs known. Titles are always taken with all their rows.
    """
    secondary = matching(secondary, keys, KEY)
    titles = matching(primary, keys, KEY).select(*TITLE).unionByName(
        primary.join(secondary.select(*DOI).where("doi is not null").distinct(), DOI, "left_semi").select(*TITLE)
    )
    found = reconcile(matching(primary, titles, TITLE).drop("title_key"), secondary.drop("title_key"), institutions)
    union = found.union.withColumn("title_key", title_key("article_title"))
    found.union, found.combined = matching(union, keys, KEY), matching(found.combined, keys, KEY)
    return found


class ReconcileStream:
    """The state folder of one streaming reconciliation: staged tables, results and checkpoint."""

    def __init__(self, spark: SparkSession, root: str, store: str, results: bool = True, summary: bool = False):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.store = store
        self.results = results
        self.summary = summary
        nothing = reconcile(None, None, self.tables.institutions.where("false"))
        self.schemas = {"combined": combined_output(nothing.combined).schema, "counts": count_keys(nothing.union).schema}

    def path(self, name: str) -> str:
        return posixpath.join(self.store, name)

    def export_files(self) -> DataFrame:
        """The file table as it is now; files may be listed while the stream runs."""
        return read_table(self.spark, self.tables.root, "export_files")

    def staged(self, database: str) -> DataFrame:
        """Staged rows of the files listed by now, with their current ranks."""
        rows = read_or_empty(self.spark, self.path(STAGED_NAMES[database]), CLEAN_SCHEMAS[database])
        return attach_files(rows, self.export_files(), database)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrived = []
        first = not any(path_exists(self.spark, self.path(name)) for name in (*STAGED_NAMES.values(), "combined", "counts"))
        for database, column in ((PRIMARY, "wos"), (SECONDARY, "dim")):
            rows = clean_records(batch.filter(F.col("source") == database).select(f"{column}.*"), database, distinct=False)
            append_new(rows, self.path(STAGED_NAMES[database]), STAGE_KEYS, STAGE_PARTITIONS)
            # All rows of the batch count, also those staged by an attempt that stopped before its results.
            arrived.append(attach_files(rows, self.export_files(), database).select(*TITLE))
        if first:
            self.compute_all()
        else:
            self.recompute(arrived[0].unionByName(arrived[1]))

    def compute_all(self) -> None:
        """Write the results of all staged rows. For the first batch: all rows are new, so there are none to select."""
        if self.results or self.summary:
            result = reconcile(self.staged(PRIMARY), self.staged(SECONDARY), self.tables.institutions)
            for wanted, name, rows in ((self.results, "combined", combined_output(result.combined)), (self.summary, "counts", count_keys(result.union))):
                if wanted:
                    append_changes(self.path(name), rows)

    def recompute(self, arrived: DataFrame) -> None:
        """Append the results of all title keys that ``arrived`` rows can change."""
        if not (self.results or self.summary):
            return
        ensure_checkpoint_dir(self.spark)
        staged = [self.staged(d).withColumns({"doi": normalize_doi("doi"), "title_key": title_key("article_title")}) for d in (PRIMARY, SECONDARY)]
        keys = affected_keys(*staged, arrived).checkpoint()
        result = reconcile_keys(*staged, keys, self.tables.institutions)
        for wanted, name, rows in ((self.results, "combined", combined_output(result.combined)), (self.summary, "counts", count_keys(result.union))):
            if wanted:
                rows = rows.checkpoint()
                append_changes(self.path(name), rows, matching(keys, rows, KEY, "left_anti"))

    def apply_new_files(self) -> None:
        """Reconcile the rows of files listed since the last run, which may have landed before."""
        ensure_checkpoint_dir(self.spark)
        applied = self.spark.read.parquet(self.path("applied_files"))
        new = self.export_files().select(*FILE_COLUMNS).subtract(applied.select(*FILE_COLUMNS)).checkpoint()
        if new.isEmpty():
            return
        # an earlier export can win its titles, so all rows of the new files count
        rows = [self.staged(d).join(new.select("export_id"), "export_id", "left_semi").select(*TITLE) for d in (PRIMARY, SECONDARY)]
        self.recompute(rows[0].unionByName(rows[1]))
        new.write.mode("append").parquet(self.path("applied_files"))

    def run(self, max_files: int | None = None) -> None:
        """Process everything available now, then stop; call again to continue after new files land."""
        if not path_exists(self.spark, self.path("applied_files")):
            self.export_files().select(*FILE_COLUMNS).write.parquet(self.path("applied_files"))
        q = (
            export_row_stream(self.spark, self.tables.root, max_files)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        self.apply_new_files()

    def combined(self) -> DataFrame:
        return current_rows(self.spark, self.path("combined"), self.schemas["combined"], KEY).select(*COMBINED_COLUMNS)

    def summary_table(self) -> DataFrame:
        return sum_counts(current_rows(self.spark, self.path("counts"), self.schemas["counts"], KEY), self.tables.institutions)


def stream_export_ingest(spark: SparkSession, root: str, store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stage export rows from file streams; each distinct file row once, however late a reload comes."""
    s = ReconcileStream(spark, root, store or work_dir(spark, "stream_ingest"), results=False)
    s.run(max_files)
    cols = ["export_id", "row_num", "institution_id", "file_rank"]
    return s.staged(PRIMARY).select(F.lit(PRIMARY).alias("database"), *cols).unionByName(
        s.staged(SECONDARY).select(F.lit(SECONDARY).alias("database"), *cols)
    )


def stream_reconcile_exports(spark: SparkSession, root: str, store: str | None = None, max_files: int | None = None) -> DataFrame:
    """The combined table kept current from file streams; once all rows arrived it equals the batch result."""
    s = ReconcileStream(spark, root, store or work_dir(spark, "stream_reconcile"))
    s.run(max_files)
    return s.combined()


def stream_stage_counts(spark: SparkSession, root: str, store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-institution stage counts kept current from file streams."""
    s = ReconcileStream(spark, root, store or work_dir(spark, "stream_counts"), results=False, summary=True)
    s.run(max_files)
    return s.summary_table()
