"""Ingest raw export rows: conform, clean null tokens and attach each row's file.

Every staged row carries ``institution_id`` and ``exported_at`` of its export
file and ``file_rank``, the file's 1-based position among the institution's
files of that database by export time. Together with ``row_num`` these make
the record order explicit, so no result depends on how Spark partitions data.

The file table holds one row per export workbook, orders of magnitude smaller
than the record tables. The join carries no broadcast hint: Spark broadcasts it
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join (with AQE splitting a skewed file) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubrecon.operators.conform import clean_null_tokens, conform_primary, conform_secondary, require_columns
from pubrecon.operators.dedup import distinct_rows
from pubrecon.schema import (
    NULL_TOKENS,
    PRIMARY,
    PRIMARY_COLUMNS,
    SECONDARY,
    SECONDARY_COLUMNS,
    STAGED_PRIMARY_SCHEMA,
    STAGED_SECONDARY_SCHEMA,
)

FILE_COLUMNS = ["export_id", "institution_id", "database", "exported_at"]
STAGE_PREFIX = ["institution_id", "export_id", "row_num", "file_rank", "exported_at"]
RECORD_COLUMNS = {PRIMARY: PRIMARY_COLUMNS, SECONDARY: SECONDARY_COLUMNS}
#: Cleaned rows without what the file table adds. Stores that outlive a run keep this form: a file
#: listed later can still claim its rows, and an earlier export can still change the ranks.
CLEAN_SCHEMAS = {
    database: T.StructType([f for f in staged if f.name not in ("institution_id", "file_rank", "exported_at")])
    for database, staged in ((PRIMARY, STAGED_PRIMARY_SCHEMA), (SECONDARY, STAGED_SECONDARY_SCHEMA))
}


def file_order(export_files: DataFrame, database: str) -> DataFrame:
    """Files of one database with ``file_rank``: position per institution by exported_at, then export_id."""
    require_columns(export_files, FILE_COLUMNS, "export file table")
    w = Window.partitionBy("institution_id").orderBy("exported_at", "export_id")
    return export_files.filter(F.col("database") == database).select(
        "export_id",
        "institution_id",
        "exported_at",
        F.row_number().over(w).cast("int").alias("file_rank"),
    )


def clean_records(
    records: DataFrame, database: str, null_values: Sequence[str] = NULL_TOKENS, distinct: bool = True
) -> DataFrame:
    """Raw rows in the primary vocabulary with null tokens cleaned, before any export file is attached.

    ``distinct=False`` skips collapsing rows loaded twice, for callers whose next
    step collapses them anyway (the title deduplication keeps one copy).
    """
    conform = conform_primary if database == PRIMARY else conform_secondary
    rows = clean_null_tokens(conform(records), null_values, [c for c in RECORD_COLUMNS[database] if c != "publication_year"])
    return distinct_rows(rows) if distinct else rows


def attach_files(rows: DataFrame, export_files: DataFrame, database: str) -> DataFrame:
    """Cleaned rows with the institution, rank and export time of their file; rows of no listed file are left out."""
    files = file_order(export_files, database)
    return rows.join(files, on="export_id", how="inner").select(*STAGE_PREFIX, *RECORD_COLUMNS[database])


def ingest_primary(
    records: DataFrame,
    export_files: DataFrame,
    null_values: Sequence[str] = NULL_TOKENS,
    distinct: bool = True,
) -> DataFrame:
    """Staged primary rows: one per distinct (export_id, row_num) of a primary-database file.

    Rows of unknown files or of secondary files are left out (see :func:`quarantined`).
    """
    return attach_files(clean_records(records, PRIMARY, null_values, distinct), export_files, PRIMARY)


def ingest_secondary(
    records: DataFrame,
    export_files: DataFrame,
    null_values: Sequence[str] = NULL_TOKENS,
    distinct: bool = True,
) -> DataFrame:
    """Staged secondary rows, renamed to the primary vocabulary; one per distinct (export_id, row_num)."""
    return attach_files(clean_records(records, SECONDARY, null_values, distinct), export_files, SECONDARY)


def quarantined(records: DataFrame, export_files: DataFrame, database: str) -> DataFrame:
    """Raw rows whose export_id names no file, or a file of the other database."""
    files = export_files.filter(F.col("database") == database).select("export_id")
    return records.join(files, on="export_id", how="left_anti")
