"""CSV output that spreadsheet tools and a read back both understand.

Values are written as they are: no white space is trimmed, quotes are doubled
inside double-quoted cells, line breaks stay inside quoted cells, and NULL is an
empty unquoted cell. Each output is a folder of part files written in parallel
by the executors, none of it passing through the Spark driver.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"
HEADER_FILE = "part-00000-0-header.csv"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, bom: bool = False, single_file: bool = False, ordered: bool = False) -> None:
    """Write ``df`` as CSV under ``path``, which must not exist yet.

    With ``ordered``, ``df`` has been sorted: the part files in name order hold
    its rows in that order. Spark cuts the order into ranges, so tasks write
    side by side.

    With ``bom`` or ``ordered``, the folder starts with a small file holding
    the header line (after a UTF-8 byte-order mark with ``bom``), named to sort
    before every part file, and the part files carry no header; concatenating
    the files in name order gives one CSV. ``single_file`` (for outputs small
    enough for one task) instead writes one part file with its header.
    """
    opts = dict(WRITE_OPTIONS)
    if single_file:
        out = df.toDF(*[(BOM + c if i == 0 and bom else c) for i, c in enumerate(df.columns)])
        out.coalesce(1).write.mode("errorifexists").options(**opts).csv(path)
        return
    apart = bom or ordered
    if apart:
        opts["header"] = "false"
    df.write.mode("errorifexists").options(**opts).csv(path)
    if apart:
        header = ",".join(_quote(c) for c in df.columns)
        _write_bytes(df.sparkSession, posixpath.join(path, HEADER_FILE), (BOM * bom + header + "\n").encode("utf-8"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, bom: bool = False, ordered: bool = False) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with ``schema``; say if it was written with a mark or in order."""
    opts = dict(READ_OPTIONS)
    if bom or ordered:
        opts["header"] = "false"
        return spark.read.options(**opts).schema(schema).csv(posixpath.join(path, "part-*-c[0-9][0-9][0-9]*.csv"))
    return spark.read.options(**opts).schema(schema).csv(path)


def numbered_rows(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str], staged: str) -> DataFrame:
    """Rows of an ordered output with ``line``, their 1-based position over all its files, without gaps.

    A file's rows are numbered by the task that reads it; counts of the files
    before it (one number per file) give where it starts. The numbered rows
    are written to ``staged`` once, so both steps see the same numbers.
    """
    rows = read_csv(spark, path, schema, ordered=True)
    rows.select(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"), *columns).write.parquet(staged)
    rows = spark.read.parquet(staged)
    files = rows.groupBy("file").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = files.select("file", (before - F.col("first") + 1).alias("shift"))
    return rows.join(starts, "file").select((F.col("at") + F.col("shift")).alias("line"), *columns)


def output_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of an output folder: path, byte count and whether it starts with the mark.

    Only file metadata and the first three bytes of each file are read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() or name.startswith("_") or name.startswith("."):
            continue
        stream = fs.open(st.getPath())
        try:
            head = bytes((stream.read() & 0xFF) for _ in range(min(3, st.getLen())))
        finally:
            stream.close()
        rows.append((st.getPath().toString(), int(st.getLen()), head == BOM.encode("utf-8")))
    schema = "path string, bytes bigint, starts_with_bom boolean"
    return spark.createDataFrame(sorted(rows), schema)


def _quote(value: str) -> str:
    if any(ch in value for ch in ',"\n\r') or value != value.strip():
        return '"' + value.replace('"', '""') + '"'
    return value


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def empty_as_null(df: DataFrame) -> DataFrame:
    """Empty strings as NULL, the form in which CSV returns them."""
    return df.select(
        *[
            F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
