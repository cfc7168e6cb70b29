"""Read spreadsheet exports (.xlsx workbooks) on the cluster.

Spark lists and loads the workbooks with its ``binaryFile`` source; each file is
decoded by a pandas function on the executors (``mapInPandas``), so workbook
bytes never reach the Spark driver. A workbook is a zip archive of XML parts: the
sheet is found by name through the workbook part and its relationships, cell
text comes from the shared-string table, inline strings or the cell value, and
rows and cells left out of the sheet stay empty. A workbook cannot be split,
so parallelism comes from the number of files.

The decoder returns every data row as a map from header text to cell text;
the caller picks, renames and types the columns it needs with Spark
expressions, and cleans null tokens there.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubrecon.operators.conform import MissingColumnsError

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"([A-Z]+)(\d+)")

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)


def column_index(letters: str) -> int:
    """0-based column index of a cell reference's letters (A -> 0, Z -> 25, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node: ET.Element | None) -> str:
    """All text of a string item, rich-text runs joined, phonetic hints left out."""
    if node is None:
        return ""
    parts = []
    for child in node:
        if child.tag == f"{NS}t":
            parts.append(child.text or "")
        elif child.tag == f"{NS}r":
            t = child.find(f"{NS}t")
            parts.append(t.text or "" if t is not None else "")
    return "".join(parts)


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in wb.iter(f"{NS}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{REL_NS}id")
            break
    if rid is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{PKG_REL_NS}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet {sheet!r} has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{NS}si")]


def sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """(1-based sheet row, {0-based column: text}) for every row present in the sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        part = _sheet_part(zf, sheet)
        with zf.open(part) as fh:
            next_row = 1
            for _, el in ET.iterparse(fh, events=("end",)):
                if el.tag != f"{NS}row":
                    continue
                r = int(el.get("r")) if el.get("r") else next_row
                next_row = r + 1
                cells: dict[int, str] = {}
                next_col = 0
                for c in el.iter(f"{NS}c"):
                    ref = c.get("r")
                    col = column_index(CELL_REF.match(ref).group(1)) if ref else next_col
                    next_col = col + 1
                    kind = c.get("t", "n")
                    if kind == "inlineStr":
                        value = _text(c.find(f"{NS}is"))
                    else:
                        v = c.find(f"{NS}v")
                        if v is None or v.text is None:
                            continue
                        value = strings[int(v.text)] if kind == "s" else v.text
                        if kind == "b":
                            value = "TRUE" if value == "1" else "FALSE"
                    cells[col] = value
                el.clear()
                yield r, cells


def decode_workbooks(sheet: str, header_row: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function from binaryFile rows to decoded data rows.

    ``header_row`` is the 1-based sheet row holding the header; data rows are
    numbered from 1 starting right after it, so a row left out of the sheet
    leaves a gap in ``row_num``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                header: dict[int, str] = {}
                out = []
                for r, cells in sheet_rows(bytes(content), sheet):
                    if r == header_row:
                        header = {i: h for i, h in cells.items() if h != ""}
                    elif r > header_row:
                        named = {header[i]: v for i, v in cells.items() if i in header}
                        if named:
                            out.append((path, r, r - header_row, named))
                names = [header[i] for i in sorted(header)]
                if not out:
                    yield pd.DataFrame({"path": [path], "sheet_row": [None], "row_num": [None], "cells": [None], "header": [names]})
                    continue
                yield pd.DataFrame(
                    {
                        "path": [o[0] for o in out],
                        "sheet_row": [o[1] for o in out],
                        "row_num": [o[2] for o in out],
                        "cells": [o[3] for o in out],
                        "header": [names] * len(out),
                    }
                )

    return run


def read_workbooks(spark: SparkSession, paths: str | Sequence[str], sheet: str, header_row: int = 1) -> DataFrame:
    """Decoded rows of every workbook under ``paths``: path, sheet_row, row_num, cells, header.

    A workbook without data rows yields one row with NULL ``row_num`` that
    carries its header only.
    """
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return files.select("path", "content").mapInPandas(decode_workbooks(sheet, header_row), DECODED_SCHEMA)


def check_headers(decoded: DataFrame, required: Sequence[str], what: str = "workbook") -> None:
    """Raise :class:`MissingColumnsError` naming the required headers some workbook lacks.

    Only the names of missing headers reach the Spark driver.
    """
    lacking = F.array_except(F.array(*map(F.lit, required)), F.coalesce("header", F.array().cast("array<string>")))
    missing = sorted(r.name for r in decoded.select(F.explode(lacking).alias("name")).distinct().collect())
    if missing:
        raise MissingColumnsError(missing, what)


def cell(name: str) -> Column:
    return F.col("cells").getItem(name)


def integer_cell(name: str) -> Column:
    """A numeric cell as an integer; spreadsheet floats such as '2019.0' read as 2019."""
    return F.coalesce(F.expr(f"try_cast(cells['{name}'] AS BIGINT)"), F.expr(f"try_cast(try_cast(cells['{name}'] AS DOUBLE) AS BIGINT)")).cast("int")


def aligned(decoded: DataFrame, headers: Mapping[str, str], int_columns: set[str], keep: Sequence[str] = ("path", "row_num")) -> DataFrame:
    """Data rows with the columns ``keep`` and one column per header, renamed by ``headers`` (header -> column), typed."""
    cols = [
        (integer_cell(h) if name in int_columns else cell(h)).alias(name) for h, name in headers.items()
    ]
    return decoded.where(F.col("row_num").isNotNull()).select(*keep, *cols)


def stage_workbooks(spark: SparkSession, paths: str | Sequence[str], sheet: str, header_row: int, out: str) -> DataFrame:
    """Decode the workbooks once into a Parquet table at ``out`` and return it read back.

    Later steps (the header check, column alignment) read the staged table
    instead of decoding the archives again.
    """
    read_workbooks(spark, paths, sheet, header_row).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file sources report it (scheme and authority filled in)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def read_export_batch(
    spark: SparkSession,
    paths: Sequence[str],
    sheet: str,
    header_row: int,
    headers: Mapping[str, str],
    int_columns: set[str],
    out: str,
) -> DataFrame:
    """Combine capped export workbooks of one source into one table ordered by file, then row.

    ``file_rank`` is the 1-based position of a workbook in ``paths``; columns
    are aligned by header name whatever their order in each file; a workbook
    without data rows adds nothing. The decoded rows are staged at ``out``.
    """
    decoded = stage_workbooks(spark, list(paths), sheet, header_row, out)
    check_headers(decoded, list(headers))
    ranks = spark.createDataFrame(
        [(qualified(spark, p), i + 1) for i, p in enumerate(paths)], "path string, file_rank int"
    )
    rows = aligned(decoded, headers, int_columns).join(ranks, "path")
    return rows.select("file_rank", "row_num", *headers.values())
