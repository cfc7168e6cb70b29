"""Read CSV exports saved in differing, undeclared encodings.

Users open an export in a spreadsheet tool and save it again; what comes out depends on the tool and
its language settings. The encoding is told from the bytes of each file: a byte-order mark decides if
there is one, then bytes that are valid UTF-8 are taken as such, and the rest is Windows-1252. Text in
a Western code page is hardly ever valid UTF-8 by chance, so whole files are tested, not their first lines.

Spark lists and loads the files with its ``binaryFile`` source and the executors decode them. Exports
are capped at a few thousand records each, so parallelism comes from the number of files.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pubrecon.sources.workbook import aligned, check_headers

#: Rows handed back to Spark at once.
ROWS_AT_ONCE = 5000
#: The characters of Windows-1252 where it differs from Latin-1; its five unassigned bytes stay control characters.
WINDOWS_CHARACTERS = {b: bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(0x80, 0xA0)}

DECODED = "path string, encoding string, row_num long, cells map<string, string>, header array<string>"


def decoded_text(content: bytes) -> tuple[str, str]:
    """The encoding found (``utf-8-mark``, ``utf-16``, ``utf-8`` or ``windows-1252``) and the text without its mark."""
    if content.startswith(codecs.BOM_UTF8):
        return "utf-8-mark", content.decode("utf-8-sig")
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16", content.decode("utf-16")
    try:
        return "utf-8", content.decode("utf-8")
    except UnicodeDecodeError:
        return "windows-1252", content.decode("latin-1").translate(WINDOWS_CHARACTERS)


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            encoding, text = decoded_text(bytes(content))
            lines = (cells for cells in csv.reader(io.StringIO(text, newline="")) if cells)  # blank lines are no rows
            header = next(lines, [])
            yield pd.DataFrame({"path": [path], "encoding": [encoding], "row_num": [None], "cells": [None], "header": [header]})
            first = 1
            while rows := [dict(zip(header, cells)) for cells in islice(lines, ROWS_AT_ONCE)]:
                yield pd.DataFrame({"path": path, "encoding": encoding, "row_num": range(first, first + len(rows)), "cells": rows, "header": None})
                first += len(rows)


def read_encoded_csv(spark: SparkSession, paths: str | Sequence[str], headers: Mapping[str, str], int_columns: set[str], out: str) -> DataFrame:
    """Data rows of every CSV file under ``paths``: ``path, encoding, row_num`` and one column per header.

    ``headers`` maps header texts to column names; files may order their columns as they like and hold
    others. ``row_num`` is a row's 1-based position in its file. Empty cells are empty strings, cells that
    a short row lacks are NULL. A file without rows adds none; one that lacks a header, or is empty, raises
    ``MissingColumnsError`` with the missing names. The decoded rows are written to ``out`` once.
    """
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    files.select("path", "content").mapInPandas(_decode, DECODED).write.mode("errorifexists").parquet(out)
    decoded = spark.read.parquet(out)
    check_headers(decoded.where("row_num is null"), list(headers), "CSV export")
    return aligned(decoded, headers, int_columns, keep=("path", "encoding", "row_num"))
