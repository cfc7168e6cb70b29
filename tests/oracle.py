"""Run a job's DuckDB reference statement and compare it with the Spark result."""

from __future__ import annotations

import datetime

import duckdb

TABLES = ["wos_records", "dim_records", "export_files", "institutions", "review_labels"]


def duck(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(seq) -> list:
    return sorted((tuple(norm(v) for v in r) for r in seq), key=repr)
