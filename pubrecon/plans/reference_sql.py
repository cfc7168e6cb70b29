"""DuckDB statements that state what each job returns, independently of Spark.

They serve as test oracles: a statement is read with :func:`reference_sql` and
run by DuckDB over the same Parquet tables, registered as views under their
table names. A query's file may start its ``WITH`` list with the line
``-- @chain``, which stands for the common steps in ``reconcile_chain.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
CHAIN_MARK = "-- @chain\n"


def reference_names() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "reconcile_chain")


def with_chain(text: str) -> str:
    """``text`` with its ``-- @chain`` line replaced by the common steps."""
    if CHAIN_MARK in text:
        chain = (SQL_DIR / "reconcile_chain.sql").read_text(encoding="utf-8")
        text = text.replace(CHAIN_MARK, chain)
    return text


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    return with_chain((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
