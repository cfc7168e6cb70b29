"""Row filters on document type and the split of a frame by a condition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubrecon.functions.text import contains_any


def exclude_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose value equals one of ``values`` exactly; NULL passes."""
    c = F.col(column)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def keep_containing(df: DataFrame, column: str, terms: Sequence[str]) -> DataFrame:
    """Keep rows whose value contains any term, ignoring case; NULL fails."""
    return df.filter(contains_any(column, terms))


def split_by(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Two disjoint, exhaustive frames: rows where ``cond`` is true, and all the others."""
    cond = F.coalesce(cond, F.lit(False))
    return df.filter(cond), df.filter(~cond)
