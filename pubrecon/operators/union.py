"""Stack sources by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column one side lacks is NULL on that side."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
