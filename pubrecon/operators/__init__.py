"""DataFrame -> DataFrame steps of the reconciliation."""

from pubrecon.operators.conform import (
    MissingColumnsError,
    clean_null_tokens,
    conform_primary,
    conform_secondary,
    require_columns,
    tag_source,
)
from pubrecon.operators.dedup import distinct_rows, keep_first
from pubrecon.operators.filters import exclude_values, keep_containing, split_by
from pubrecon.operators.joins import attach, known_keys, new_records
from pubrecon.operators.union import union_sources

__all__ = [
    "MissingColumnsError",
    "attach",
    "clean_null_tokens",
    "conform_primary",
    "conform_secondary",
    "distinct_rows",
    "exclude_values",
    "keep_containing",
    "keep_first",
    "known_keys",
    "new_records",
    "require_columns",
    "split_by",
    "tag_source",
    "union_sources",
]
