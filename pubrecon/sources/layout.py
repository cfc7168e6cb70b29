"""The spreadsheet layout of the published files: vendor header names and the status column.

The matched and unmatched WoS files carry the 17 WoS headers, ``Database`` and
the corresponding-author column (19 columns). The combined file adds the
Dimensions author names under ``Author Full  Names`` (two spaces, so WoS and
Dimensions names stay in separate columns), ``Dimensions URL``, ``Article Title
Cleaned`` and ``Suspicious`` (23 columns). The status column holds ``True``
(matched), ``False`` (not matched), ``TRUE`` (inferred) or an empty cell
(unknown).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubrecon.schema import INFERRED, MATCHED, NOT_MATCHED, PRIMARY, PRIMARY_HEADERS, SECONDARY

CA_COLUMN = "Institution_CA"
# Header of the Dimensions author names in the combined file (two spaces).
SECONDARY_AUTHOR_HEADER = "Author Full  Names"


def status_cell(status: Column) -> Column:
    """The status column's text: True, False, TRUE, or NULL (an empty cell) for unknown."""
    return (
        F.when(status == MATCHED, F.lit("True"))
        .when(status == NOT_MATCHED, F.lit("False"))
        .when(status == INFERRED, F.lit("TRUE"))
    )


def curated_layout(df: DataFrame, ca_column: str = CA_COLUMN) -> DataFrame:
    """Curated WoS rows in the 19-column layout."""
    cols = [F.col(name).alias(header) for header, name in PRIMARY_HEADERS.items()]
    return df.select(*cols, F.lit(PRIMARY).alias("Database"), status_cell(F.col("ca_status")).alias(ca_column))


def combined_layout(df: DataFrame, ca_column: str = CA_COLUMN) -> DataFrame:
    """Combined rows in the 23-column layout; author names split again by source."""
    is_wos = F.col("database") == PRIMARY
    cols = []
    for header, name in PRIMARY_HEADERS.items():
        value = F.when(is_wos, F.col(name)) if name == "author_full_names" else F.col(name)
        cols.append(value.alias(header))
    return df.select(
        *cols,
        F.col("database").alias("Database"),
        status_cell(F.col("ca_status")).alias(ca_column),
        F.when(F.col("database") == SECONDARY, F.col("author_full_names")).alias(SECONDARY_AUTHOR_HEADER),
        F.col("dimensions_url").alias("Dimensions URL"),
        F.col("title_key").alias("Article Title Cleaned"),
        F.col("suspicious").alias("Suspicious"),
    )
