"""Shape raw export rows: check and project columns, rename, tag and clean."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubrecon.functions.text import is_null_token, null_if_token
from pubrecon.schema import (
    INT_COLUMNS,
    NULL_TOKENS,
    PRIMARY_COLUMNS,
    SECONDARY_RAW_COLUMNS,
    SECONDARY_RENAMES,
)

KEY_COLUMNS = ["export_id", "row_num"]


class MissingColumnsError(ValueError):
    """A required export column is absent; the message names each one."""

    def __init__(self, missing: Sequence[str], what: str = "export"):
        self.missing = list(missing)
        super().__init__(f"{what} lacks required column(s): {', '.join(self.missing)}")


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "export") -> None:
    """Raise :class:`MissingColumnsError` naming every column of ``columns`` absent from ``df``."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(missing, what)


def _typed(name: str):
    c = F.col(name)
    return c.cast(T.IntegerType()).alias(name) if name in INT_COLUMNS else c.cast(T.StringType()).alias(name)


def conform_primary(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keep the key columns and the 17 primary columns in header order; values unchanged."""
    require_columns(df, list(keys) + PRIMARY_COLUMNS, "primary export")
    return df.select(*[F.col(k) for k in keys], *[_typed(c) for c in PRIMARY_COLUMNS])


def conform_secondary(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, renames: Mapping[str, str] = SECONDARY_RENAMES
) -> DataFrame:
    """Keep the key columns and the 11 secondary columns, renamed to the primary vocabulary."""
    require_columns(df, list(keys) + SECONDARY_RAW_COLUMNS, "secondary export")
    return df.select(
        *[F.col(k) for k in keys],
        *[_typed(c).alias(renames.get(c, c)) for c in SECONDARY_RAW_COLUMNS],
    )


def tag_source(df: DataFrame, name: str, rank: int | None = None) -> DataFrame:
    """Add the constant ``database`` column (and a ``source_rank`` for ordering, if given)."""
    out = df.withColumn("database", F.lit(name))
    if rank is not None:
        out = out.withColumn("source_rank", F.lit(rank))
    return out


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def clean_null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn cells whose whole text is a null token into NULL in every (or the given) string column."""
    cols = set(columns if columns is not None else string_columns(df))
    return df.select(*[null_if_token(c, tokens).alias(c) if c in cols else F.col(c) for c in df.columns])


def count_null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Sequence[str] | None = None):
    """Number of string cells of the row whose whole text is a null token (an int column)."""
    cols = list(columns if columns is not None else string_columns(df))
    total = F.lit(0)
    for c in cols:
        total = total + is_null_token(c, tokens).cast("int")
    return total
