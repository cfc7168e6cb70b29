"""Keep the first row per key in an explicit record order.

``row_number() == 1`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a hot key
(a generic title such as "Editorial", or the NULL title group) is cut to one
row per map task before any data moves. No row order is taken from the input
files or partitioning: every winner is decided by the ordering columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubrecon.schema import ORDER_COLUMNS


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ORDER_COLUMNS,
    null_keys: str = "collapse",
    null_key: str | None = None,
    identity: Sequence[str] = ("database", "export_id", "row_num"),
) -> DataFrame:
    """Keep the row first in ``order_by`` for each value of ``keys``.

    ``null_keys="collapse"`` treats all NULL values of ``null_key`` (default the
    last key) as one group; ``"keep"`` keeps every row whose ``null_key`` is NULL
    (copies of one row still collapse, through the ``identity`` columns).
    """
    if null_keys not in ("collapse", "keep"):
        raise ValueError("null_keys must be 'collapse' or 'keep'")
    partition = [F.col(k) for k in keys]
    if null_keys == "keep":
        nk = F.col(null_key or keys[-1])
        ident = [c for c in identity if c in df.columns]
        partition += [F.when(nk.isNull(), F.col(c)).alias(f"_nk_{c}") for c in ident]
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame, keys: Sequence[str] = ("export_id", "row_num")) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are whole copies.

    Planned as an aggregate with a partial (map-side) step, so a row loaded many
    times is collapsed before the shuffle.
    """
    return df.dropDuplicates(list(keys))
