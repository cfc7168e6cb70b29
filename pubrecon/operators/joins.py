"""Key-membership joins between the two sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_keys(df: DataFrame, key: str, by: Sequence[str] = ("institution_id",)) -> DataFrame:
    """Non-null values of ``key`` per group, one row per source row (repeats kept)."""
    return df.select(*by, key).where(F.col(key).isNotNull())


def new_records(df: DataFrame, known: DataFrame, key: str, by: Sequence[str] = ("institution_id",)) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``known``'s; rows with a NULL key always stay.

    NULL-key rows bypass the join, so they can neither match nor pile up in the
    one shuffle partition that NULL hashes to. The known side is made distinct
    first (membership is all that matters), which shrinks the build side; Spark
    picks a broadcast only when its measured size is under the threshold and a
    sort-merge anti join otherwise, and AQE splits a skewed key on the probe side.
    """
    on = list(by) + [key]
    k = F.col(key)
    keyed = df.filter(k.isNotNull())
    distinct_known = known.select(*on).where(F.col(key).isNotNull()).distinct()
    return df.filter(k.isNull()).unionByName(keyed.join(distinct_known, on=on, how="left_anti"))


def attach(df: DataFrame, verdicts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-to-one left join of per-record values back to their records; records without a match keep NULL."""
    return df.join(verdicts, on=list(keys), how="left")


# Largest estimated size of a side that is broadcast by hint.
BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of ``df`` from its optimized plan (file sizes, no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only when its estimated size is within ``limit``.

    Beyond it no hint is given and the planner falls back to a shuffled
    (sort-merge) join, so a side that outgrows its expected bound degrades to
    a slower plan instead of an out-of-memory broadcast.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


#: Bits per row and most bits of the filter in :func:`may_match`; Spark's bitmaps hold ``BITMAP`` bits each.
BITS_A_ROW, MOST_BITS, BITMAP = 16, 1 << 29, 1 << 15


def may_match(rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only where ``others`` surely has no row with the same ``keys``.

    For joins of wide rows with few partners: only those that may have one need to be moved. The keys of
    ``others`` set bits by their hash, about two bytes a row, which are broadcast; ``others`` is read twice.
    """
    maps = max(1, min(-(-BITS_A_ROW * others.count() // BITMAP), MOST_BITS // BITMAP))
    place = F.pmod(F.xxhash64(*[F.col(k).cast(others.schema[k].dataType) for k in keys]), F.lit(maps * BITMAP))
    number, bits = f"{name}: number", f"{name}: bits"
    within, which = F.pmod(place, F.lit(BITMAP)), F.floor(place / BITMAP)
    filled = others.select(which.alias(number), within.alias("bit")).repartition(number).groupBy(number).agg(F.bitmap_construct_agg("bit").alias(bits))
    byte = F.conv(F.hex(F.substring(F.col(bits), F.floor(within / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), F.pmod(within, F.lit(8)))) % 2 == 1
    found = rows.withColumn(number, which).join(F.broadcast(filled), number, "left")
    return found.withColumn(name, F.coalesce(is_set, F.lit(False))).drop(number, bits)
