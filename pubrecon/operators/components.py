"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubrecon.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node, component`` for every node of an edge, ``component`` being the smallest node reachable.

    Alternates two steps until nothing changes. In the first, every node points its larger neighbours
    to its smallest one; in the second, its smaller ones and itself. Paths shrink by a constant factor
    per round, so the number of rounds grows with the logarithm of the longest path. Each round is
    checkpointed. Edges with a null end and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = links.distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("to"))
        upward = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("to").alias("low")).distinct()
        least = upward.groupBy("high").agg(F.min("low").alias("to"))
        downward = upward.join(least, "high").where("low != to").select(F.col("low").alias("high"), F.col("to").alias("low"))
        links = downward.union(least.toDF("high", "low")).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
