"""Mixes document sources to target weights.

Every source gets a word budget from its weight, at most ``MAX_EPOCHS`` times its size. Whole epochs
come first: a budget of 2.3 times the size takes each document twice. The rest of the budget goes to
a weighted sample without replacement (Efraimidis and Spirakis): documents are ordered by an
exponential key divided by their quality weight, and taken while the running word count stays
within the budget. Keys come from a hash of the row, so reruns agree and any task can recompute them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubrecon.llm.staging import Stage
from pubrecon.llm.text import WORD

#: Shares of the sources in code-point order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: Most documents expected in a slice of a source's key range; only the slice where the budget ends is sorted.
SLICE_DOCS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Share of the characters that are letters other than capitals, at least 0.05."""
    other = F.length(F.regexp_replace(text, r"[a-z\x{80}-\x{10FFFF}]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(1 - other / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def sampling_key(row_hash: Column, weight: Column) -> Column:
    """An exponential variable with rate ``weight``: smaller keys are taken first."""
    uniform = (F.shiftrightunsigned(row_hash, 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def slice_of(key: Column, n_docs: Column) -> Column:
    """The number of a key's slice, in key order.

    All keys of a slice are alike to within a factor of 1 + d. An exponential key of any rate falls in
    there with a probability of at most d / e, so the slices stay small whatever the weights are.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-18))) * F.ceil(n_docs / (math.e * SLICE_DOCS)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds each source's ``target`` to a table of ``source, source_size``.

    All sizes together are shared out by weight. Sources are filled in the order in which they reach
    their limit; what a full source cannot take is shared by the rest. The table holds one row per
    source, so one task sorts it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    shared = (
        sizes.withColumn("weight", weights[(F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)])
        .withColumn("limit", F.col("source_size") * float(MAX_EPOCHS))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("room", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("room") / F.col("open_weight"))
        .withColumn("full", F.col("level") >= F.col("full_at"))
    )
    level = F.min(F.when(~F.col("full"), F.struct("full_at", "source", "level"))).over(everything)["level"]
    return shared.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level)).drop("weight", "limit", "full_at", "room", "open_weight", "level", "full")


def source_plan(stage: Stage, measured: DataFrame) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``epochs`` and ``last_key``, the largest key of the partial epoch.

    ``measured`` holds ``source, size, key`` per document. A source is cut into slices of its
    key range; their totals show in which slice the budget ends, and only that slice is sorted.
    The tables of one row per source are written to ``stage``: Spark then knows their size and broadcasts
    them while they are small, so that a source holding most documents is not dealt to one task.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    plan = source_targets(sizes).withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)))
    plan = stage.put(plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    named = plan.select(F.col("source").alias("of"), "n_docs", "rest")
    sliced = measured.join(named, measured["source"].eqNullSafe(named["of"])).withColumn("slice", slice_of(F.col("key"), F.col("n_docs")))
    before = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("of", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest")).withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    last = stage.put(totals.where("start <= rest").groupBy("of").agg(F.max(F.struct("slice", "start")).alias("at")).select(F.col("of").alias("in_source"), F.col("at.slice").alias("in_slice"), F.col("at.start").alias("start")))
    edge = sliced.join(last, sliced["of"].eqNullSafe(last["in_source"]) & (sliced["slice"] == last["in_slice"]))
    running = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    taken = edge.groupBy("of", "key").agg(F.sum("size").alias("words"), F.first("start").alias("start"), F.first("rest").alias("rest"))
    taken = taken.withColumn("middle", F.col("start") + F.sum("words").over(running) - F.col("words") / 2)
    # a document is taken if that brings the total nearer to the budget; none in the slice: all before it
    cut = taken.groupBy("of").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("in_edge"), F.min("key").alias("edge_start"))
    cut = cut.select("of", F.coalesce("in_edge", F.col("edge_start") * (1 - 1e-12)).alias("last_key"))
    return stage.put(plan.join(cut, plan["source"].eqNullSafe(cut["of"]), "left").select("source", "source_size", "target", "epochs", "last_key"))


def with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the source's plan and ``copies``, how often the mix takes each row."""
    plan = plan.withColumnRenamed("source", "of")
    partial = F.coalesce((F.col("key") <= F.col("last_key")).cast("long"), F.lit(0))
    return measured.join(plan, measured["source"].eqNullSafe(plan["of"]), "left").withColumn("copies", F.least(F.col("epochs") + partial, F.lit(MAX_EPOCHS)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, key`` for every row."""
    text = F.col("text")
    sized = docs.select("doc_id", "source", word_count(text).alias("size"), quality_weight(text).alias("weight"), F.xxhash64("doc_id", "text").alias("row_hash"))
    return sized.select("doc_id", "source", "size", sampling_key(F.col("row_hash"), F.col("weight")).alias("key"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, source_size, target, taken`` (words the mix takes from it)."""
    stage = Stage(docs.sparkSession, "mix")
    measured = stage.put(measure(docs))
    mixed = with_copies(measured, source_plan(stage, measured))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it, with their columns as they are.

    Null texts and texts without a word have size 0 and stay within the budget whatever their
    number. Rows equal in id and text share a key, so a partial epoch takes all of them or none.
    """
    stage = Stage(docs.sparkSession, "mix")
    plan = source_plan(stage, stage.put(measure(docs).select("source", "size", "key")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source"), sampling_key(F.xxhash64("doc_id", "text"), quality_weight(F.col("text"))).alias("key"))
    return with_copies(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
