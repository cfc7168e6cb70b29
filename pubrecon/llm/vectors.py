"""Near-duplicate embeddings: all pairs by cosine, computed in tiles of 8-bit integers.

Each unit vector is rounded to whole numbers from -127 to 127 times a scale of its own. The product
of two rounded vectors differs from the true cosine by no more than their rounding errors allow, so
most pairs are decided by the integer product alone; only those within the bound of the threshold
are computed again in double precision. Tiles are spread over tasks, and a task returns one row per
linked vector (its number of links and a smaller member of its group), never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubrecon.llm.jaccard import forest
from pubrecon.llm.staging import Stage
from pubrecon.operators.components import connected_components

THRESHOLD = 0.9
#: Fewest vectors per block of the grid of tasks, and vectors per side of a tile within a task.
BLOCK, TILE = 4096, 1024
#: Each vector is sent once per block. So there are no more than SIDES blocks, enough to keep many tasks
#: busy, until a block would hold more than BLOCK_VALUES numbers.
SIDES, BLOCK_VALUES = 8, 2 << 20
#: Most tasks for the grid; beyond that a task compares several pairs of blocks.
MOST_TASKS = 20_000
#: Covers the rounding of single-precision arithmetic on the scaled products.
SLACK = 1e-5


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64, copy=False)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Quantised:
    """Unit vectors rounded to 8-bit codes, with each vector's scale and exact rounding error."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.abs(vectors).max(1) / 127
        codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(vectors - codes * self.scale[:, None], axis=1) + 1e-12
        # sums of up to 1,040 products of codes are exact in single precision
        self.codes = codes.astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)


def linked(a: Quantised, b: Quantised, threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of the two sides have a cosine of ``threshold`` or more."""
    cosine = (a.codes @ b.codes.T) * a.scale[:, None].astype(np.float32) * b.scale.astype(np.float32)
    bound = (a.error[:, None] + (1 + a.error[:, None]) * b.error + SLACK).astype(np.float32)
    hit = cosine >= threshold + bound
    i, j = np.nonzero((cosine >= threshold - bound) & ~hit)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        hit[i[part], j[part]] = np.einsum("ij,ij->i", a.vectors[i[part]], b.vectors[j[part]]) >= threshold
    return hit


def block_count(rows: Column, length: Column) -> Column:
    """Into how many blocks to part ``rows`` vectors of one length."""
    largest = F.greatest(F.lit(BLOCK), F.floor(F.lit(BLOCK_VALUES) / length))
    return F.greatest(F.least(F.ceil(rows / BLOCK), F.lit(SIDES)), F.ceil(rows / largest))


def _compare(table: pa.Table) -> pa.Table:
    """Links within one block, or between two: ``vec_id, n_links, member`` per linked vector."""
    table = table.combine_chunks()
    x, y = table.column("x")[0].as_py(), table.column("y")[0].as_py()
    values = table.column("vector").combine_chunks()
    rows = unit(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1))
    ids, block = table.column("vec_id").to_numpy(), table.column("block").to_numpy()
    sides = [np.flatnonzero(block == s) for s in ((x,) if x == y else (x, y))]
    tiles = [[(own[at : at + TILE], Quantised(rows[own[at : at + TILE]])) for at in range(0, len(own), TILE)] for own in sides]
    counts = np.zeros(len(ids), np.int64)
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    for k, (i, a) in enumerate(tiles[0]):
        for j, b in tiles[0][k:] if x == y else tiles[1]:
            hit = linked(a, b)
            if i is j:
                np.fill_diagonal(hit, False)
            counts[i] += hit.sum(1)
            if i is not j:
                counts[j] += hit.sum(0)
            p, q = np.nonzero(hit)
            if len(p):
                ends.append(forest(ids[i[p]], ids[j[q]]))
    if not ends:
        return pa.table({"vec_id": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()), "member": pa.array([], pa.int64())})
    node, low = forest(*(np.concatenate(e) for e in zip(*ends, strict=True)))
    member = dict(zip(node.tolist(), low.tolist(), strict=True))
    has = np.flatnonzero(counts)
    return pa.table({"vec_id": ids[has], "n_links": counts[has], "member": pa.array([member.get(v, v) for v in ids[has].tolist()], pa.int64())})


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """Columns ``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Vectors that are null, empty, zero or hold a null or non-finite component link with nothing, as do
    rows without ``vec_id`` (kept, with a null component). Of rows that repeat an id, the smallest
    vector speaks for all. Vectors of different lengths are not compared.
    """
    stage = Stage(embeddings.sparkSession, "vectors")
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    # single precision is sent as it is, and computed with in double
    kind = "array<float>" if embeddings.schema["embedding"].dataType.elementType == T.FloatType() else "array<double>"
    valid = embeddings.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min(F.col("embedding").cast(kind)).alias("vector"))
    valid = stage.put(valid.withColumn("length", F.size("vector")))
    blocks = valid.groupBy("length").agg(block_count(F.count("*"), F.col("length")).alias("blocks"))
    spread = valid.join(blocks, "length").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = spread.select("length", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "vec_id", "vector")
    # a pair of blocks takes few bytes but much work, so their number decides on that of the tasks, not their size
    pairs = blocks.agg(F.sum(F.expr("blocks * (blocks + 1)"))).first()[0] or 1
    cells = cells.repartition(int(min(pairs, MOST_TASKS)), "length", "x", "y")
    links = stage.put(cells.groupBy("length", "x", "y").applyInArrow(_compare, "vec_id long, n_links long, member long"))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links, "vec_id", "member").withColumnRenamed("node", "vec_id")
    out = embeddings.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
