"""A trie of conversations by their turns, built as a burst trie.

Conversations start in one container under the trie's head. A container with too many different
conversations bursts: it becomes a node of the head, and what is left of its conversations is dealt to one
container for each next turn. The containers that remain are small; each is sorted and swept once, which
opens and closes its nodes in order. Head nodes then add up what lies below them.

Equal conversations are counted once from the start, so copies neither fill a container nor make it burst
again and again. Turns are compared by 64-bit hashes among those that follow the same beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubrecon.llm.staging import Stage

#: Different conversations a container may hold.
CONTAINER = 4096
#: Ids packed into one string are at most 2**PACK_BITS apart.
PACK_BITS = 12
NOBODY = hashlib.sha256(b"").hexdigest()
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SEQUENCES = "path array<long>, sizes array<long>, n long, conv_id long, ends_sha256 string"


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation from packs of ids sorted by conversation and id."""
    names = [c.split()[0] for c in SEQUENCES.split(", ")]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    last, row, digest = None, None, None
    for batch in batches:
        out = []
        for pack in batch.to_pylist():
            if (pack["one"], pack["two"]) != last:
                if row:
                    out.append([*row, digest.hexdigest()])
                last, digest = (pack["one"], pack["two"]), hashlib.sha256()
                row = [pack["path"], pack["sizes"], 0, pack["conv_id"]]
            else:
                digest.update(b",")
            row[2] += pack["n"]
            digest.update(pack["ids"].encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names=names)
    if row:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip([*row, digest.hexdigest()], kinds, strict=True)], names=names)


class Node:
    """A node whose subtree is still being read."""

    def __init__(self, depth: int, size: int):
        self.depth, self.size = depth, size
        self.conv_id, self.n_convs, self.n_leaves, self.saved = None, 0, 0, 0
        self.ends = NOBODY
        self.children: list[tuple] = []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def close(self) -> tuple:
        """The node's row without its parent; children wait for the parent's id, known only now."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.size
        return self.conv_id, self.depth, self.n_convs, len(self.children), self.n_leaves, self.saved, self.ends


def sweep(rows: Iterator[dict]) -> Iterator[tuple]:
    """Nodes of containers whose conversations come in order: rows of ``NODE``, and the heads above a container's top."""
    stack: list[Node] = []
    last = None

    def fold(depth: int) -> Iterator[tuple]:
        """Closes all nodes deeper than ``depth``."""
        while stack and stack[-1].depth > depth:
            node = stack.pop()
            row = node.close()
            for child in node.children:
                yield (*child[:2], node.conv_id, *child[2:], None)
            if stack:
                up = stack[-1]
                up.add(node.conv_id, node.n_convs)
                up.n_leaves += node.n_leaves
                up.saved += node.saved
                up.children.append(row)
            else:
                yield (*row[:2], last["parent"], *row[2:], last["above"])

    for row in rows:
        path, top = row["path"], row["depth"]
        if last is None or (row["depth"], row["container"]) != (last["depth"], last["container"]):
            yield from fold(-1)
            stack.append(Node(top, row["sizes"][top - 1] if top else 0))
            shared = top
        else:
            before, shared = last["path"], top
            while shared < min(len(path), len(before)) and path[shared] == before[shared]:
                shared += 1
            yield from fold(shared)
        stack += [Node(d, row["sizes"][d - 1]) for d in range(shared + 1, len(path) + 1)]
        stack[-1].add(row["conv_id"], row["n"])
        stack[-1].ends = row["ends_sha256"]
        last = row
    yield from fold(-1)


SWEPT = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, above array<long>"


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [*[pa.int64()] * 7, pa.string(), pa.list_(pa.int64())]
    out = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names=[*NODE, "above"])

    for row in sweep(r for b in batches for r in b.to_pylist()):
        out.append(row)
        if len(out) == 10_000:
            yield batch()
            out = []
    if out:
        yield batch()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A conversation's turns are ordered by ``turn``, null first; equal ones come in a fixed order. Null roles
    and texts count as empty, repeated rows as turns of their own, and rows without ``conv_id`` are left
    out. ``conversations`` may name further ``conv_id`` that have no turns. Without any conversation there is
    no node. One conversation's turns (not their texts) must fit in a task.

    Columns: ``conv_id``, the smallest of a conversation that begins this way; ``depth``, the number of turns;
    ``parent_conv_id``, that of the beginning one turn shorter (root: null); ``n_convs``, conversations that
    begin this way; ``n_children``; ``n_leaves`` below or at the node; ``saved_tokens``, characters that need
    not be read again if each beginning in the subtree is read once; ``ends_sha256``, SHA-256 of the ids
    of conversations that end here, in order, joined by commas.
    """
    stage = Stage(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.struct("turn", F.xxhash64(role, text).alias("id"), F.char_length(text).cast("long").alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    whole = whole.select("conv_id", F.col("steps.id").alias("path"), F.col("steps.size").alias("sizes"))

    # equal conversations become one row; their ids travel in packs, so that no task sorts them all
    packs = whole.groupBy(F.xxhash64("path").alias("one"), F.xxhash64(F.lit(1), "path").alias("two"), F.shiftright("conv_id", PACK_BITS).alias("pack")).agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    distinct = packs.repartition("one", "two").sortWithinPartitions("one", "two", "pack").mapInArrow(_sequences, SEQUENCES)

    depth, heads, containers = 0, [], []
    live = stage.put(distinct.withColumns({"container": F.xxhash64(F.array().cast("array<long>")), "parent": F.lit(None).cast("long"), "above": F.array().cast("array<long>")}))
    while True:
        own_size = F.first(F.element_at("sizes", depth) if depth else F.lit(0)).alias("size")
        ends = F.max(F.when(F.size("path") == depth, F.col("ends_sha256"))).alias("ends_sha256")
        full = live.groupBy("container").agg(F.count("*").alias("rows"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), own_size, ends, F.first("parent").alias("parent_conv_id"), F.first("above").alias("above"))
        full = stage.put(full.where(F.col("rows") > CONTAINER).withColumn("depth", F.lit(depth).cast("long")))
        if full.isEmpty():
            break
        heads.append(full)
        dealt = stage.put(live.join(full.select("container", F.col("conv_id").alias("burst")), "container", "left"))
        containers.append(dealt.where("burst is null").drop("burst").withColumn("depth", F.lit(depth)))
        depth += 1
        live = dealt.where((F.col("burst").isNotNull()) & (F.size("path") >= depth)).withColumns(
            {"above": F.concat("above", F.array("container")), "parent": F.col("burst"), "container": F.xxhash64(F.slice("path", 1, depth))}
        ).drop("burst")
    containers.append(live.withColumn("depth", F.lit(depth)))

    every = containers[0]
    for some in containers[1:]:
        every = every.unionByName(some)
    nodes = every.repartition("depth", "container").sortWithinPartitions("depth", "container", "path").mapInArrow(_sweep, SWEPT)
    if not heads:
        return nodes.select(NODE)
    nodes = stage.put(nodes)
    return nodes.select(NODE).unionByName(_head_nodes(heads, nodes.where("above is not null")).select(NODE))


def _head_nodes(heads: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Rows of the burst containers, given the top nodes of those that remain."""
    head = heads[0]
    for some in heads[1:]:
        head = head.unionByName(some)
    own = head.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("size"))
    below = tops.select("above", F.size("above").alias("level"), "n_leaves", "saved_tokens").unionByName(
        own.select(F.concat("above", F.array("container")).alias("above"), F.size("above").alias("level"), F.lit(0).cast("long").alias("n_leaves"), "saved_tokens")
    )
    shares = below.select(F.posexplode("above").alias("depth", "container"), "level", "n_leaves", "saved_tokens")
    is_child = (F.col("depth") == F.col("level") - 1).cast("long")
    sums = shares.groupBy(F.col("depth").cast("long").alias("depth"), "container").agg(F.sum(is_child).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return head.join(sums, ["depth", "container"]).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY)))
