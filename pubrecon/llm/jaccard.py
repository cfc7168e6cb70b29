"""Exact similarity join of documents on their word shingles (Jaccard), by partitioning the shingle universe.

If two sets are similar enough, they differ in at most D shingles. Hash all possible shingles into
more than D segments: then the two sets agree exactly on at least one segment (pigeonhole). So every
document is indexed under a hash of its part in each segment, and looks up D + 1 of them. A segment may
also count twice, if the lookup covers all parts that differ by one shingle (one-deletion
neighbourhoods). Each document spends its lookups where they cost least: parts with a rare
shingle first, then doubled segments, and parts that many documents share, or empty ones, last.

How many segments there are depends on the size band of the sets compared. Documents that meet form
candidate groups. Large groups, as of pages made from one template, are first split by what their texts
have of their own; within a group all intersections are computed exactly, in blocks, as products of
matrices over the shingles that the group shares. Only a spanning forest of the links leaves a task.
Exact copies count as one set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubrecon.llm.staging import Stage
from pubrecon.llm.text import mixed, shingles
from pubrecon.operators.components import connected_components
from pubrecon.operators.joins import may_match

WIDTH = 5
#: Two sets link if 100 * shared >= PERCENT * all.
PERCENT = 80
#: A shingle in more than this share of a batch's documents (and in at least MIN_FREQUENT) is frequent.
FREQUENT_SHARE, MIN_FREQUENT = 0.001, 20
#: Every DOUBLED-th segment, and each one of sets up to SMALL shingles, can count twice.
DOUBLED, SMALL = 8, 64
#: Shingles per index bucket, and documents per block of a candidate group. Keys are compared by 32 bits
#: within a bucket, so larger buckets bring more texts together by chance.
BUCKET_SHINGLES, BLOCK_DOCS = 1 << 20, 1024
#: Documents indexed at a time; their keys are held in memory together.
INDEX_DOCS = 4096
INDEX = "bucket int, keys binary, refs binary, sets binary, names binary"
COLUMNS = 4096
#: About so many texts of a large group show what its texts have in common.
SAMPLE = 64
#: Columns that mark a row's text, and whether it may be left out, while rows are chosen; unlike the names of any input.
TEXT_ID, IN_DOUBT = "text_id of keep_one_of_each", "in doubt of keep_one_of_each"

U = np.uint64
ONE_MORE = U(0x6A09E667F3BCC909)  # marks lookups for a part with one more shingle


def band_of(size: int) -> int:
    """Sizes in one band differ by less than the similarity allows, so partners lie in the same or the next band."""
    band = 0
    while band_top(band) < size:
        band += 1
    return band


def band_top(band: int, _tops: list[int] = [1]) -> int:
    while len(_tops) <= band:
        _tops.append(max(_tops[-1] + 1, _tops[-1] * 100 // PERCENT))
    return _tops[band]


def most_different(a: int, b: int) -> int:
    """The largest number of shingles in which linked sets of these sizes can differ."""
    return (a + b) * (100 - PERCENT) // (100 + PERCENT)


def signatures(own: np.ndarray, frequent: np.ndarray, band: int, index: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which the set ``own`` is stored (if ``index``) and looked up in a size band; and which are lookups."""
    top = band_top(band)
    segments = most_different(top, top * 100 // PERCENT) + 1
    spread = mixed(own ^ U(band * 2 + 1))
    order = np.argsort(spread % U(segments), kind="stable")
    place = (spread[order] % U(segments)).astype(np.int64)
    values = mixed(spread[order] + U(band))
    counts = np.bincount(place, minlength=segments)
    ends = np.cumsum(counts)
    sums = np.concatenate([np.zeros(1, U), np.cumsum(values, dtype=U)])
    salt = mixed(np.arange(segments, dtype=U) * U(1 << 20) + U(band))
    whole = sums[ends] - sums[ends - counts] + salt
    rare = np.bincount(place, weights=~frequent[order], minlength=segments)
    doubled = np.ones(segments, bool) if top <= SMALL else np.arange(segments) % DOUBLED == 0

    needed = most_different(len(own), min(len(own), top)) + 1
    good = rare > 0
    once, twice = good.copy(), np.zeros(segments, bool)
    spare = int(good.sum()) - needed
    if spare > 0:  # drop the smallest parts, which most documents share
        drop = np.argsort(np.where(good, counts, 1 << 30), kind="stable")[:spare]
        once[drop] = False
    elif spare < 0:
        # each doubled segment saves a lookup of a part without any rare shingle
        best = np.flatnonzero(good & doubled & (rare > 1))
        twice[best[np.argsort(counts[best], kind="stable")][:-spare]] = True
        spare += int(twice.sum())
        if spare < 0:
            rest = np.flatnonzero(~good)
            cost = np.where(counts[rest] > 0, -counts[rest], 1)
            once[rest[np.argsort(cost, kind="stable")][:-spare]] = True
            spare += min(-spare, len(rest))
        if spare < 0:
            more = np.flatnonzero(doubled & once & ~twice)
            twice[more[:-spare]] = True

    lookups = [whole[once]]
    less = whole[place] - values  # each part without one of its shingles
    if twice.any():
        lookups += [whole[twice] + ONE_MORE, less[twice[place]]]
    found = np.concatenate(lookups)
    if not index:
        return mixed(found), np.ones(len(found), bool)
    stored = np.concatenate([whole[~once], less[doubled[place]] + ONE_MORE])
    return mixed(np.concatenate([found, stored])), np.arange(len(found) + len(stored)) < len(found)


def set_id(own: np.ndarray) -> int:
    """One number for the whole set, the same in every process."""
    return int(mixed(mixed(own).sum(dtype=U, keepdims=True) + U(len(own)))[0] >> U(1))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same connected components: each node and the smallest one it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while len(u):
        low = np.minimum(label[u], label[v])
        np.minimum.at(label, label[u], low)
        np.minimum.at(label, label[v], low)
        while (up := label[label]).tobytes() != label.tobytes():
            label = up
        apart = label[u] != label[v]
        u, v = u[apart], v[apart]
    own = label != np.arange(len(nodes))
    return nodes[own], nodes[label[own]]


def _texts(column: pa.Array) -> Iterator[bytes]:
    return ((t.as_py() or "").encode("utf-8", "replace") for t in column)


def _sets(docs: DataFrame) -> DataFrame:
    """Per document a row with its set; and rows ``shingle, n`` that count what is often found in a batch.

    ``text_id`` tells apart the texts of rows that share a ``doc_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_id", "set_id", "n_shingles", "band", "shingle", "n"]
        for batch in batches:
            sets = [shingles(t, WIDTH) for t in _texts(batch.column(1))]
            ids = pa.array([set_id(own) if len(own) else None for own in sets], pa.int64())
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), ids, pa.array([len(own) for own in sets], pa.int64()), pa.array([band_of(len(own)) for own in sets], pa.int64()), none, none], names=names)
            found, counts = np.unique(np.concatenate([np.zeros(0, U), *sets]), return_counts=True)
            often = counts >= max(2, FREQUENT_SHARE / 2 * len(sets))
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([none] * 5 + [pa.array(found[often].view(np.int64)), pa.array(counts[often])], names=names)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")).mapInArrow(run, "doc_id long, text_id long, set_id long, n_shingles long, band long, shingle long, n long")


def frequent_shingles(counts: DataFrame, documents: int) -> np.ndarray:
    """Shingles in more than ``FREQUENT_SHARE`` of the documents, sorted; they only guide the choice of lookups.

    Their number is bounded by the mean set size over that share, whatever the corpus.
    """
    enough = max(MIN_FREQUENT, FREQUENT_SHARE * documents)
    rows = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= enough).select("shingle").toArrow()
    return np.sort(rows.column(0).to_numpy().astype(np.int64).view(U))


def _planes(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Values with their first bytes together, then their second ones, and so on: high bytes that are all zero compress away."""
    kind = np.dtype(kind)
    return np.ascontiguousarray(values.astype(kind, copy=False)).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: str = "<u4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _steps(numbers: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as the steps between them; numbers close to each other take about a byte each."""
    return _planes(np.diff(numbers, prepend=0), "<i8")


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data, "<i8"))


def buckets_of_bands(shingles_of: dict[int, int]) -> np.ndarray:
    """Where the buckets of each size band start, and at last their number, given the bands' shingles.

    Sets share keys in two bands at most. With buckets of their own for each band, two similar sets meet
    in few buckets rather than in all, so the links found do not multiply with the number of buckets.
    """
    held = [shingles_of.get(b, 0) + shingles_of.get(b + 1, 0) for b in range(max(shingles_of, default=0) + 1)]
    return np.cumsum([0] + [max(1, -(-n // BUCKET_SHINGLES)) for n in held])


def _packed(key: np.ndarray, ref: np.ndarray, sets: np.ndarray, buckets: int, bucket: np.ndarray | None = None) -> list[pa.Array]:
    """Bucket numbers, and per bucket its keys, refs and sets. A ref is twice the position in ``sets``, plus 1 for a lookup.

    Keys are in order and stored as the steps between them, and so are sets, which are given in order.
    Keys are dealt evenly unless ``bucket`` gives the bucket of each.
    """
    bucket = (key % U(buckets)).astype(np.int32) if bucket is None else bucket
    order = np.lexsort([key, bucket])
    key, ref = (key[order] >> U(32)).astype(np.uint32), ref[order]
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    packed = [[], [], []]
    for b in range(buckets):
        own = ref[ends[b] : ends[b + 1]]
        used, local = np.unique(own >> np.uint32(1), return_inverse=True)
        packed[0].append(_planes(np.diff(key[ends[b] : ends[b + 1]], prepend=np.uint32(0))))
        packed[1].append(_planes(local.astype(np.uint32) * np.uint32(2) + (own & np.uint32(1))))
        packed[2].append(_steps(sets[used]))
    return [pa.array(np.arange(buckets, dtype=np.int32)), *(pa.array(x, pa.binary()) for x in packed)]


def _index_rows(keys: list[np.ndarray], refs: list[np.ndarray], ids: np.ndarray, buckets: int, places: list[np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    """The index of up to ``INDEX_DOCS`` sets: their packed keys per bucket, and one row that names the sets.

    Buckets know the sets by consecutive numbers. Set ids are spread over 64 bits, and repeating them in
    every bucket would take more than the keys once there are many buckets.
    """
    first = set_id(mixed(ids.view(U)) + np.arange(len(ids), dtype=U)) // INDEX_DOCS * INDEX_DOCS
    numbers = first + np.arange(len(ids))
    names = INDEX.replace(",", "").split()[::2]
    yield pa.RecordBatch.from_arrays([*_packed(np.concatenate(keys), np.concatenate(refs), numbers, buckets, np.concatenate(places) if places else None), pa.nulls(buckets, pa.binary())], names=names)
    named = [b"", b"", _steps(numbers), ids.tobytes()]
    yield pa.RecordBatch.from_arrays([pa.array([first // INDEX_DOCS % buckets], pa.int32()), *(pa.array([x], pa.binary()) for x in named)], names=names)


def _index(docs: DataFrame, frequent: np.ndarray, starts: np.ndarray) -> DataFrame:
    """Keys of all sets with their lookup flags, packed per batch and bucket; ``starts`` is from ``buckets_of_bands``."""
    often = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = often.value
        for batch in (b.slice(at, INDEX_DOCS) for b in batches for at in range(0, b.num_rows, INDEX_DOCS)):
            keys, refs, places = [], [], []
            first: dict[int, int] = {}
            for t in _texts(batch.column(0)):
                own = shingles(t, WIDTH)
                if not len(own) or (name := set_id(own)) in first:
                    continue
                ref = first[name] = len(first)
                at = np.searchsorted(known, own)
                hot = known[np.minimum(at, len(known) - 1)] == own if len(known) else np.zeros(len(own), bool)
                band = band_of(len(own))
                for b in (band, band - 1) if band else (band,):
                    key, lookup = signatures(own, hot, b, index=b == band)
                    keys.append(key)
                    refs.append((np.uint32(ref * 2) + lookup).astype(np.uint32))
                    places.append((starts[b] + (key % U(starts[b + 1] - starts[b])).astype(np.int64)).astype(np.int32))
            if keys:
                yield from _index_rows(keys, refs, np.array(list(first), np.int64), int(starts[-1]), places)

    return docs.select("text").mapInArrow(run, INDEX)


def _meet(table: pa.Table) -> pa.Table:
    """Candidate links of one bucket: sets under the same key, at least one of which looked it up; and names of sets."""
    keys, sets, lookups = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    numbers, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, r, s, n in zip(*(table.column(c) for c in ("keys", "refs", "sets", "names")), strict=True):
        if n.is_valid:
            numbers.append(_from_steps(s.as_py()))
            names.append(np.frombuffer(n.as_py(), np.int64))
            continue
        ref = _from_planes(r.as_py())
        keys.append(np.cumsum(_from_planes(k.as_py()), dtype=np.uint32))
        sets.append(_from_steps(s.as_py())[ref >> np.uint32(1)])
        lookups.append((ref & np.uint32(1)).astype(bool))
    key, own, lookup = map(np.concatenate, (keys, sets, lookups))
    order = np.lexsort([~lookup, key])  # a lookup comes first, if there is one
    key, own, lookup = key[order], own[order], lookup[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    head = np.repeat(starts, np.diff(np.append(starts, len(key))))
    linked = lookup[head] & (own != own[head]) if len(key) else np.zeros(0, bool)
    a, b = forest(own[linked], own[head][linked])
    numbers, names = np.concatenate(numbers), np.concatenate(names)
    return pa.table({"a": np.append(a, numbers), "b": np.append(b, names), "is_name": np.arange(len(a) + len(names)) >= len(a)})


def _candidate_groups(stage: Stage, index: DataFrame) -> DataFrame:
    """Columns ``node, component``: the sets that meet others in the index, and their group."""
    met = stage.put(index.groupBy("bucket").applyInArrow(_meet, "a long, b long, is_name boolean"))
    groups = connected_components(met.where("not is_name").select("a", "b"))
    names = met.where("is_name").select(F.col("a").alias("node"), F.col("b").alias("set_id"))
    # a set that several batches hold has several numbers, all in one group
    return stage.put(groups.join(names, "node").select(F.col("set_id").alias("node"), "component").distinct())


def _common(table: pa.Table) -> pa.Table:
    """Shingles in a quarter or more of the given texts of one group, so at most four times a set's mean size."""
    sets = [shingles(t, WIDTH) for t in _texts(table.column("text"))]
    found, counts = np.unique(np.concatenate(sets), return_counts=True)
    return pa.table({"group": table.column("group")[:1], "common": pa.array([found[4 * counts >= len(sets)].tobytes()], pa.binary())})


def prefix(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The first shingles of a set, those outside ``common`` before the others; linked sets share at least one of them."""
    late = np.isin(own, common, assume_unique=True)
    return own[np.argsort(late, kind="stable")][: len(own) - -(-PERCENT * len(own) // 100) + 1]


def _prefixes(buckets: int):
    """The prefixes of a batch's sets as index keys, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, INDEX_DOCS) for b in batches for at in range(0, b.num_rows, INDEX_DOCS)):
            keys = []
            for group, text, common in zip(batch.column(0).to_pylist(), _texts(batch.column(2)), batch.column(3), strict=True):
                own = prefix(shingles(text, WIDTH), np.frombuffer(common.as_py() or b"", U))
                keys.append(mixed(own ^ U(group)))
            refs = [np.full(len(k), 2 * i + 1, np.uint32) for i, k in enumerate(keys)]
            yield from _index_rows(keys, refs, batch.column(1).to_numpy(), buckets)

    return run


def _split_groups(stage: Stage, texts: DataFrame, buckets: int) -> DataFrame:
    """Candidate groups (``node, component``) within large ones, given ``group, set_id, text`` and the group's ``blocks``.

    Texts made from one template meet under parts that hold nothing but the template. What they have of
    their own comes first in their prefixes, so those that share too little fall apart. A sample of each
    group tells what is common; it only orders the shingles, and any order loses no link.
    """
    texts = stage.put(texts)
    sample = texts.where(F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks") * (BLOCK_DOCS // SAMPLE)) == 0)
    common = stage.put(sample.select("group", "text").groupBy("group").applyInArrow(_common, "group long, common binary"))
    keyed = texts.join(common, "group", "left").select("group", "set_id", "text", "common")
    return _candidate_groups(stage, keyed.mapInArrow(_prefixes(buckets), INDEX))


def _linked(sets: list[np.ndarray], other: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all linked pairs among ``sets``, or between them and ``other``."""
    every = sets + (other or [])
    if len(every) == 2:
        shared = len(np.intersect1d(*every, assume_unique=True))
        hit = 100 * shared >= PERCENT * (len(every[0]) + len(every[1]) - shared)
        return (np.zeros(1, np.int64), np.full(1, 1 - bool(other))) if hit else (np.zeros(0, np.int64),) * 2
    sizes = np.array([len(s) for s in every])
    shingle, column, counts = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(every)), sizes)
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    split = len(sets) if other else 0
    common = np.zeros((len(sets), len(every) - split), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        x = np.zeros((len(every), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        x[row[low:high], column[low:high] - start] = 1
        common += x[: len(sets)] @ x[split:].T
    hit = 100 * common >= PERCENT * (sizes[: len(sets), None] + sizes[None, split:] - common)
    return np.nonzero(hit if other else np.triu(hit, 1))


def _verify(table: pa.Table) -> pa.Table:
    """A spanning forest of the exact links in each candidate group of the table."""
    groups: dict[tuple, dict[int, dict[int, np.ndarray]]] = {}
    for group, x, y, block, own, text in zip(*(table.column(c).to_pylist() for c in ("group", "x", "y", "block", "set_id", "text")), strict=True):
        groups.setdefault((group, x, y), {}).setdefault(block, {})[own] = text
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    for (_, x, y), blocks in groups.items():
        first, second = blocks.get(x, {}), blocks.get(y, {}) if x != y else {}
        if len(first) + len(second) < 2 or x != y and not (first and second):
            continue
        ids = np.array([*first, *second], np.int64)
        i, j = _linked([shingles(t.encode("utf-8", "replace"), WIDTH) for t in first.values()], [shingles(t.encode("utf-8", "replace"), WIDTH) for t in second.values()] or None)
        found.append(forest(ids[i], ids[j + (len(first) if second else 0)]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"a": a, "b": b})


def _similar_rows(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id, text_id, n_shingles, class`` for every row; ``class`` is the same for linked texts, null without shingles."""
    stage = Stage(docs.sparkSession, "jaccard")
    parts = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sets = stage.put(_sets(docs))
    members = sets.where("n is null").select("doc_id", "text_id", "set_id", "n_shingles")
    bands = sets.where("n is null").groupBy("band").agg(F.count("*"), F.sum("n_shingles")).collect()
    starts = buckets_of_bands({band: size for band, _, size in bands})
    buckets = int(starts[-1])
    # the index is larger than anything else here, so it goes to its buckets without being stored first
    frequent = frequent_shingles(sets.where("n is not null"), sum(n for _, n, _ in bands))
    groups = _candidate_groups(stage, _index(docs, frequent, starts))

    one = members.where("doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_id")).alias("one")).select("set_id", "one.*")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))

    def with_texts(groups: DataFrame, sizes: DataFrame) -> DataFrame:
        """One text per set. Only texts of candidates are moved, not the whole table."""
        picked = groups.join(sizes, "component").join(one, F.col("node") == F.col("set_id"))
        picked = stage.put(picked.select("doc_id", "text_id", "set_id", F.col("component").alias("group"), "blocks"))
        wanted = may_match(keyed, picked, ["doc_id", "text_id"], "wanted").where("wanted")
        return wanted.join(picked, ["doc_id", "text_id"]).select("group", "set_id", "text", "blocks")

    def sizes_of(groups: DataFrame) -> DataFrame:
        """Groups of two or more; exact copies alone are one set."""
        return groups.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component", F.ceil(F.col("n") / BLOCK_DOCS).alias("blocks"))

    large = stage.put(sizes_of(groups).where("blocks > 1"))
    if not large.isEmpty():
        parts_of_large = _split_groups(stage, with_texts(groups, large), buckets)
        groups = stage.put(groups.join(large, "component", "left_anti").select("node", "component").union(parts_of_large))

    # large groups are compared block by block, small ones share tasks
    texts = with_texts(groups, sizes_of(groups)).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    task = F.when(F.col("blocks") > 1, F.xxhash64("group", "x", "y")).otherwise(F.pmod(F.xxhash64("group"), F.lit(8 * int(parts))))
    cells = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")}).select(task.alias("task"), "group", "x", "y", "block", "set_id", "text")
    links = stage.put(cells.groupBy("task").applyInArrow(_verify, "a long, b long"))

    linked = connected_components(links).toDF("set_id", "component")
    return members.join(linked, "set_id", "left").select("doc_id", "text_id", "n_shingles", F.coalesce("component", "set_id").alias("class"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links. Texts that are null or without a
    word have no shingles and no links. Rows without ``doc_id`` link with nothing and have a null
    component; rows that repeat an id are each judged by their own text.
    """
    rows = _similar_rows(docs)
    smallest = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "class", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row of each group of linked texts, the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so a repeated id loses no text of its own; of rows equal in both,
    one stays. Columns stay as they are. Rows without ``doc_id`` and texts without words stay too.
    """
    row = ["doc_id", "text_id"]
    found = _similar_rows(docs).where("doc_id is not null and class is not null").groupBy(*row).agg(F.first("class").alias("class"), F.count("*").alias("times"))
    first = found.groupBy("class").agg(F.min(F.struct(*row)).alias("first"))
    judged = Stage(docs.sparkSession, "one-of-each").put(found.join(first, "class").select(*row, "times", (F.struct(*row) == F.col("first")).alias("kept")).where("not kept or times > 1"))
    judged = judged.withColumnsRenamed({"doc_id": "judged_id", "text_id": TEXT_ID})
    keyed = may_match(docs.withColumn(TEXT_ID, F.xxhash64("text")), judged.withColumnRenamed("judged_id", "doc_id"), ["doc_id", TEXT_ID], IN_DOUBT)
    # most rows stay for certain, where they are
    doubted = keyed.where(F.col(IN_DOUBT))
    same = (doubted["doc_id"] == judged["judged_id"]) & (doubted[TEXT_ID] == judged[TEXT_ID])
    repeated = doubted.join(judged.where("kept"), same, "left_semi").dropDuplicates(["doc_id", TEXT_ID])
    return keyed.where(~F.col(IN_DOUBT)).unionByName(doubted.join(judged, same, "left_anti")).unionByName(repeated).drop(TEXT_ID, IN_DOUBT)
