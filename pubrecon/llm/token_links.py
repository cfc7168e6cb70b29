"""Links the tokens of two vocabularies that cover the same text, and counts in how many documents each pair meets.

Two tokens of a text, one of either vocabulary, are linked if their bytes overlap. Counting the pairs of
a corpus works like an external sort. Texts are encoded in blocks, and each block spills its records
(pair, document, times linked), dealt by the first token's id into parts and sorted into one compressed
run per part. Runs are merged by a heap, a bounded number at a time, until each part holds one list of
pairs with their numbers of documents. As that list is in order of the first token, its highest count is
known as soon as the token is passed. The same order then streams through the spilled records again and
returns each document its share. Only counts of pairs are merged across blocks, so a token that occurs
everywhere costs no task more than a common share of its records.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pubrecon.llm.staging import Stage
from pubrecon.llm.token_counts import encoder_for

#: Text per block, parts by first token, runs merged at once, and pairs taken from a run at a time.
BLOCK_BYTES, PARTS, FAN_IN, WINDOW = 4 << 20, 8, 32, 1 << 14
#: Pairs are numbers: the first token's id times SECOND plus the second token's id.
SECOND = 1 << 24
REPORT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def pack_sorted(pairs: np.ndarray) -> bytes:
    return pack(np.diff(pairs, prepend=0))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.int64))


class PieceEncoder:
    """Encodes with a sentence-piece vocabulary and knows the bytes each piece stands for."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i in range(size) for p in [self.library.id_to_piece(i)]]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, text: str) -> np.ndarray | None:
        """Token ids of ``text``, or None where its pieces do not spell a space and the text."""
        ids = self.library.encode(text, num_threads=1)
        return np.array(ids, np.int64) if b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode() else None


class Aligned:
    """Token ids and ends of both vocabularies for several texts on end, and how they meet."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (a, b))
        self.a_stops, self.b_stops = (np.cumsum([len(x) for x in side], dtype=np.int64) for side in (a, b))
        self.a_ends, self.b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        #: Both vocabularies end a token here. Every text ends at such a place.
        self.common = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        self.text_ends = np.where(self.a_stops > 0, np.append(self.a_ends, 0)[self.a_stops - 1], 0)

    def of_text(self, ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_ends, ends)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The pair and text of every link: two tokens overlap in exactly one stretch between ends of either."""
        ends = np.union1d(self.a_ends, self.b_ends)
        return self.a[np.searchsorted(self.a_ends, ends)] * SECOND + self.b[np.searchsorted(self.b_ends, ends)], self.of_text(ends)

    def group_digests(self, digits: np.ndarray) -> list[str]:
        """Per text the SHA-256 of its groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = np.searchsorted(self.common, self.a_ends), np.searchsorted(self.common, self.b_ends)
        size = digits.shape[1]
        parts = np.empty(len(self.a) + len(self.b), np.int64)
        a_first, b_first = (np.diff(g, prepend=-1) > 0 for g in (a_group, b_group))
        parts[np.arange(len(self.a)) + np.searchsorted(b_group, a_group)] = self.a + a_first * size
        parts[np.arange(len(self.b)) + np.searchsorted(a_group, b_group, "right")] = self.b + b_first * 2 * size
        written = digits.ravel()[parts]
        stops = self.a_stops + self.b_stops
        return [hashlib.sha256("".join(written[i:j].tolist())[1:].encode()).hexdigest() if j > i else "" for i, j in zip(np.append(0, stops[:-1]), stops, strict=True)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of up to ``BLOCK_BYTES``, or of one longer document."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, t in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(i.as_py())
            texts.append(t.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


SPILLED = "block long, part int, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, docs binary, places binary, times binary"


def _spill(first, second):
    """Per block one row for each document (part -1) and one run of records for each part."""
    schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for n, k in (c.split() for c in SPILLED.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_encoder, b_encoder = encoder_for(first), PieceEncoder(second.value)
        numbers = np.array([str(i) for i in range(max(len(a_encoder.sizes), len(b_encoder.sizes)))], object)
        digits = np.stack(["," + numbers, ";" + numbers, "|" + numbers])
        for number, (ids, texts) in enumerate(_blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + number
            none = np.zeros(0, np.int64)
            b = [b_encoder.encode(t) if t else None for t in texts]
            a = [none if own is None else np.concatenate(list(a_encoder.encode(" " + t, special=False))) for t, own in zip(texts, b, strict=True)]
            both = Aligned(a, [none if own is None else own for own in b], a_encoder.sizes, b_encoder.sizes)
            pair, place = both.links()
            n = len(ids)
            counts = [np.diff(both.a_stops, prepend=0), np.diff(both.b_stops, prepend=0), np.bincount(both.of_text(both.common), minlength=n), np.bincount(place, minlength=n)]
            rows = {"block": np.full(n, block), "part": np.full(n, -1), "place": np.arange(n), "doc_id": ids, **dict(zip(REPORT[1:5], counts, strict=True)), "groups_sha256": both.group_digests(digits)}
            yield pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(n, f.type) for f in schema], schema=schema)

            order = np.argsort(pair, kind="stable")  # places are in order already
            pair, place = pair[order], place[order]
            start = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
            times = np.diff(np.append(start, len(pair)))
            pair, place = pair[start], place[start]
            runs = {f.name: [] for f in schema if f.name in ("pairs", "docs", "places", "times")}
            for part in range(PARTS):
                own = pair // SECOND % PARTS == part
                pairs, docs = np.unique(pair[own], return_counts=True)
                for name, data in zip(runs, (pack_sorted(pairs), pack(docs.astype(np.int32)), pack(place[own].astype(np.int32)), pack(times[own].astype(np.int32))), strict=True):
                    runs[name].append(data)
            rows = {"block": np.full(PARTS, block), "part": np.arange(PARTS), **runs}
            yield pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(PARTS, f.type) for f in schema], schema=schema)

    return run


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs in order with their summed counts, from sorted runs of both.

    A heap holds how far each run's next window reaches, and the least of these is safe to give out.
    Windows end with a first token, so all pairs of a token come together.
    """

    def reach(run: int) -> tuple[int, int]:
        pairs = runs[run][0]
        return int(pairs[min(at[run] + WINDOW, len(pairs)) - 1]) // SECOND * SECOND + SECOND - 1, run

    at = [0] * len(runs)
    heap = [reach(r) for r in range(len(runs)) if len(runs[r][0])]
    heapq.heapify(heap)
    while heap:
        safe = heap[0][0]
        some = []
        for r, (pairs, counts) in enumerate(runs):
            stop = at[r] + int(np.searchsorted(pairs[at[r] :], safe, "right"))
            some.append((pairs[at[r] : stop], counts[at[r] : stop]))
            at[r] = stop
        while heap and heap[0][0] <= safe:
            _, r = heapq.heappop(heap)
            if at[r] < len(runs[r][0]):
                heapq.heappush(heap, reach(r))
        pairs, place = np.unique(np.concatenate([p for p, _ in some]), return_inverse=True)
        yield pairs, np.bincount(place, weights=np.concatenate([c for _, c in some]), minlength=len(pairs)).astype(np.int64)


def _merge(table: pa.Table) -> pa.Table:
    """One run of pairs, their numbers of documents and whether it is their first token's highest, from several runs."""
    runs = [(unpack_sorted(p.as_py()), unpack(d.as_py(), np.int32 if first else np.int64)) for p, d, first in zip(table.column("pairs"), table.column("docs"), table.column("spilled").to_pylist(), strict=True)]
    pairs, docs, best = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for some, counts in merged(runs):
        token = np.flatnonzero(np.diff(some // SECOND, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, token), np.diff(np.append(token, len(some))))
        for out, values in zip((pairs, docs, best), (some, counts, counts == highest), strict=True):
            out.append(values)
    return pa.table({"part": table.column("part")[:1], "slice": table.column("slice")[:1], "pairs": [pack_sorted(np.concatenate(pairs))], "docs": [pack(np.concatenate(docs))], "best": [pack(np.concatenate(best))]})


def _share(spilled: pa.Table, counted: pa.Table) -> pa.Table:
    """Per document of the spilled runs, its links with their token's best pair and the sum of all its links' counts."""
    pairs, docs, best = (unpack_sorted(counted.column("pairs")[0].as_py()), unpack(counted.column("docs")[0].as_py(), np.int64), unpack(counted.column("best")[0].as_py(), bool))
    blocks, places, n_best, sums = [], [], [], []
    for block, *run in zip(*(spilled.column(c) for c in ("block", "pairs", "docs", "places", "times")), strict=True):
        own, times = unpack_sorted(run[0].as_py()), unpack(run[3].as_py(), np.int32)
        place = unpack(run[2].as_py(), np.int32)
        if not len(own):
            continue
        found = np.repeat(np.searchsorted(pairs, own), unpack(run[1].as_py(), np.int32))
        high = np.bincount(place, weights=times * best[found])
        total = np.zeros(len(high), np.int64)
        np.add.at(total, place, times * docs[found])
        some = np.flatnonzero(total)
        blocks.append(np.full(len(some), block.as_py()))
        places.append(some.astype(np.int32))
        n_best.append(high[some].astype(np.int64))
        sums.append(total[some])
    kinds = {"block": (blocks, np.int64), "place": (places, np.int32), "n_best": (n_best, np.int64), "count_sum": (sums, np.int64)}
    return pa.table({name: np.concatenate([np.zeros(0, kind), *values]) for name, (values, kind) in kinds.items()})


def linked_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> tuple[DataFrame, DataFrame]:
    """The pairs of the corpus, and a report per document.

    Pairs: ``a_id, b_id, n_docs, best``, the last one telling whether no other pair of ``a_id`` is in more
    documents. Report: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every
    row of ``docs``, where groups are cut wherever both vocabularies end a token, ``n_best`` counts links of
    best pairs and ``count_sum`` adds up ``n_docs`` over all links. Rows that repeat are documents of their
    own. Texts that are null, empty, or not spelled by their pieces (some signs have none) have zeros and
    an empty digest. The first vocabulary reads a space before each text, as the second adds one itself.

    Both files are read on the Spark driver and broadcast (a few MB, whatever the data). A text is
    aligned as a whole, so a worker needs memory for the tokens of its longest one.
    """
    spark = docs.sparkSession
    with open(byte_vocabulary, encoding="utf-8") as f:
        first = spark.sparkContext.broadcast(f.read())
    with open(piece_vocabulary, "rb") as f:
        second = spark.sparkContext.broadcast(f.read())
    stage = Stage(spark, "token-links")
    spilled = stage.put(docs.select("doc_id", "text").mapInArrow(_spill(first, second), SPILLED))
    runs = spilled.where("part >= 0")

    slices = slices_of_runs = max(1, -(-runs.where("part = 0").count() // FAN_IN))
    sliced = F.pmod(F.xxhash64("block"), F.lit(slices)).cast("int").alias("slice")
    counted = runs.select("part", sliced, F.lit(True).alias("spilled"), "pairs", "docs")
    schema = "part int, slice int, pairs binary, docs binary, best binary"
    while True:
        counted = stage.put(counted.groupBy("part", "slice").applyInArrow(_merge, schema))
        if slices == 1:
            break
        slices = -(-slices // FAN_IN)
        counted = counted.select("part", F.pmod("slice", F.lit(slices)).alias("slice"), F.lit(False).alias("spilled"), "pairs", "docs")

    everywhere = counted.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices_of_runs - 1))))
    sides = runs.select("part", sliced, "block", "pairs", "docs", "places", "times").groupBy("part", "slice").cogroup(everywhere.groupBy("part", "slice"))
    shares = sides.applyInArrow(_share, "block long, place int, n_best long, count_sum long").groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    report = spilled.where("part = -1").drop("part", "pairs", "docs", "places", "times").join(shares, ["block", "place"], "left").fillna(0, ["n_best", "count_sum"])
    return counted.select("pairs", "docs", "best").mapInArrow(_listed, "a_id int, b_id int, n_docs long, best boolean"), report.select(REPORT)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs, docs, best in zip(*batch.columns, strict=True):
            pair = unpack_sorted(pairs.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(pair // SECOND, pa.int32()), pa.array(pair % SECOND, pa.int32()), pa.array(unpack(docs.as_py(), np.int64)), pa.array(unpack(best.as_py(), bool))], names=["a_id", "b_id", "n_docs", "best"])
