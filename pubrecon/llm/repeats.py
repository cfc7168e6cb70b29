"""Removes every byte covered by a long string that also starts elsewhere in the corpus.

Follows bucket-pointer refinement, a way to sort suffixes: suffixes start in buckets by their first
``GRAM`` bytes, and a bucket is refined by the bucket identifiers its members have ``GRAM`` bytes
further on; those finer identifiers can be used in turn. Two such steps of 100 bytes tell strings of
200 bytes apart. Identifiers are hashes of the bytes, so they mean the same in every task and no
renumbering is needed between steps.

Suffixes alone in their bucket need no refinement, and most are. To find them cheaply, the first
step looks at one gram per string: the one with the smallest hash. Neighbouring strings mostly share
theirs and form a run. Equal strings have equal smallest grams, so only runs whose gram occurs again
matter. If another run is equal as a whole, all its strings repeat; the rest is settled by a second
step, which compares the identifiers of single strings, one run standing for all that equal it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubrecon.llm.staging import Stage
from pubrecon.llm.text import gram_hashes, mixed, prefix_totals, span_hashes

GRAM = 100
LENGTH = 2 * GRAM
SPAN = LENGTH - GRAM + 1  # grams in a string
#: Bytes looked at together, and text per bucket of either exchange.
PIECE, BUCKET_BYTES = 1 << 20, 16 << 20
REPEATED, COMPARE = 1, 2
U = np.uint64


def sliding(values: np.ndarray, width: int, pick: np.ufunc, filler: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    blocks = np.full(-(-len(values) // width) * width, filler, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def runs(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per stretch of ``text``: its offset, gram identifiers, and for each run its start, length, gram, content hash and whether the gram comes back."""
    for at in range(0, len(text) - LENGTH + 1, PIECE):
        total = prefix_totals(text[at : at + PIECE + LENGTH - 1])
        grams = gram_hashes(total, GRAM)
        least = sliding(grams, SPAN, np.minimum, 2**64 - 1)
        start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        length = np.diff(np.append(start, len(least)))
        # in periodic text a gram comes back within one run, so strings can repeat there too
        padded = np.concatenate([np.zeros(SPAN - 1, U), least, np.zeros(SPAN - 1, U)])
        chosen, count = np.unique(grams[sliding(padded, SPAN, np.maximum, 0) == grams], return_counts=True)
        returns = count[np.searchsorted(chosen, least[start])] > 1
        yield at, grams, start, length, least[start], span_hashes(total, start, start + length + LENGTH - 1), returns


def _bytes(value) -> bytes:
    return (value or "").encode("utf-8", "surrogatepass")


def _packed(bucket: np.ndarray, buckets: int, *values: np.ndarray) -> list[pa.Array]:
    """Each array cut into one binary value per bucket."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=U))
    return [pa.array([v[order[ends[b] : ends[b + 1]]].tobytes() for b in range(buckets)], pa.binary()) for v in values]


def _runs(buckets: int):
    """All runs of a batch's texts, packed by bucket of their gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = dict(zip(batch.column(0).to_pylist(), batch.column(1), strict=True))  # copies count once
            found: list[list[np.ndarray]] = [[np.zeros(0, U)], [np.zeros(0, U)], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, np.bool_)]]
            for text_id, text in texts.items():
                for at, _, start, _, gram, content, returns in runs(_bytes(text.as_py())):
                    for f, v in zip(found, (gram, content, (start + at).astype(np.uint32), np.full(len(start), text_id), returns), strict=True):
                        f.append(v)
            values = [np.concatenate(f) for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *_packed(values[0] % U(buckets), buckets, *values)], names=["bucket", "grams", "contents", "places", "texts", "returns"])

    return run


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(v.as_py(), kind) for v in column)])


def _by_text(texts: np.ndarray, places: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """One row per text, with its places in order and a value for each."""
    order = np.lexsort([places, texts])
    texts, places, values = texts[order], places[order], values[order]
    ends = np.append(np.flatnonzero(texts[1:] != texts[:-1]) + 1, len(texts)) if len(texts) else np.zeros(0, np.int64)
    starts = np.append(0, ends[:-1]) if len(ends) else ends
    packed = [pa.array([v[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()) for v in (places, values)]
    return pa.table([pa.array(texts[starts], pa.int64()), *packed], names=["text_id", "places", name])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns differs from the row before; true for the first row."""
    return np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))


def _judge_runs(table: pa.Table) -> pa.Table:
    """Per text the runs that matter: REPEATED ones, and those to COMPARE string by string."""
    kinds = {"grams": U, "contents": U, "places": np.uint32, "texts": np.int64, "returns": np.bool_}
    gram, content, place, text, returns = (_unpack(table.column(c), k) for c, k in kinds.items())
    if not len(gram):
        return _by_text(text, place, np.zeros(0, np.uint8), "verdicts")
    order = np.lexsort([place, text, content, gram])
    gram, content, place, text, returns = (v[order] for v in (gram, content, place, text, returns))
    new = _changes(gram, content, text, place)  # the same text may come from several batches
    gram, content, place, text, returns = (v[new] for v in (gram, content, place, text, returns))
    first = _changes(gram, content)
    equal = np.bincount(np.cumsum(first) - 1)[np.cumsum(first) - 1] > 1
    group = np.cumsum(_changes(gram)) - 1
    contested = np.bincount(group, weights=first)[group] > 1
    verdict = equal * REPEATED + (first & (contested | returns)) * COMPARE
    keep = verdict > 0
    return _by_text(text[keep], place[keep], verdict[keep].astype(np.uint8), "verdicts")


def _strings(buckets: int):
    """Identifiers of the strings in all runs to compare, packed by bucket of their gram; repeated runs travel along."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (U, U, np.int64, np.uint32, np.uint32, np.bool_)
        for batch in batches:
            strings: list[np.ndarray] = [np.zeros(0, U)]
            found: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds[1:]]
            for text_id, text, known in zip(*(batch.column(c) for c in range(3)), strict=True):
                known = known.as_py()
                places = np.concatenate([np.frombuffer(k["places"], np.uint32) for k in known])
                verdicts = np.concatenate([np.frombuffer(k["verdicts"], np.uint8) for k in known])
                order = np.argsort(places)
                places, verdicts = places[order], verdicts[order]
                for at, grams, start, length, gram, _, _ in runs(_bytes(text.as_py())):
                    near = np.minimum(np.searchsorted(places, start + at), len(places) - 1)
                    verdict = np.where(places[near] == start + at, verdicts[near], 0)
                    for kind in (REPEATED, COMPARE):
                        own = np.flatnonzero(verdict & kind)
                        if kind == COMPARE and len(own):
                            each = np.repeat(start[own] - np.append(0, np.cumsum(length[own])[:-1]), length[own]) + np.arange(length[own].sum())
                            strings.append(mixed(grams[each] + mixed(grams[each + GRAM])))  # the bucket one gram further on refines this one
                        for f, v in zip(found, (gram[own], np.full(len(own), text_id.as_py()), (start[own] + at).astype(np.uint32), length[own].astype(np.uint32), np.full(len(own), kind == REPEATED)), strict=True):
                            f.append(v)
            string = np.concatenate(strings)
            gram, text, place, length, done = map(np.concatenate, found)
            bucket = gram % U(buckets)
            of_string = np.repeat(bucket[~done], length[~done])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *_packed(of_string, buckets, string), *_packed(bucket, buckets, text, place, length, done)], names=["bucket", "strings", "texts", "places", "runs", "done"])

    return run


def _repeated_strings(table: pa.Table) -> pa.Table:
    """Per text, runs of neighbouring strings that all occur elsewhere too."""
    string = _unpack(table.column("strings"), U)
    text, place, length, done = (_unpack(table.column(c), k) for c, k in (("texts", np.int64), ("places", np.uint32), ("runs", np.uint32), ("done", np.bool_)))
    order = np.argsort(string, kind="stable")
    same = string[order][1:] == string[order][:-1]
    again = np.zeros(len(string), bool)
    again[order] = np.append(False, same) | np.append(same, False) if len(string) else False
    starts = np.cumsum(np.append(0, length[~done]))[:-1].astype(np.int64)
    # cut the compared runs where the answer changes
    edge = np.zeros(len(string) + 1, bool)
    edge[starts] = edge[-1] = True
    edge[1:-1] |= again[1:] != again[:-1]
    edges = np.flatnonzero(edge)
    head, size = edges[:-1], np.diff(edges).astype(np.uint32)
    head, size = head[again[head]], size[again[head]]
    owner = np.searchsorted(starts, head, side="right") - 1
    offset = (place[~done][owner] + (head - starts[owner])).astype(np.uint32)
    return _by_text(np.append(text[done], text[~done][owner]), np.append(place[done], offset), np.append(length[done], size), "runs")


def removed_spans(places: list[bytes], runs: list[bytes]) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by repeated strings, given runs of their starts."""
    start = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(p, np.uint32) for p in places)]).astype(np.int64)
    size = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(r, np.uint32) for r in runs)]).astype(np.int64)
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + size + LENGTH - 1)[order])
    if not len(start):
        return []
    gap = np.flatnonzero(start[1:] > end[:-1])
    return list(zip(start[np.append(0, gap + 1)].tolist(), end[np.append(gap, len(end) - 1)].tolist(), strict=True))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, digests = [], [], []
        for text, places, runs in zip(*(batch.column(c) for c in range(1, 4)), strict=True):
            text, found = _bytes(text.as_py()), removed_spans(places.as_py() or [], runs.as_py() or [])
            left, at = [], 0
            for a, b in found:
                left.append(text[at:a])
                at = b
            rest = b"".join([*left, text[at:]])
            removed.append(len(text) - len(rest))
            spans.append(len(found))
            digests.append(hashlib.sha256(rest).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())], names=["text_id", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    Null texts count as empty. A text of ``LENGTH`` bytes or more that another row repeats in full is
    removed in full. Texts are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    stage = Stage(spark, "repeats")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-size // BUCKET_BYTES))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select("doc_id", "text_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    long = docs.where(F.octet_length("text") >= LENGTH).select("text_id", "text")
    packed = long.mapInArrow(_runs(buckets), "bucket int, grams binary, contents binary, places binary, texts binary, returns binary")
    judged = packed.groupBy("bucket").applyInArrow(_judge_runs, "text_id long, places binary, verdicts binary")
    known = judged.groupBy("text_id").agg(F.collect_list(F.struct("places", "verdicts")).alias("known"))
    texts = long.groupBy("text_id").agg(F.first("text").alias("text"))
    touched = stage.put(texts.join(known, "text_id").select("text_id", "text", "known"))
    strings = touched.mapInArrow(_strings(buckets), "bucket int, strings binary, texts binary, places binary, runs binary, done binary")
    found = strings.groupBy("bucket").applyInArrow(_repeated_strings, "text_id long, places binary, runs binary")
    covered = found.groupBy("text_id").agg(F.collect_list(F.struct("places", "runs")).alias("at")).select("text_id", "at.places", "at.runs")
    cut = touched.select("text_id", "text").join(covered, "text_id").select("text_id", "text", "places", "runs").mapInArrow(_cut, "text_id long, n_removed long, n_spans long, kept_sha256 string")
    copies = rows.groupBy("text_id").agg(F.count("*").alias("copies"))
    out = rows.join(copies, "text_id").join(stage.put(cut), "text_id", "left")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    return out.select(
        "doc_id",
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )
