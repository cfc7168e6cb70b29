"""Token counts of texts of any length, equal to those of encoding each text at once.

A long text is encoded in chunks that overlap. Inside an overlap, a place where both chunks end a token
and which the vocabulary's split rule never reads across joins them: tokens up to it come from the
first chunk, those after it from the second. If an overlap has no such place it is widened, and at last
both chunks are encoded as one. So memory beside the text is bounded by the chunk for ordinary writing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubrecon.llm.bpe import byte_alphabet

#: Characters encoded at once, and characters that neighbouring chunks share at first.
CHUNK, OVERLAP = 1 << 16, 1 << 9
#: The split rule of byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: No match of the split rule reads across these places, wherever matching began: the end of a run of
#: letters or digits before a sign, and the end of a run without white space.
STABLE = regex.compile(r"(?<=[\p{L}\p{N}])(?=\p{P})|(?<=\S)(?=[ \n])")


class ByteLevelEncoder:
    """Encodes with a byte-level vocabulary, given the content of its tokenizer file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model, split = data["model"], data["pre_tokenizer"]
        if data["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("this tokenizer file is not a plain byte-level vocabulary")
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids are not in merge order")
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        byte = {letter: value for value, letter in enumerate(byte_alphabet())}
        entries = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        self.library = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=entries, special_tokens=self.special)
        self.sizes = np.zeros(self.library.max_token_value + 1, np.int64)  # bytes of each entry
        for token, i in [*entries.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.sizes[i] = len(token)

    def _encode(self, text: str, special: bool) -> np.ndarray:
        return self.library.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())

    def _joint(self, text: str, begin: int, end: int, ends: np.ndarray, next_ends: np.ndarray, special: bool) -> int | None:
        """Bytes from ``begin`` to the last place before ``end`` where two chunks can be joined.

        ``ends`` and ``next_ends`` hold the bytes from ``begin`` to the end of each chunk's tokens.
        """
        shared = np.intersect1d(ends, next_ends, assume_unique=True)
        for match in reversed(list(STABLE.finditer(text, begin + 1, end - 1))):
            at = match.start()
            inside = special and any(s in text[max(0, at - len(s) + 1) : at + len(s) - 1] for s in self.special)
            offset = len(text[begin:at].encode())
            if not inside and (shared == offset).any():
                return offset
        return None

    def encode(self, text: str, special: bool = True, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[np.ndarray]:
        """Token ids of ``text``, in parts. With ``special``, a special token's string gives its id."""
        at, end = 0, min(chunk, len(text))
        ids = self._encode(text[at:end], special)
        done = 0  # bytes of the chunk whose tokens are given out already
        while end < len(text):
            ends = np.cumsum(self.sizes[ids])
            shared = overlap
            while (begin := end - shared) > at:
                following = self._encode(text[begin : begin + chunk + shared], special)
                before = len(text[at:begin].encode())
                joint = self._joint(text, begin, end, ends[ends > max(before, done)] - before, np.cumsum(self.sizes[following]), special)
                if joint is not None:
                    yield ids[np.searchsorted(ends, done, "right") : np.searchsorted(ends, before + joint, "right")]
                    at, end, ids, done = begin, min(begin + chunk + shared, len(text)), following, joint
                    break
                shared *= 2
            else:  # nothing to join at in the whole chunk
                end = min(at + 2 * (end - at), len(text))
                ids = self._encode(text[at:end], special)
        yield ids[np.searchsorted(np.cumsum(self.sizes[ids]), done, "right") :]

    def count(self, text: str) -> int:
        return sum(map(len, self.encode(text)))


_ENCODERS: dict[int, ByteLevelEncoder] = {}


def encoder_for(spec) -> ByteLevelEncoder:
    """The worker's encoder for a broadcast tokenizer file, built once per worker process."""
    key = hash(spec.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ByteLevelEncoder(spec.value)
    return _ENCODERS[key]


def token_counter(spark: SparkSession, vocabulary: str) -> Callable[[str | Column], Column]:
    """A column function: tokens of a text column by the byte-level vocabulary in the file ``vocabulary``.

    The file is read on the Spark driver and its content (a few MB, whatever the data) broadcast. Null
    and empty texts have no tokens.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(spec)
        for texts in batches:
            yield pa.array([encoder.count(t.as_py() or "") for t in texts], pa.int64())

    return tokens


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Columns ``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``, repeated rows included.

    ``n_bytes`` is the text's length in UTF-8; null texts count as empty. Other columns are not read.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counter(docs.sparkSession, vocabulary)("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
