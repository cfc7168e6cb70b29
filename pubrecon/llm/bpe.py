"""Exact byte-pair encoding by backtracking over longest vocabulary matches, and decoding.

A word's encoding is built from left to right. At each position the longest vocabulary entry that
starts there is tried first (all of them come from one Aho-Corasick pass over the word). A token may
follow its predecessor only if replaying the merges could not have joined symbols across their
boundary; a shorter entry, or a step back, is tried otherwise. The first path that reaches the end
is the encoding the merge rules give, found in time linear in the word.

Decoding looks every id up in an offset table: one byte string holding all vocabulary entries, and
the position where each starts.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

#: Stands for the end-of-word suffix inside words; the byte alphabet has no line break.
END = "\n"
#: Entries kept in each of a worker's two caches before they are emptied.
CACHE_SIZE = 250_000
#: Ids decoded at once, which bounds the memory a long text takes.
DECODE_IDS = 1 << 16
#: Rows returned to Spark at once; their ids wait in memory until then.
ROWS_AT_ONCE = 500
#: White space of the vocabulary's split rule, without the ASCII separators Python also splits at.
SPLIT_SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BpeCodec:
    """Encoder and decoder for a byte-level vocabulary with end-of-word suffixes, ids in merge order."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        suffix = model["end_of_word_suffix"]
        ids: dict[str, int] = model["vocab"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.word = regex.compile(next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.letters = byte_alphabet()
        self.automaton = ahocorasick.Automaton()
        size = max([*ids.values(), *special.values()]) + 1
        self.length = [0] * size
        self.shorter = [-1] * size  # the longest entry that is a proper prefix of this one
        inner = {t.removesuffix(suffix) + END if t.endswith(suffix) and t != suffix else t: i for t, i in ids.items()}
        for token, i in inner.items():
            self.automaton.add_word(token, (len(token), i))
            self.length[i] = len(token)
            self.shorter[i] = next((inner[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in inner), -1)
        self.automaton.make_automaton()
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.joined: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.joined[pair] = whole
            self.parts[whole] = pair
        names = [""] * size
        for token, i in [*ids.items(), *special.items()]:
            names[i] = token
        entries = [f"{name} ".encode() for name in names]
        self.blob = np.frombuffer(b"".join(entries), np.uint8)
        self.sizes = np.array([len(e) for e in entries])
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}  # of words and of runs without white space: a word alone is such a run

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the merge rules keep ``left`` and ``right`` apart when both stand side by side.

        Undoes the later of the two tokens' merges step by step; at each step the symbols that
        touch must not have a merge that would have come before the one just undone.
        """
        if len(self.compatible) >= CACHE_SIZE:
            self.compatible.clear()
        fits = self.compatible[left, right] = self._stay_apart(left, right)
        return fits

    def _stay_apart(self, left: int, right: int) -> bool:
        before = len(self.parts)  # merges with a smaller id come earlier than the step undone last
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            left_parts, right_parts = self.parts[left], self.parts[right]
            if left_parts and (left > right or not right_parts):
                before, left = left, left_parts[1]
            elif right_parts:
                # on equal ids the leftmost pair merges first, so the same rule still counts
                before, right = right + 1, right_parts[0]
            else:
                return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word in the byte alphabet, ``END`` included."""
        n = len(word)
        longest = [-1] * (n + 1)
        for end, (length, token) in self.automaton.iter(word):
            longest[end + 1 - length] = token  # matches that end later are longer
        lengths, shorter, compatible = self.length, self.shorter, self.compatible
        out: list[int] = []
        dead = set()  # positions from which no encoding reaches the end
        at, last, token = 0, -1, longest[0]
        while at < n:
            if token < 0:
                if last < 0:
                    raise ValueError("the vocabulary does not cover this word")
                dead.add(at)
                out.pop()
                at -= lengths[last]
                token, last = shorter[last], out[-1] if out else -1
                continue
            end = at + lengths[token]
            if end not in dead:
                fits = last < 0 or compatible.get((last, token))
                if fits is None:
                    fits = self.may_follow(last, token)
                if fits:
                    out.append(token)
                    at, last, token = end, token, longest[end]
                    continue
            token = shorter[token]
        return tuple(out)

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of lower-case text without white space."""
        if chunk.isascii() and chunk.isalpha():
            return self.encode_word(chunk + END)  # letters alone are one word, with themselves as byte alphabet
        out: list[int] = []
        for match in self.word.finditer(chunk):
            word = match[0]
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) >= CACHE_SIZE:
                    self.words.clear()
                letters = word if word.isascii() and word.isalnum() else "".join([self.letters[b] for b in word.encode()])
                ids = self.words[word] = self.encode_word(letters + END)
            out += ids
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; a special token's own string gives its id."""
        out: list[int] = []
        has_special = any(s in text for s in self.special)
        for piece in self.special_split.split(text) if has_special else [text]:
            if piece in self.special:
                out.append(self.special[piece])
                continue
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            piece = piece.lower()
            chunks = SPLIT_SPACE.split(piece) if any(c in piece for c in SEPARATORS) else piece.split()
            known = self.words
            for chunk in chunks:
                ids = known.get(chunk)
                if ids is None:
                    if len(known) >= CACHE_SIZE:
                        known.clear()
                    ids = known[chunk] = self._encode_chunk(chunk)
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The vocabulary entries of ``ids`` joined by spaces, as the vocabulary (without a decoder rule) asks."""
        parts = []
        for start in range(0, len(ids), DECODE_IDS):
            some = np.array(ids[start : start + DECODE_IDS])
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            parts.append(self.blob[np.arange(ends[-1]) + np.repeat(self.offsets[some] - ends + sizes, sizes)].tobytes())
        return b"".join(parts)[:-1].decode()


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Adds ``n_tokens`` and ``token_ids`` (binary, little-endian int32) to ``docs`` (and ``decoded`` on request).

    ``vocabulary`` is the path of a tokenizer file readable on the Spark driver; its content (a few
    MB, whatever the corpus) is broadcast. Null and empty texts have no tokens. Input columns named
    like an added one are replaced.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    added = ["n_tokens", "token_ids"] + ["decoded"] * decode
    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c not in added])
    schema = StructType([*kept.schema.fields, StructField("n_tokens", LongType()), StructField("token_ids", BinaryType()), *[StructField("decoded", StringType())] * decode])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                counts, packed, decoded = [], [], []
                for t in rows.column(rows.schema.get_field_index(text)):
                    ids = codec.encode(t.as_py() or "")
                    counts.append(len(ids))
                    packed.append(np.asarray(ids, "<i4").tobytes())
                    if decode:
                        decoded.append(codec.decode(ids))
                new = [pa.array(counts, pa.int64()), pa.array(packed, pa.binary())] + [pa.array(decoded, pa.string())] * decode
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, *added])

    return kept.mapInArrow(run, schema)


_CODECS: dict[int, BpeCodec] = {}


def codec_for(spec) -> BpeCodec:
    """The worker's codec for a broadcast vocabulary, built once per worker process."""
    key = hash(spec.value)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = BpeCodec(spec.value)
    return _CODECS[key]


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count, SHA-256 of the ids (decimal, joined by spaces) and of the decoded text.

    Columns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. The ids and texts stay in the worker.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(spec)
        digits = [str(i) for i in range(len(codec.parts))]
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for t in batch.column(1):
                ids = codec.encode(t.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
