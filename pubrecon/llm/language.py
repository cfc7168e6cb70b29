"""Language identification in two steps: the language family, then linear machines within it.

A first layer of linear classifiers picks the family (Germanic, Romance, ...). Inside the family,
one support vector machine for each pair of languages votes, so each only has to learn what tells
two close relatives apart. All machines score hashed byte trigrams, and a text's score is the mean
weight of its trigrams: one look-up per byte, at any text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Branches of languages by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es pt it ro ca gl oc co sc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "indic": "hi bn ur pa gu mr ne si as or",
    "uralic": "fi et hu se",
    "turkic": "tr az kk ky uz tk tt",
    "semitic": "ar he mt am",
    "malayic": "id ms jv su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BITS = 12
#: Training bounds: documents per language, characters read of each, and pieces of text cut from them.
SAMPLE_DOCS, SAMPLE_CHARS, SAMPLE_PIECES, PIECE_BYTES = 300, 100_000, 1200, 200
#: Bytes scored at a time, which bounds a worker's memory whatever the text length.
BLOCK = 1 << 20
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def trigrams(data: bytes) -> np.ndarray:
    """A bucket number for each byte trigram of ``data``."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    h = b[:-2] * MIX[0] + b[1:-1] * MIX[1] + b[2:] * MIX[2]
    return ((h ^ (h >> np.uint32(15))) * MIX[0]) >> np.uint32(32 - BITS)


def prepared(text: str) -> bytes:
    """Lower-case UTF-8 with all but letters blanked, and a blank at each end."""
    return b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" "


def fit_machine(x: np.ndarray, y: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine (squared hinge loss, accelerated gradient)."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, np.float32)
    ahead = w.copy()
    step = 1 / (2 * float((weight * ((x**2).sum(1) + 1)).sum()) + penalty)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y * weight
        grad = -2 * np.append(slack @ x, slack.sum()).astype(np.float32) + penalty * ahead
        new = ahead - step * grad
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


class LanguageModel:
    """Fitted machines; ``languages`` lists what can be predicted."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        family = {c: FAMILY_OF.get(c.lower().replace("_", "-").split("-")[0], c) for c in self.languages}
        self.families = sorted(set(family.values()))
        self.members = [[i for i, c in enumerate(self.languages) if family[c] == f] for f in self.families]
        rows, labels = [], []
        room = dict.fromkeys(self.languages, SAMPLE_PIECES)
        for text, code in zip(texts, languages, strict=True):
            data = prepared(text)
            for at in range(0, len(data), PIECE_BYTES):
                if room[code] and len(piece := data[at : at + PIECE_BYTES]) > 12:
                    room[code] -= 1
                    rows.append(np.bincount(trigrams(piece), minlength=1 << BITS).astype(np.float32) / (len(piece) - 2))
                    labels.append(self.languages.index(code))
        x, y = np.array(rows, np.float32).reshape(-1, 1 << BITS), np.array(labels)
        scale = 1 / np.sqrt(x.mean(0) + 1e-4) if len(x) else np.ones(1 << BITS, np.float32)
        x *= scale
        in_family = np.array([self.families.index(family[c]) for c in self.languages])[y] if len(y) else y
        fitted = [fit_machine(x, np.where(in_family == f, 1, -1).astype(np.float32)) for f in range(len(self.families))]
        self.pairs = [p for m in self.members for p in combinations(m, 2)]
        for a, b in self.pairs:
            own = (y == a) | (y == b)
            fitted.append(fit_machine(x[own], np.where(y[own] == a, 1, -1).astype(np.float32)))
        self.weights = np.zeros(((1 << BITS) + 1, len(fitted)), np.float32)  # the last row, of zeros, is for trigrams across texts
        for k, (w, _) in enumerate(fitted):
            self.weights[:-1, k] = w * scale
        self.bias = np.array([b for _, b in fitted], np.float32)

    def margins(self, texts: list[str]) -> np.ndarray:
        """Each machine's margin for each text."""
        out = np.zeros((len(texts), self.weights.shape[1]))
        sizes = np.ones(len(texts))
        held: list[tuple[int, bytes]] = []
        size = 0
        for i, t in enumerate(texts):
            data = prepared(t)
            sizes[i] = max(1, len(data) - 2)
            for at in range(0, max(1, len(data) - 2), BLOCK):
                held.append((i, data[at : at + BLOCK + 2]))
                size += len(held[-1][1])
                if size >= BLOCK:
                    self._add(out, held)
                    held, size = [], 0
        self._add(out, held)
        return out / sizes[:, None] + self.bias

    def _add(self, out: np.ndarray, held: list[tuple[int, bytes]]) -> None:
        if not held:
            return
        ends = np.cumsum([len(d) for _, d in held])
        buckets = np.append(trigrams(b"".join(d for _, d in held)), [0, 0]).astype(np.int64)
        buckets[ends - 1] = buckets[ends - 2] = 1 << BITS
        sums = np.add.reduceat(self.weights[buckets], np.append(0, ends[:-1]), axis=0)
        np.add.at(out, [i for i, _ in held], sums)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and confidence (0 to 1) per text; ``und`` and 0 without any letter."""
        usable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        codes, scores = ["und"] * len(texts), [0.0] * len(texts)
        if not usable:
            return codes, scores
        margins = self.margins([texts[i] for i in usable])
        sure = 1 / (1 + np.exp(-3 * np.clip(margins, -20, 20)))
        for row, i, s in zip(margins, usable, sure, strict=True):
            f = int(np.argmax(row[: len(self.families)]))
            votes = dict.fromkeys(self.members[f], 0.0)
            for k, (a, b) in enumerate(self.pairs, len(self.families)):
                if a in votes:
                    votes[a if row[k] > 0 else b] += 1
                    votes[a] += s[k] / 1e3
                    votes[b] += (1 - s[k]) / 1e3
            best = max(votes, key=votes.get)
            own = [s[k] if best == a else 1 - s[k] for k, (a, b) in enumerate(self.pairs, len(self.families)) if best in (a, b)]
            codes[i], scores[i] = self.languages[best], float(s[f] * min(own, default=1.0))
        return codes, scores


def fit_languages(docs: DataFrame, training: Column) -> LanguageModel:
    """Learns from ``SAMPLE_DOCS`` documents per value of ``lang``, picked evenly by a hash of ``doc_id``.

    ``training`` selects the rows that may be used. Rows without a language or text are skipped.
    """
    rank = F.xxhash64("doc_id")
    usable = docs.where(training & F.col("lang").isNotNull())
    first = usable.select("lang", rank.alias("rank")).withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("rank"))).where(F.col("n") <= SAMPLE_DOCS)
    # one short row per language, so a broadcast spares the texts a shuffle
    last = first.groupBy("lang").agg(F.max("rank").alias("last_rank"))
    some = usable.where("text is not null").select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), rank.alias("rank"))
    some = some.join(F.broadcast(last), "lang").where(F.col("rank") <= F.col("last_rank"))
    # ids that repeat, or are null, share a rank
    number = F.row_number().over(Window.partitionBy("lang").orderBy("rank", "text"))
    rows = some.withColumn("n", number).where(F.col("n") <= SAMPLE_DOCS).orderBy("rank", "text").select("text", "lang").collect()
    return LanguageModel([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """Columns ``doc_id, lang_pred, score`` for every row of ``docs``, and ``held_out``: not used to learn from.

    Predictions read nothing but the text.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(docs, training))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scores = model.value.predict(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", (~training).alias("held_out"), "text").mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
