"""Word rules the corpus operators share. A word is a run of characters other than ASCII white space."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One character of a word, for regular expressions.
WORD_CHAR = r"[^\x20\x09-\x0D]"
WORD = WORD_CHAR + "+"


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: an even split that never changes. Null ids give -1."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(-1))


def column_or_null(df: DataFrame, name: str, kind: str) -> Column:
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast(kind)


_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C13)  # 3 modulo 8, so its powers differ in as many bits as they can
_POWERS = {1: np.array([1], np.uint64)}


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of ``BASE`` modulo 2**64."""
    have = _POWERS[1]
    while len(have) < n:
        have = np.concatenate([have, have * (have[-1:] * BASE)])
    _POWERS[1] = have if len(have) <= 1 << 22 else have[: 1 << 22]
    return have[:n]


def _inverse(x: np.uint64) -> np.uint64:
    """Inverse of an odd number modulo 2**64."""
    inv = int(x)
    for _ in range(6):
        inv = inv * (2 - int(x) * inv) % 2**64
    return np.uint64(inv)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can pick a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
INVERSE_BASE = _inverse(BASE)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of UTF-8 ``text``, A-Z lower-cased, in text order.

    Equal words have equal hashes in every process; different words differ but for chance (2**-60).
    """
    raw = np.frombuffer(text.lower(), np.uint8)
    space = IS_SPACE[raw]
    edge = np.diff(np.concatenate([[True], space, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    return span_hashes(prefix_totals(text.lower()), starts, ends)


_DOWN = {1: np.array([1], np.uint64)}


def _inverse_powers(n: int) -> np.ndarray:
    have = _DOWN[1]
    while len(have) < n:
        have = np.concatenate([have, have * (have[-1:] * INVERSE_BASE)])
    _DOWN[1] = have if len(have) <= 1 << 22 else have[: 1 << 22]
    return have[:n]


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words; a shorter text is one run, an empty one none."""
    words = word_hashes(text)
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    out = np.zeros(runs, np.uint64)
    for k in range(min(width, len(words))):
        out = mixed(out + words[k : k + runs] + np.uint64(k))
    return np.unique(out)



def prefix_totals(data: bytes) -> np.ndarray:
    """Running totals from which ``span_hashes`` reads the hash of any part of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * _powers(len(raw)), dtype=np.uint64)])


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``starts`` to ``ends``."""
    return mixed((total[ends] - total[starts]) * _inverse_powers(len(total))[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(total: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of each run of ``width`` bytes."""
    return mixed((total[width:] - total[:-width]) * _inverse_powers(len(total) - width))
