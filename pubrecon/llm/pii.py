"""Finds personal data (email, IP, card and phone numbers), also when it is disguised, with source offsets.

Plain identifiers are matched in the text as it stands. A second pass undoes disguises: look-alike
characters, invisible characters, foreign digits, spelled digits ("five five zero") and written-out
signs ("name (at) site dot org"), in English, German, French and Spanish. Each rewrite remembers which
source characters it replaced, so a match in the rewritten text maps back to a span of the source. Such
a span is added only if it involves a rewrite, and touches no plain match or extends one whose end was disguised.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DIGITS = "0123456789"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "У": "Y", "Х": "X",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
}
#: Names of the digits 0 to 9 by language.
DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve",
}
SPELLED = {name: str(digit) for names in DIGIT_NAMES.values() for digit, name in enumerate(names.split())}
#: Written-out signs of these languages. "at" is an ordinary word too; the other names of the sign hardly are.
AT_NAMES = "arobase|arobas|arroba|klammeraffe"
DOT_NAMES = "dot|punkt|point|punto"

#: Characters outside ASCII that may stand for an ASCII one, or for nothing.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
ODD = frozenset([*LOOKALIKES, *INVISIBLE, *map(chr, range(0xFF01, 0xFF5F)), *(c for c in map(chr, range(128, 0x1FC00)) if c.isdecimal())])
SIGN = re.compile(rf"[ \t]{{0,2}}[(\[{{][ \t]?(at|{AT_NAMES}|{DOT_NAMES}|@|\.)[ \t]?[)\]}}][ \t]{{0,2}}", re.I)
#: " at " counts only before a host name with a written-out dot and a last label of letters, its other names before any host name,
#: and " dot " between word characters.
WORD_SIGN = re.compile(
    rf"""(?<=[a-z0-9])\ (?:
    (at)\ (?=(?:[a-z0-9-]++\.)*+[a-z0-9-]++\ (?:{DOT_NAMES})\ (?:[a-z0-9-]++(?:\ (?:{DOT_NAMES})\ |\.(?=[a-z0-9])))*[a-z]++(?![0-9-]))
    |({AT_NAMES})\ (?=[a-z0-9-]++(?:\ (?:{DOT_NAMES})\ |\.)[a-z0-9])
    |(?:{DOT_NAMES})\ (?=[a-z0-9]))""",
    re.I | re.X,
)
DOTS = frozenset([".", *DOT_NAMES.split("|")])
WORD_SIGNS = [f" {name} " for name in f"{AT_NAMES}|{DOT_NAMES}".split("|")]


def _spelled_run(names: str) -> re.Pattern:
    """Three spelled digits of one language or more in a row; a written-out dot may stand between them."""
    name = "(?:" + "|".join(names.split()) + ")"
    return re.compile(rf"\b(?:plus[ -])?{name}(?:(?:[ ,-]{{1,2}}| (?:{DOT_NAMES}) ){name}){{2,}}\b", re.I)


def _spelled_signs(names: str) -> list[str]:
    """One of these is in any such run, and hardly in other text; they are quick to look for."""
    one = names.split()[1]  # often an article
    return [f"{before}{word}" for before in " -," for word in names.split() if word != one] + [f"{one}{between}{one}" for between in (" ", "-", ",", ", ")]


SPELLED_RUNS = [(_spelled_signs(names), _spelled_run(names)) for names in DIGIT_NAMES.values()]
SPELLED_PART = re.compile(rf"plus[ -]|{'|'.join(sorted(SPELLED, key=len, reverse=True))}| (?:{DOT_NAMES}) |[ ,-]+", re.I)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")  # no match starts before ``free``
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    free, found = 0, DOTTED.search(text)
    while found:
        start = free + len(text[free : found.start()].rstrip(DIGITS))
        if start < found.start():
            parts = [text[start : found.start()], *found.groups()]
            if all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in parts):
                yield start, found.end()
            free = found.end()
        else:
            free = found.start() + 1
        found = DOTTED.search(text, free)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c in DIGITS for c in m[0]) <= 15:
            yield m.span()


FINDERS = dict(zip(KINDS, (_emails, _ips, _cards, _phones), strict=True))


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind and then position."""
    return [(kind, *span) for kind, find in FINDERS.items() for span in find(text)]


def _plain_char(c: str) -> str:
    if "\uff01" <= c <= "\uff5e":
        return chr(ord(c) - 0xFEE0)
    return LOOKALIKES.get(c) or (str(unicodedata.decimal(c)) if c.isdecimal() else "")


def rewrites(text: str) -> list[tuple[int, int, str]]:
    """Non-overlapping ``(start, end, replacement)`` that undo disguises, in order."""
    found = [] if ODD.isdisjoint(text) else [(i, i + 1, _plain_char(c)) for i, c in enumerate(text) if c in ODD]
    low = text.lower()
    if any(b in text for b in "([{"):
        found += [(m.start(), m.end(), "." if m[1].lower() in DOTS else "@") for m in SIGN.finditer(text)]
    if any(s in low for s in WORD_SIGNS):
        found += [(m.start(), m.end(), "@" if m[1] or m[2] else ".") for m in WORD_SIGN.finditer(text)]
    for signs, spelled_run in SPELLED_RUNS:
        for run in spelled_run.finditer(text) if any(s in low for s in signs) else ():
            for m in SPELLED_PART.finditer(text, *run.span()):
                part = m[0].lower()
                found.append((m.start(), m.end(), SPELLED.get(part) or ("+" if part[:4] == "plus" else "." if part.strip() in DOTS else "")))
    out: list[tuple[int, int, str]] = []
    for r in sorted(found):
        if not out or r[0] >= out[-1][1]:
            out.append(r)
    return out


def _extends(text: str, start: int, end: int, plain_start: int, plain_end: int) -> bool:
    """Whether a span is a plain match and more of the same word; signs in brackets may have blanks around them."""
    if not (start <= plain_start and plain_end <= end and end - start > plain_end - plain_start):
        return False
    return not any(" " in part for part in (SIGN.sub("", text[start:plain_start]), SIGN.sub("", text[plain_end:end])))


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are undone, as spans of ``text``."""
    edits = rewrites(text)
    if not edits:
        return []
    pieces: list[str] = []
    clean_at, source = [], []  # where each piece starts in the rewritten text; its source span and whether it was rewritten
    size = at = 0
    for start, end, new in [*edits, (len(text), len(text), "")]:
        for piece, span in ((text[at:start], (at, start, False)), (new, (start, end, True))):
            if piece:
                pieces.append(piece)
                clean_at.append(size)
                source.append(span)
                size += len(piece)
        at = end
    taken = sorted((a, b) for _, a, b in plain)
    starts = [a for a, _ in taken]
    out = []
    for kind, a, b in plain_spans("".join(pieces)):
        first, last = bisect_right(clean_at, a) - 1, bisect_right(clean_at, b - 1) - 1
        if first == last and not source[first][2]:
            continue
        start = source[first][0] + (0 if source[first][2] else a - clean_at[first])
        end = source[last][1] if source[last][2] else source[last][0] + b - clean_at[last]
        near = bisect_right(starts, end - 1)
        touched = [span for span in taken[max(0, near - len(KINDS)) : near] if span[1] > start]
        if all(_extends(text, start, end, *span) for span in touched):
            out.append((kind, start, end))
    return out


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain matches, and plain and disguised ones together; each by kind as in ``KINDS``, then start."""
    text = text or ""
    plain = plain_spans(text)
    more = disguised_spans(text, plain)
    return plain, sorted(plain + more, key=lambda s: (KINDS.index(s[0]), s[1])) if more else plain


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans merge."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _joined(spans: list[Span]) -> str:
    return ",".join([f"{k}:{a}:{b}" for k, a, b in spans])


def pii_spans(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, SHA-256 of the plain spans and all spans as ``kind:start:end`` text.

    Columns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``; offsets count code
    points, ends are exclusive. Null texts count as empty. Counts cover disguised data too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            digests, joined = [], []
            for t in batch.column(1):
                plain, spans = find_spans(t.as_py())
                for n, kind in zip(counts, KINDS, strict=True):
                    n.append(sum(s[0] == kind for s in spans))
                digests.append(hashlib.sha256(_joined(plain).encode()).hexdigest())
                joined.append(_joined(spans))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(n, pa.int64()) for n in counts), pa.array(digests, pa.string()), pa.array(joined, pa.string())], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def mask_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``<email>``, ``<ip>``, ``<card>`` or ``<phone>``.

    Null texts stay null; all other columns and all rows are kept.
    """

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda t: t if t is None else mask(t, find_spans(t)[1]))

    return docs.withColumn(text, masked(F.col(f"`{text}`")))
