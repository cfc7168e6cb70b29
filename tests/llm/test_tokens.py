"""Token counts and token links against the tokenizer libraries and brute force. All texts are made up for the tests."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pubrecon.llm import token_counts, token_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PARTS = ["the", "don't", " ", "  ", "\n", "a", "xyz", "1", "23", ".", "'", "'s", "é", "中文", "。", "<|endoftext|>", "<|endof", "text|>", "|", "\x1c", "🙂", "--", "\t"]
SCHEMA = "doc_id long, text string, n_tokens string, a_id string, pairs string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 80))) for _ in range(150)]
    words = [" ".join(rng.choices("the tokens of two vocabularies overlap unevenly, don't they".split(), k=60)) for _ in range(60)]
    long = " ".join(rng.choices(words, k=400))  # longer than a chunk
    return [*made, *words, words[0], words[0], None, "", " ", "▁ is no space", "<s> a </s>", "x" * 3000, long, "中" * 70_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra", "extra", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], SCHEMA).repartition(4)


def test_chunks_join_as_if_encoded_at_once():
    with open(BYTES, encoding="utf-8") as f:
        encoder = token_counts.ByteLevelEncoder(f.read())
    library = Tokenizer.from_file(BYTES)
    rng = random.Random(12)
    for _ in range(1500):
        text = "".join(rng.choices(PARTS if rng.random() < 0.9 else "abé中", k=rng.randint(0, 120)))
        got = np.concatenate(list(encoder.encode(text, chunk=rng.randint(5, 40), overlap=rng.randint(1, 4))))
        assert got.tolist() == library.encode(text, add_special_tokens=False).ids


def test_other_vocabularies_are_refused():
    with open(BYTES, encoding="utf-8") as f:
        spec = json.load(f)
    spec["normalizer"] = {"type": "Lowercase"}
    with pytest.raises(ValueError):
        token_counts.ByteLevelEncoder(json.dumps(spec))


def test_counts_equal_library(docs, texts):
    library = Tokenizer.from_file(BYTES)
    got = token_counts.token_counts(docs, BYTES, limit=40).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 40)
    assert token_counts.token_counts(docs.where("false"), BYTES).count() == 0


def aligned(text, library, pieces, letters):
    """Tokens of both sides with their byte ranges, found token by token."""
    if not text:
        return [], []
    a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return [], []
    sides = []
    for side in (a, b):
        at, out = 0, []
        for i, x in side:
            out.append((i, at, at + len(x)))
            at += len(x)
        sides.append(out)
    return sides


def test_links_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(token_links, "FAN_IN", 2)  # several passes of merging
    library, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(token_counts.byte_alphabet())}
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    found = []
    for i, text in rows:
        a, b = aligned(text, library, pieces, letters)
        links, k = [], 0
        for token, start, end in a:
            while k < len(b) and b[k][2] <= start:
                k += 1
            m = k
            while m < len(b) and b[m][1] < end:
                links.append((token, b[m][0]))
                m += 1
        groups, cuts = [], sorted({e for *_, e in a} & {e for *_, e in b})
        ends_a, ends_b = [e for *_, e in a], [e for *_, e in b]
        last_a = last_b = 0
        for cut in cuts:
            next_a, next_b = ends_a.index(cut, last_a) + 1, ends_b.index(cut, last_b) + 1
            groups.append(",".join(str(t[0]) for t in a[last_a:next_a]) + "|" + ",".join(str(t[0]) for t in b[last_b:next_b]))
            last_a, last_b = next_a, next_b
        found.append((i, a, b, links, groups))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    want = Counter(
        (i, len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for i, a, b, links, groups in found
    )
    pairs, report = token_links.linked_tokens(docs, BYTES, PIECES)
    assert Counter(map(tuple, report.collect())) == want
    assert {(r.a_id, r.b_id): (r.n_docs, r.best) for r in pairs.collect()} == {x: (n, n == highest[x[0]]) for x, n in counts.items()}
    assert token_links.linked_tokens(docs.where("false"), BYTES, PIECES)[1].count() == 0


def test_heap_merges_sorted_runs():
    rng = np.random.default_rng(5)
    runs = []
    for _ in range(7):
        pairs = np.unique(rng.integers(0, 40, 3000) * token_links.SECOND + rng.integers(0, 2000, 3000))
        runs.append((pairs, rng.integers(1, 9, len(pairs))))
    want = Counter()
    for pairs, counts in runs:
        want.update(dict(zip(pairs.tolist(), counts.tolist())))
    got = list(token_links.merged([*runs, (np.zeros(0, np.int64), np.zeros(0, np.int64))]))
    assert dict(zip(np.concatenate([p for p, _ in got]).tolist(), np.concatenate([c for _, c in got]).tolist())) == want
    tokens = [set((p // token_links.SECOND).tolist()) for p, _ in got]
    assert sum(map(len, tokens)) == len(set().union(*tokens))  # no token is split between two windows
