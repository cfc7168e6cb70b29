"""The trie of conversations against one built in plain Python. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from pubrecon.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, n string"


def brute_force(conversations):
    """Rows per distinct beginning, from a mapping of ids to sequences of turns."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    rows = set()
    for start, ids in members.items():
        under = [x for x in members if x[: len(start)] == start]
        children = [x for x in under if len(x) == len(start) + 1]
        leaves = [x for x in under if not any(y[: len(x)] == x and len(y) > len(x) for y in under)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in under if x)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        rows.add((min(ids), len(start), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def made():
    rng = random.Random(21)
    rows, whole = [], {}
    for i in range(260):
        depth = rng.choice([1, 2, 3, 6])
        turns = [("user" if k % 2 == 0 else None, rng.choice(["hello", "", "yes é", None])) for k in range(depth)]
        if i % 3 == 0:
            turns = [("user", "a common start"), (None, "yes é")] * 2 + turns[: i % 4]
        whole[i * 50 - 900] = [(r or "", t or "") for r, t in turns]
        rows += [(i * 50 - 900, k if k else None, r, t, "x", "x") for k, (r, t) in enumerate(turns)]
    return rows, whole


@pytest.mark.parametrize("container", [4096, 20, 1])
def test_trie_equals_brute_force(spark, made, monkeypatch, container):
    monkeypatch.setattr(trie, "CONTAINER", container)
    rows, whole = made
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id", "x", "x")], SCHEMA).repartition(3)
    silent = spark.createDataFrame([(7,), (8,), (rows[0][0],)], "conv_id long")
    got = [tuple(r) for r in trie.conversation_trie(turns, silent).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force({**whole, 7: [], 8: []})


def test_trie_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(empty).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "hi", None, None)] * 2, SCHEMA)  # a repeated row is a turn of its own
    assert {(r.depth, r.n_convs) for r in trie.conversation_trie(twice).collect()} == {(0, 1), (1, 1), (2, 1)}
    only = trie.conversation_trie(empty, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(5, 0, None, 1, 0, 1, 0)]
