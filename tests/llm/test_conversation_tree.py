"""The tree of shared beginnings against a plain version.  All turns are made up for the test."""

import collections
import hashlib
import random

import pytest

from graphloom.llm import conversation_tree as module
from graphloom.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, node string, x int"


def plain_tree(conversations):
    """The rows that a tree of ``{conv_id: ((role, text), ...)}`` has."""
    members, leaves, saved = collections.defaultdict(list), collections.Counter(), collections.Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    for node, ids in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(ids) - 1) * words
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
             saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, ids in members.items()}


def _rows(conversations):
    return [(c, i, role, text, "d", "n", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_shared_beginnings_of_all_lengths(spark, monkeypatch):
    # Small limits, so that long conversations and common nodes take the split paths.
    for name, value in (("STRETCH", 2), ("PIECE", 3), ("MANY", 4)):
        monkeypatch.setattr(module, name, value)
    rng = random.Random(2)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "one two", "a b c d"]))
    long = tuple(say() for _ in range(45))
    conversations = {}
    for c in rng.sample(range(-50, 10_000), 120):
        start = long[:rng.choice([0, 1, 3, 4, 5, 8, 9, 30, 45])]
        conversations[c] = start + tuple(say() for _ in range(rng.choice([0, 0, 1, 2, 6])))
    turns = spark.createDataFrame(_rows(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id bigint")
    got = [tuple(r) for r in conversation_tree(turns, ids).collect()]
    assert set(got) == plain_tree(conversations) and len(got) == len(set(got))


def test_odd_turns(spark):
    rows = [(1, None, "user", "first", "", "", 0), (1, 0, None, None, "", "", 0), (1, 0, None, None, "", "", 0),
            (2, 7, "user", "first", "", "", 0), (2, 8, "", "", "", "", 0), (None, 1, "user", "nobody's", "", "", 0),
            # Equal turn numbers: by role, then by text.
            (3, 1, "b", "a", "", "", 0), (3, 1, "a", "z" * 100_000, "", "", 0), (3, 1, "a", "b", "", "", 0)]
    first, empty = ("user", "first"), ("", "")
    want = plain_tree({1: (first, empty, empty), 2: (first, empty), 3: (("a", "b"), ("a", "z" * 100_000), ("b", "a"))})
    assert {tuple(r) for r in conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()} == want


@pytest.mark.parametrize("ids,want", [(None, []), ([(4,), (3,), (4,)], [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())])])
def test_without_turns(spark, ids, want):
    ids = ids and spark.createDataFrame(ids, "conv_id int")
    assert [tuple(r) for r in conversation_tree(spark.createDataFrame([], SCHEMA), ids).collect()] == want
