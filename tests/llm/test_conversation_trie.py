"""The prefix trie of conversations against a plain trie, on made-up turns with odd rows."""

import hashlib
from collections import defaultdict

import numpy as np

from telelake.llm import conversation_trie


def by_hand(said):
    """Rows as the operator returns them; ``said`` maps a conversation to its list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node, *(n for child in children[node] for n in below(child))]

    def saved(node):
        return (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0

    return sorted((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
                   sum(not children[n] for n in below(node)), sum(map(saved, below(node))),
                   hashlib.sha256(",".join(str(c) for c in sorted(found) if len(said[c]) == len(node)).encode()).hexdigest())
                  for node, found in members.items())


def test_nodes_equal_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK", 3)
    rng = np.random.default_rng(8)
    said = {c: [("user" if k % 2 == 0 else "assistant", "é" * int(n)) for k, n in enumerate(rng.integers(0, 3, rng.integers(0, 7)))] for c in range(90)}
    said |= {c: [("user", "same"), ("", "")] for c in range(100, 120)} | {200: [("user", "same")] * 60, 201: []}
    rows = [(c, None if k == 0 else k, role or None, text or None, 1) for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "without a conversation", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    found = conversation_trie.prefix_trie(turns, ids).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(by_hand(said), key=lambda r: r[:2])


def test_without_turns_there_is_only_the_root(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()] == [
        (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
    assert conversation_trie.prefix_trie(turns, ids.limit(0)).count() == 0
