"""The prefix tree of conversations against one built in memory, on small conversations made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from revcast.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def tree(turns, more=()):
    conversations = {c: [] for c in more}
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(own)) for c, own in conversations.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    sums, rows = {}, []
    for path in sorted(members, key=len, reverse=True):
        below, n = [sums[child] for child in children[path]], len(members[path])
        sums[path] = (sum(s[0] for s in below) or 1,
                      sum(s[1] for s in below) + ((n - 1) * len(path[-1][1]) if path else 0))
        ends = ",".join(str(c) for c in members[path] if len(paths[c]) == len(path))
        rows.append((members[path][0], len(path), members[path[:-1]][0] if path else None, n, len(children[path]), *sums[path],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("piece", [1 << 12, 4])
def test_nodes_equal_those_of_a_tree_in_memory(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    rng = random.Random(3)
    turns = [(c, t, "user" if t % 2 else None, rng.choice(["a", "b", None, "é" * 9]), "") for c in range(60)
             for t in range(rng.randint(1, 9))]
    turns += [(c, t, "user", f"copy {t}", "") for c in range(100, 140) for t in range(12)]
    turns += [(7, None, None, None, None), (7, None, "user", "x", None), (7, 2, "user", "x", None), (None, 1, "user", "x", None)]
    turns += [(200, t, "user", "same", "") for t in range(300)] + [(201, t, "user", "same", "") for t in range(299)]
    ids = [1, 300, 301]
    found = conversation_trie.prefix_nodes(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == tree(turns, ids)


def test_no_conversation_has_no_node(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def test_ids_are_hashed_across_runs(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS", 7)
    ends = spark.createDataFrame([(i % 2, 5, i) for i in range(100)], "a long, b long, conv_id long")
    found = {r.a: r.hash for r in conversation_trie._ids_hashes(ends).collect()}
    assert found == {k: hashlib.sha256(",".join(map(str, range(k, 100, 2))).encode()).hexdigest() for k in (0, 1)}
