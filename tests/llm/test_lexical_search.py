"""The ranked search against a search that scores every document, on small rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from revcast.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def scored(docs, items, k):
    """All scores by the formula, the k best of each item."""
    found = {doc_id: words(text) for doc_id, text, _ in docs}
    n_docs, length = sum(1 for w in found.values() if w), sum(map(len, found.values()))
    holding = Counter(t for w in found.values() for t in set(w))
    best = []
    for item_id, text, _ in items:
        scores = []
        for doc_id, terms in found.items():
            m, tf = 75 + 25 * len(terms) * n_docs // max(length, 1), Counter(terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) *
                        (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in words(text) if t in tf)
            scores.append((-score, doc_id))
        best += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score]
    return sorted(best)


@pytest.mark.parametrize("block", [5_000, 7])
def test_best_documents_equal_a_full_scan(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choices([f"w{i}" for i in range(60)], [1 / (i + 1) for i in range(60)], k=n))
    docs = [(i, some(rng.randint(0, 40)), "x") for i in range(700)]
    docs += [(1000 + i, docs[5][1], None) for i in range(30)]
    docs += [(2000, None, None), (2001, "", None), (2002, "w3 " * 20_000, None), (2003, "É-W5_w6\x00 日本 w7", None)]
    items = [(i, some(12), 0) for i in range(20)] + [(50, None, 0), (51, "unknown!", 0), (52, "w3 W3 日本 é É", 0), (52, "w1", 0)]
    found = lexical_search.best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == scored(docs, items, 20)


def test_empty_tables_and_missing_ids(spark):
    docs, items = spark.createDataFrame([(None, "a b", ""), (1, "a", "")], DOCS), spark.createDataFrame([(None, "a", 1)], ITEMS)
    assert [tuple(r)[:3] for r in lexical_search.best_documents(docs, items).collect()] == [(None, 1, 1)]
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def test_search_leaves_subtrees_out():
    """Documents without an item's rare term are not looked at one by one."""
    rng = np.random.default_rng(1)
    n, n_terms = 4_000, 400
    sets = [np.unique(rng.zipf(1.3, 20) % n_terms) for _ in range(n)]
    flat = np.concatenate(sets)
    tree = lexical_search.DocumentTree(np.arange(n), np.full(n, 100), np.array([len(s) for s in sets]), flat,
                                       np.ones(len(flat), np.int64), n_terms)
    visited = []
    for level in tree.levels:
        level.bounds = lambda *args, bounds=level.bounds: visited.append(args[0]) or bounds(*args)
    scores, ids = tree.search(np.array([0, 390]), np.array([10, 5_000]), 5, (np.zeros(0), np.zeros(0, np.int64)))
    assert all(390 in sets[k] for k in ids[:min(5, int((flat == 390).sum()))])
    assert len(visited) < sum(len(level.first) - 1 for level in tree.levels) / 4
