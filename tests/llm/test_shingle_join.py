"""The join of similar shingle sets against all pairs, on small rows made up here."""

import random
import re

import numpy as np
import pytest

from revcast.llm import shingle_join

DOCS = "doc_id long, text string, n_shingles string, component_id int"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {" ".join(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def grouped(docs):
    """Sizes and groups by comparing all pairs."""
    sets, root = [shingle_set(d[1]) for d in docs], list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for (doc_id, *_), r in zip(docs, root):
        least[r] = min(least.get(r, doc_id), doc_id)
    return sorted((d[0], len(s), least[r]) for d, s, r in zip(docs, sets, root))


def changed(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"n{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("part", [512, 8])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(shingle_join, "PART", part)
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, texts = text(60), []
    for size in (5, 8, 9, 30, 200):
        base = text(size)
        texts += [base] + [changed(rng, base, rng.randint(0, 1 + size // 20)) for _ in range(12)]
        texts += [f"{base} {text(rng.randint(1, 1 + size // 4))}" for _ in range(6)]
    texts += [f"{text(rng.randint(1, 40))} {passage} {text(rng.randint(1, 40))}" for _ in range(40)]
    base = text(90)
    texts += [changed(rng, base, rng.randint(1, 2)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "One", "one two", "É x", "é x", "a a a a a a a a", texts[3], texts[3].upper()]
    docs = [(i, t, None, None) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    found = shingle_join.similar_documents(spark.createDataFrame(docs, DOCS))
    assert sorted(map(tuple, found.collect())) == grouped(docs)


def test_odd_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", "", 0), (None, None, "", 0), (3, "a b c d e f", "", 0), (4, "x", "", 0),
                                  (4, "y", "", 0), (4, "x", "", 0)], DOCS)
    rows = sorted(map(tuple, shingle_join.similar_documents(docs).collect()), key=str)
    assert rows == sorted([(None, 2, 3), (None, 0, None), (3, 2, 3), (4, 1, 4), (4, 1, 4), (4, 1, 4)], key=str)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_shingles_of_a_very_long_text(monkeypatch):
    rng = random.Random(6)
    text = " ".join(rng.choices(["A", "b", "cc", "Dé"], k=5_000))
    whole = shingle_join.shingles(text)
    assert len(whole) == len(shingle_set(text))
    monkeypatch.setattr(shingle_join, "STEP", 64)
    assert np.array_equal(shingle_join.shingles(text), whole)


def test_similar_sets_meet_in_a_cell():
    """Over 100,000 cells of pairs at the least similarity, as many agree as the number of orders is reckoned with."""
    rng, met = np.random.default_rng(7), []
    orders = shingle_join.orders_needed(80)
    for _ in range(2_500):
        union = rng.integers(0, 2**64, 50, dtype=np.uint64)
        a, b = np.unique(union[:45]), np.unique(union[5:])
        met.append(shingle_join.cells(a, orders) == shingle_join.cells(b, orders))
    met = np.array(met)
    assert abs(met.mean() - (40 * 39 * 38) / (50 * 49 * 48)) < 0.01
    assert met.any(axis=1).all()
    with pytest.raises(ValueError):
        shingle_join.orders_needed(60)
