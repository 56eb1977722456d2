"""Ranked lexical search: the best documents for each of a set of items, by a tree of documents.

Documents are cut down to the terms that the items use, and each one's terms
are put in order of their frequency in the corpus. In that order documents
that begin with the same terms share a path of a tree (an FP-tree). A subtree
knows the highest frequency of every term in it and its smallest length
measure ``m``, which together bound the score of all its documents. A search
goes depth-first into the best subtree and leaves out those whose bound is
below the item's k-th score so far. The bound of a single document is its score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored

#: Items searched together, and the characters of their texts; both bound what the driver and each task hold of them.
BLOCK_ITEMS, BLOCK_CHARS = 5_000, 1 << 24
#: Terms with their frequencies that make up one tree; bounds a task's memory.
TREE_ENTRIES = 1_000_000
#: Most documents in a subtree of each level below the root.
SUBTREES = (256, 16, 1)
#: Bytes of a text as terms need them: ASCII letters small, digits and all beyond ASCII as they are, the rest blank.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and of characters beyond ASCII, with A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` contain."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Level:
    """For every node of one level the terms of its children, each with the highest gain a child's documents have from it."""

    def __init__(self, node: np.ndarray, child: np.ndarray, m: np.ndarray, row: np.ndarray, term: np.ndarray,
                 tf: np.ndarray, n_terms: int):
        """``node``, ``child`` and ``m`` of the documents in tree order; ``term`` and ``tf`` with their document's ``row``."""
        self.n_terms = n_terms
        members = np.flatnonzero(np.diff(child, prepend=-1))
        low_m, parent = np.minimum.reduceat(m, members), node[members]
        self.first = np.searchsorted(parent, np.arange(parent[-1] + 2))
        key = child[row] * n_terms + term
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        most, key = np.maximum.reduceat(tf[order], starts), key[order][starts]
        of, term = key // n_terms, key % n_terms
        gain = 1_000_000_000 * most // (1000 * most + 12 * low_m[of])
        key = parent[of] * n_terms + term
        order = np.argsort(key, kind="stable")
        self.key, self.child, self.gain = key[order], of[order], gain[order].astype(np.float64)

    def bounds(self, node: int, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Upper bound of the score in each child of ``node``."""
        low = np.searchsorted(self.key, node * self.n_terms + term)
        count = np.searchsorted(self.key, node * self.n_terms + term, side="right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        first, end = self.first[node], self.first[node + 1]
        return np.bincount(self.child[at] - first, self.gain[at] * np.repeat(weight, count), end - first)


class DocumentTree:
    """Documents as paths of their terms in order of frequency, with bounds for three levels of subtrees."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, term: np.ndarray, tf: np.ndarray, n_terms: int):
        """``sizes`` says how many of ``term`` (numbered by falling frequency) and ``tf`` belong to each document."""
        row = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(row * n_terms + term)
        term, tf = term[order], tf[order]
        ends = np.cumsum(sizes)
        path = term.astype(">u4").tobytes()
        paths = [path[4 * a:4 * b] for a, b in zip(ends - sizes, ends)]
        by_path = np.array(sorted(range(len(ids)), key=paths.__getitem__))
        place = np.empty_like(by_path)
        place[by_path] = np.arange(len(ids))
        order = np.argsort(place[row], kind="stable")
        row, term, tf = place[row[order]], term[order], tf[order]
        self.ids, m = ids[by_path], m[by_path]
        self.shared = np.array([0] + [self._shared(paths[a], paths[b]) for a, b in zip(by_path[:-1], by_path[1:])])
        self.levels, node = [], np.zeros(len(ids), np.int64)
        for most in SUBTREES:
            child = self._subtrees(most)
            self.levels.append(Level(node, child, m, row, term, tf, n_terms))
            node = child

    @staticmethod
    def _shared(a: bytes, b: bytes) -> int:
        """Terms that two paths have in common before they part."""
        size = min(len(a), len(b))
        if a[:size] == b[:size]:
            return size // 4
        differ = np.frombuffer(a[:size], ">u4") != np.frombuffer(b[:size], ">u4")
        return int(differ.argmax())

    def _subtrees(self, most: int) -> np.ndarray:
        """Number, in tree order, of the largest subtree of up to ``most`` documents that holds each document."""
        starts, waiting = [], [(0, len(self.ids))]
        while waiting:
            low, high = waiting.pop()
            if high - low <= most:
                starts.append(low)
                continue
            inner = self.shared[low + 1:high]
            cuts = [low, *(np.flatnonzero(inner == inner.min()) + low + 1).tolist(), high]
            waiting += zip(cuts[:-1], cuts[1:])
        return np.searchsorted(np.sort(starts), np.arange(len(self.ids)), side="right") - 1

    def search(self, term: np.ndarray, weight: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple:
        """The ``k`` best (scores, ids) of ``best`` and this tree's documents, equal scores by id."""
        def visit(depth: int, node: int) -> None:
            nonlocal best
            bounds = self.levels[depth].bounds(node, term, weight)
            least = best[0][-1] if len(best[0]) == k else 1
            worth = np.flatnonzero(bounds >= least)
            first = self.levels[depth].first[node]
            if depth == len(SUBTREES) - 1:
                if len(worth):
                    scores = np.concatenate([best[0], bounds[worth]])
                    ids = np.concatenate([best[1], self.ids[first + worth]])
                    order = np.lexsort((ids, -scores))[:k]
                    best = scores[order], ids[order]
                return
            for child in worth[np.argsort(-bounds[worth])]:
                # A document with the k-th score may still have a smaller id, so only lower bounds are left out.
                if len(best[0]) == k and bounds[child] < best[0][-1]:
                    break
                visit(depth + 1, first + child)
        visit(0, 0)
        return best


def _vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's count of terms, and number and frequency of those in ``numbers`` (from 1)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                lengths.append(len(words))
                found.append(Counter(filter(None, map(numbers.get, words))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.array([list(f.keys()) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))], ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, tfs array<int>")


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The best documents for each of ``texts``: columns item (its place in the list), rank, doc_id and score."""
    asked = [Counter(terms(text)) for text in texts]
    numbers = {term: number for number, term in enumerate(dict.fromkeys(t for a in asked for t in a), 1)}
    vectors = stored(_vectors(docs, numbers), "lexical-vectors")
    n_docs, length = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rank = np.zeros(len(numbers) + 1, np.int64)
    for place, term in enumerate(sorted(holding, key=lambda t: (-holding[t], t))):
        rank[term] = place
    queries = []
    for wanted in asked:
        known = [(rank[numbers[t]], times * term_weight(n_docs, holding[numbers[t]]))
                 for t, times in wanted.items() if numbers[t] in holding]
        queries.append(np.array(sorted(known), np.int64).reshape(-1, 2).T)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64))] * max(len(queries), 1)

        def add(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held)
            flat = lambda name: pc.list_flatten(rows[name]).to_numpy().astype(np.int64)
            m = 75 + 25 * rows["n"].to_numpy() * n_docs // length
            sizes = pc.list_value_length(rows["terms"]).to_numpy()
            tree = DocumentTree(rows["doc_id"].to_numpy(), m, sizes, rank[flat("terms")], flat("tfs"), len(rank))
            for item, (term, weight) in enumerate(queries):
                if len(term):
                    best[item] = tree.search(term, weight, k, best[item])

        held, entries = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                entries += len(batch.column("terms").flatten())
            if entries >= TREE_ENTRIES:
                add(held)
                held, entries = [], 0
        if held:
            add(held)
        found = [len(ids) for _, ids in best]
        columns = (np.repeat(np.arange(len(best)), found), np.concatenate([ids for _, ids in best]),
                   np.concatenate([scores for scores, _ in best]).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    best = vectors.where("doc_id is not null and size(terms) > 0").select("doc_id", "n", "terms", "tfs").mapInArrow(
        search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score: fewer than ``k`` rows if
    fewer documents score above 0, none for items without a known term. Equal
    scores are in order of doc_id. With N documents that have a term, L terms
    in all of them, and n terms in one, a document has
    ``m = 75 + 25 * n * N div L``, and each term of the item, repeats
    included, adds its weight times ``10^9 * tf div (1000 * tf + 12 * m)``.

    Null and empty texts have no terms. Documents without an id count in the
    statistics but can't be found; repeated ids count as several documents.
    Other columns are ignored. Items are searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    schema = items.select(F.lit(0).cast("long").alias("item"), "item_id").schema
    results, ids, texts, chars = [], [], [], 0

    def flush() -> None:
        names = spark.createDataFrame(list(enumerate(ids)), schema)
        results.append(_search_block(docs, texts, k).join(F.broadcast(names), "item")
                       .select("item_id", "rank", "doc_id", "score"))

    for item in items.select("item_id", "text").toLocalIterator():
        ids.append(item.item_id)
        texts.append(item.text)
        chars += len(item.text or "")
        if len(ids) == BLOCK_ITEMS or chars >= BLOCK_CHARS:
            flush()
            ids, texts, chars = [], [], 0
    if ids or not results:
        flush()
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found
