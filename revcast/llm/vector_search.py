"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks. In a block every dimension has a list of its
vectors sorted by that component. A query reads all lists in step, from the
end that suits its sign, and scores each vector it meets. It stops as soon as
its k-th score beats the best score that an unseen vector could still have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
BLOCK, QUERIES = 8_192, 4_096


class SortedLists:
    """The vectors of a block (rows of ``values``, ids ascending) and their order in every dimension."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order].astype(np.float64)
        self.order = np.argsort(self.values, axis=0, kind="stable").T
        self.sorted = np.sort(self.values, axis=0).T

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``, ties to the smaller id."""
        n, up = len(self.ids), query < 0
        scores, seen = np.full(n, -np.inf), np.zeros(n, bool)
        skip = self.ids == own
        depth, read = min(4 * k, n), 0
        while True:
            met = np.zeros(n, bool)
            met[self.order[up, read:depth]] = True
            met[self.order[~up, n - depth:n - read]] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.values[new] @ query
            seen |= met
            if depth == n:
                break
            bound = query[up] @ self.sorted[up, depth] + query[~up] @ self.sorted[~up, n - 1 - depth]
            rated = np.where(skip, -np.inf, scores)
            # An unseen vector with the same score could have a smaller id, so the k-th must be better.
            if np.partition(rated, n - k)[n - k] > bound:
                break
            read, depth = depth, min(2 * depth, n)
        scores[skip] = -np.inf
        found = np.flatnonzero(scores > -np.inf)
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
        found = found[np.argsort(-scores[found], kind="stable")][:k]
        return self.ids[found], scores[found]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``, without the query's own id.

    Both have a long ``id`` and ``values``, an array of whole numbers. Rows
    with a null id, array or component take no part, and vectors are compared
    with queries of their own length only. Returns query_id, rank (from 1),
    id and score; fewer than ``k`` rows if there are fewer vectors. Scores are
    exact while they stay below 2^53. Repeated ids count as several vectors.
    """
    def usable(frame: DataFrame) -> DataFrame:
        return frame.select("id", "values", F.size("values").alias("n")).where(
            "id is not null and values is not null and size(values) > 0 and not exists(values, x -> x is null)")

    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // BLOCK))
    groups = max(1, -(-queries.count() // QUERIES))
    # Every block of vectors meets every group of queries once.
    met = lambda frame, own, parts, other, others: frame.withColumn(
        own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    vectors = met(vectors, "block", blocks, "group", groups)
    queries = met(queries, "group", groups, "block", blocks)

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asked):
            lists = SortedLists(block["id"].to_numpy(), np.stack(block["values"]))
            for own, query in zip(asked["id"], asked["values"]):
                ids, scores = lists.top(query.astype(np.float64), own, min(k, len(block)))
                out.append(pd.DataFrame({"query_id": own, "id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    cell = ["n", "block", "group"]
    best = vectors.groupBy(cell).cogroup(queries.groupBy(cell)).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
