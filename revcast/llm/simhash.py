"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within a few bits of each other are linked, and linked documents
form groups. Fingerprints that differ in at most ``d`` bits agree on at least
one of ``d + 1`` bit blocks, so they are dealt into shards by the value of
each block. Every shard becomes a BK-tree: a node's children are keyed by
their distance to it, and a search follows only the edges within the radius.
Only links that join groups leave a shard, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.storage import stored

SEED = 42
#: Fingerprints whose trees are built together, and node visits done at once; both bound a task's memory.
FOREST = 50_000
VISITS = 1 << 21


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 if it is null or has no word.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hash_of = xxhash.xxh64_intdigest
    total, set_bits = max(len(words) - shingle + 1, 1), np.zeros(64, np.int64)
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    for at in range(0, total, 1 << 16):
        hashes = np.array([hash_of(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """``fingerprint`` of a text column as a signed long."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.array([fingerprint(t if isinstance(t, str) else None, shingle) for t in batch], np.uint64)
            yield pd.Series(found.view(np.int64))
    return of(text)


class Forest:
    """One BK-tree for each shard in ``shard``, all built and searched side by side."""

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        self.values = values
        n = len(values)
        _, roots, tree = np.unique(shard, return_index=True, return_inverse=True)
        self.root = roots[tree]
        edge_key, child = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        moving = np.setdiff1d(np.arange(n), roots)
        at = self.root[moving]
        while len(moving):
            # A node's first arrival at a distance becomes its child there; the others go on to that child.
            key = at * 65 + np.bitwise_count(values[at] ^ values[moving])
            keys, first, where = np.unique(key, return_index=True, return_inverse=True)
            edge_key.append(keys)
            child.append(moving[first])
            at = moving[first][where]
            rest = at != moving
            moving, at = moving[rest], at[rest]
        keys, children = np.concatenate(edge_key), np.concatenate(child)
        order = np.argsort(keys)
        self.edges, self.children = keys[order], children[order]

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of members of one tree within ``radius`` bits, in several parts."""
        waiting = [(queries, self.root[queries])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > VISITS:
                half = len(query) // 2
                waiting += [(query[half:], node[half:]), (query[:half], node[:half])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right")
            count = high - low
            if total := count.sum():
                step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                waiting.append((np.repeat(query, count), self.children[np.repeat(low, count) + step]))


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link, and all that share their labels, the smallest label, in place."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        low, high = np.minimum(la, lb)[apart], np.maximum(la, lb)[apart]
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def shard_links(values: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, first member of its group) that hold each shard's groups together."""
    forest, labels = Forest(values, shard), np.arange(len(values))
    step = max(VISITS // 64, 1)
    for at in range(0, len(values), step):
        for query, node in forest.search(np.arange(at, min(at + step, len(values))), radius):
            _join(labels, query, node)
    member = np.flatnonzero(labels != np.arange(len(values)))
    return values[member], values[labels[member]]


def links(prints: DataFrame, radius: int = 4, blocks: int | None = None, shard_size: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints ``fp`` at up to ``radius`` bits.

    ``blocks`` (default ``radius + 1``) is how many bit blocks a fingerprint
    is cut into; shards share ``blocks - radius`` of them. More blocks give
    smaller shards and more copies of each row, which pays beyond some
    billions of fingerprints. A shard of over ``shard_size`` fingerprints is
    cut into parts, and each pair of parts is searched by itself.
    """
    blocks = blocks or radius + 1
    cuts = [round(k * 64 / blocks) for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << cuts[k + 1]) - 1) ^ ((1 << cuts[k]) - 1) for k in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("value"))
        for k, m in enumerate(masks)])).alias("shard")).select("fp", "shard.*")
    sizes = shards.groupBy("block", "value").count().where(F.col("count") > shard_size)
    parts = stored(sizes.select("block", "value", F.ceil(F.col("count") / shard_size).cast("int").alias("parts")),
                   "simhash-large-shards")
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = (shards.join(parts, ["block", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fp", F.xxhash64("block", "value", F.least("part", "other"), F.greatest("part", "other"))
                     .alias("cell")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def found(rows: pd.DataFrame) -> pd.DataFrame:
            a, b = shard_links(rows["fp"].to_numpy().view(np.uint64), rows["cell"].to_numpy(), radius)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= FOREST:
                rows = pd.concat(held)
                open_cell = rows["cell"].to_numpy() == rows["cell"].iloc[-1]  # it may go on in the next batch
                if not open_cell.all():
                    yield found(rows[~open_cell])
                held, size = [rows[open_cell]], int(open_cell.sum())
        if size:
            yield found(pd.concat(held))

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(search, "a long, b long"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components: each node ``a`` with an edge and ``b``, the smallest node it reaches.

    Alternates two steps that only ever hang nodes on smaller neighbours, until
    every component is a star around its smallest node; the number of rounds
    grows with the logarithm of the longest path. Neighbour minima are
    aggregated before they are joined back, so a node with very many
    neighbours never fills a task.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-edges")
    before = None
    while True:
        # Hang each node's larger neighbours, then its smaller ones and itself, on its smallest neighbour.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "component-edges")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = stored(small.unionAll(low.select("a", F.col("low").alias("b"))).distinct(), "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every document: columns ``key``, fp (signed long) and component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest key that a chain of links reaches.
    Texts without a word have fingerprint 0 and are linked like any other.
    One row per input row; null keys never name a group unless all keys of the
    group are null.
    """
    prints = stored(docs.select(F.col(f"`{key}`").alias("key"), fingerprints(F.col(f"`{text}`"), shingle).alias("fp")),
                    "simhash-fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("key").alias("first")), "simhash-distinct")
    stars = components(links(distinct.select("fp"), radius))
    rooted = distinct.join(stars.select(F.col("a").alias("fp"), "b"), "fp", "left").withColumn("b", F.coalesce("b", "fp"))
    rooted = stored(rooted, "simhash-roots")
    firsts = rooted.groupBy("b").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(firsts, "b").select("fp", "component_id"), "simhash-groups")
    return prints.join(groups, "fp").select(F.col("key").alias(key), "fp", "component_id")
