"""Near-duplicate documents by the Jaccard similarity of their word shingles, joined in prefix trees.

A document is the set of its shingles, each a 64-bit hash, and equal sets are
one. Sets in the order of their hashes form a prefix tree. A search walks the
tree with all asking sets at once: what they share with a path counts for
every set below it, and a subtree is left as soon as what remains of both
sides is too short for the similarity.

Sets meet in cells. Under each of some random orders of all hashes, a cell holds
the sets with the same first three, that is one subtree at depth three. Similar
sets miss each other under all orders less often than once in 10^9 pairs. Large cells
are searched in parts, first to find most links cheaply and then only between
sets that no chain of links joins yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.simhash import components
from revcast.llm.storage import stored

#: First hashes that the sets of a cell share, and the chance allowed for a link to be missed.
FIRST, MISSED = 3, 1e-9
#: Sets searched together, and orders whose cells are searched first.
PART, FIRST_ORDERS = 512, 4
#: Shingles hashed at once; bounds the memory for a very long text.
STEP = 1 << 16
ALL = np.uint64(2**64 - 1)


def _random(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return np.random.default_rng(seed).integers(0, 2**64, n, dtype=np.uint64, endpoint=False) | np.uint64(1)


LETTERS, BASE, TURNS, FACTORS = _random(1, 256), _random(2, 1)[0], _random(3, 256), _random(4, 256)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


@lru_cache(8)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, by))) for by in (BASE, INVERSE))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    for factor in FACTORS[:2]:
        values = (values ^ (values >> np.uint64(32))) * factor
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Ascending hashes of the distinct word shingles of ``text``; a shorter text is one shingle, one without words has none.

    A-Z are lower-cased and words end at ASCII white space.
    """
    joined = np.frombuffer(b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()), np.uint8)
    if not len(joined):
        return np.zeros(0, np.uint64)
    blanks = np.flatnonzero(joined == 32)
    starts, ends = np.append(0, blanks + 1), np.append(blanks, len(joined))
    starts, ends = starts[:max(len(starts) - words + 1, 1)], ends[min(words, len(ends)) - 1:]
    found = []
    for at in range(0, len(starts), STEP):
        first, last = starts[at:at + STEP], ends[at:at + STEP]
        part = LETTERS[joined[first[0]:last[-1]]]
        # Every shingle is a polynomial of its bytes; powers count from its end, so its place doesn't matter.
        rising, falling = _powers(1 << len(part).bit_length())
        sums = np.append(np.uint64(0), np.cumsum(part * falling[:len(part)]))
        low, high = first - first[0], last - first[0]
        found.append(np.unique(_mixed((sums[high] - sums[low]) * rising[high])))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def orders_needed(percent: int) -> int:
    """Orders under which similar sets miss each other in all cells less often than ``MISSED``."""
    if not 75 <= percent <= 100:
        raise ValueError("similarity must be 75 to 100 percent")
    met = min(math.comb(-(-percent * union // 100), FIRST) / math.comb(union, FIRST) for union in range(FIRST + 1, 1000))
    return 1 if met == 1 else math.ceil(math.log(MISSED) / math.log(1 - met))


def cells(hashes: np.ndarray, orders: int) -> np.ndarray:
    """The cell of a set under each order; none for sets too small to be similar to another one."""
    if len(hashes) < FIRST:
        return np.zeros(0, np.int64)
    ranks = (hashes ^ TURNS[:orders, None]) * FACTORS[:orders, None]
    cell = np.arange(orders, dtype=np.uint64)
    for _ in range(FIRST):
        at = np.arange(orders), ranks.argmin(axis=1)
        cell = _mixed(cell * BASE + ranks[at])
        ranks[at] = ALL
    return cell.view(np.int64)


def tree_links(sets: list[np.ndarray], group: np.ndarray, held: np.ndarray, asking: np.ndarray,
               percent: int = 80) -> list[tuple[int, int]]:
    """Links between similar sets that join all ``group``s which similar sets connect.

    The sets numbered ``held`` form a tree, and those numbered ``asking`` are
    looked up in it. Sets are ascending and not empty. ``group`` is changed in place.
    """
    held = np.array(sorted(held, key=lambda k: sets[k].astype(">u8").tobytes()))
    sizes = np.array([len(s) for s in sets])
    common = lambda a, b: int(np.argmin(np.append(a[:min(len(a), len(b))] == b[:min(len(a), len(b))], False)))
    shared = np.array([0] + [common(sets[a], sets[b]) for a, b in zip(held[:-1], held[1:])])
    # All hashes of the asking sets, ascending, and which of these sets has each.
    hashes = np.concatenate([sets[k] for k in asking])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], np.repeat(np.arange(len(asking)), sizes[asking])[order]
    none, links = np.zeros(len(asking), np.int64), []
    waiting = [(0, len(held), 0, 0, none, none)]
    while waiting:
        low, high, depth, read, overlap, passed = waiting.pop()
        below, inner = held[low:high], shared[low + 1:high]
        end = inner.min() if len(inner) else sizes[below[0]]
        path = sets[below[0]][depth:end]
        if len(path):
            first, last = np.searchsorted(hashes, path), np.searchsorted(hashes, path, side="right")
            count = last - first
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            overlap = overlap + np.bincount(owner[at], minlength=len(asking))
            passed = passed + np.bincount(owner[read:last[-1]], minlength=len(asking))
            read = last[-1]
        most = overlap + np.minimum(sizes[asking] - passed, sizes[below].max() - end)
        similar = (100 + percent) * most >= percent * (sizes[asking] + sizes[below].min())
        if (group[below] == group[below[0]]).all():
            similar &= group[asking] != group[below[0]]
        if not similar.any():
            continue
        if high - low == 1:
            for k in asking[similar]:
                if group[k] != group[below[0]]:
                    links.append((int(k), int(below[0])))
                    group[group == group[k]] = group[below[0]]
            continue
        cuts = [low, *(np.flatnonzero(inner == end) + low + 1).tolist(), high]
        waiting += [(a, b, end, read, overlap, passed) for a, b in zip(cuts[:-1], cuts[1:])]
    return links


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` found in every cell and part of ``rows`` (cell, part, set, group, held, asks, hashes)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> pa.RecordBatch:
            ids, groups, held, asks, sets = zip(*rows)
            links = tree_links(list(sets), np.unique(groups, return_inverse=True)[1], np.flatnonzero(held),
                               np.flatnonzero(asks), percent) if any(held) and any(asks) else []
            return pa.RecordBatch.from_arrays([pa.array([ids[link[side]] for link in links], pa.int64()) for side in (0, 1)],
                                              ["a", "b"])

        now, waiting = None, []
        for batch in batches:
            cell, part, *columns = (batch.column(c).to_pylist() for c in ("cell", "part", "set", "group", "held", "asks"))
            lists = batch.column("hashes")
            flat, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            for k, row in enumerate(zip(*columns)):
                if (cell[k], part[k]) != now:
                    if len(waiting) > 1:
                        yield found(waiting)
                    now, waiting = (cell[k], part[k]), []
                waiting.append((*row, flat[offsets[k]:offsets[k + 1]]))
        if len(waiting) > 1:
            yield found(waiting)

    return (rows.select("cell", "part", "set", "group", "held", "asks", "hashes").repartition("cell", "part")
            .sortWithinPartitions("cell", "part").mapInArrow(search, "a long, b long"))


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("set"), parts)


def _all_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar sets of the same cell; ``members`` has cell, order, set, and the cell's size and first set."""
    parts = F.ceil(F.col("size") / PART)
    yes = F.lit(True)
    # In every part of a large cell its first set takes part as well, which joins the parts.
    early = members.where(F.col("order") < FIRST_ORDERS).select(
        "cell", "set", F.col("set").alias("group"), yes.alias("held"), yes.alias("asks"),
        F.explode(F.when(F.col("set") == F.col("low"), F.sequence(F.lit(0).cast("long"), parts - 1))
                  .otherwise(F.array(_part(parts)))).alias("part"))
    stars = components(_links(early.join(sets, "set"), percent))

    grouped = stored(members.select("cell", "set", "size").join(stars.select(F.col("a").alias("set"), "b"), "set", "left")
                     .select("cell", "set", "size", F.coalesce("b", "set").alias("group")), "cell-groups")
    # What remains are cells of several groups, each kind once: the largest group is only searched by the others.
    counts = grouped.groupBy("cell", "group", "size").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("kind"))
    mixed = counts.groupBy("cell", "size").agg(F.max(F.struct("n", "group")).alias("main"), F.bit_xor("kind").alias("kind"))
    mixed = stored(mixed.where("main.n < size").groupBy("kind", "size").agg(F.min(F.struct("cell", "main")).alias("one"))
                   .select("one.cell", "one.main"), "mixed-cells")
    parts, askers = F.ceil(F.col("size") / PART), F.ceil((F.col("size") - F.col("main.n")) / PART)
    every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    late = grouped.join(mixed, "cell")
    as_held = late.select("cell", "set", "group", yes.alias("held"), F.lit(False).alias("asks"), F.explode(
        F.transform(every(askers), lambda asker: _part(parts) * askers + asker)).alias("part"))
    as_asker = late.where(F.col("group") != F.col("main.group")).select(
        "cell", "set", "group", F.lit(False).alias("held"), yes.alias("asks"), F.explode(
            F.transform(every(parts), lambda part: part * askers + _part(askers))).alias("part"))
    return stars.unionAll(_links(as_held.unionAll(as_asker).join(sets, "set"), percent))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles are similar: columns ``key``, n_shingles and component_id.

    Two documents are linked if their sets share at least ``percent`` (75 to
    100) of their union, and ``component_id`` is the smallest key that a chain
    of links reaches. A text with fewer words is one shingle. Null texts and
    texts without a word have no shingle and are linked with nothing.

    One row per input row. Null keys never name a group unless all keys of the
    group are null. Repeated keys stay documents of their own.
    """
    orders = orders_needed(percent)

    @F.pandas_udf("n_shingles long, a long, b long, cells array<long>")
    def outline(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t if isinstance(t, str) else None, words) for t in texts]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], **_digests(sets), "cells": [cells(s, orders) for s in sets]})

    @F.pandas_udf("a long, b long, hashes array<long>")
    def contents(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t if isinstance(t, str) else None, words) for t in texts]
        return pd.DataFrame({**_digests(sets), "hashes": [s.view(np.int64) for s in sets]})

    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    outlines = stored(docs.select("key", outline("text").alias("outline")).select("key", "outline.*"), "shingle-outlines")
    distinct = stored(outlines.where("n_shingles > 0").groupBy("a", "b").agg(
        F.min("key").alias("first"), F.first("cells").alias("cells")).withColumn("set", F.monotonically_increasing_id()),
        "shingle-sets")

    members = distinct.select("set", F.posexplode("cells").alias("order", "cell"))
    shared = members.groupBy("cell").agg(F.count("*").alias("size"), F.min("set").alias("low")).where("size > 1")
    members = stored(members.join(shared, "cell"), "shingle-cells")
    wanted = stored(members.select("set").distinct().join(distinct.select("set", "first", "a", "b"), "set"), "shared-sets")
    # The sets grow with the documents, so they are never broadcast. Other texts of a repeated key drop out by their digest.
    texts = docs.join(wanted.select("first").distinct().hint("merge"), F.col("key").eqNullSafe(F.col("first")), "left_semi")
    sets = stored(texts.select(contents("text").alias("c")).select("c.*").join(wanted, ["a", "b"]).select("set", "hashes")
                  .dropDuplicates(["set"]), "shingle-hashes")

    stars = components(_all_links(members, sets, percent))
    rooted = stored(distinct.select("a", "b", "first", "set").join(stars.select(F.col("a").alias("set"), F.col("b").alias("root")),
                                                                   "set", "left")
                    .withColumn("root", F.coalesce("root", "set")), "shingle-roots")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(firsts, "root").select("a", "b", "component_id"), "shingle-groups")
    linked = outlines.where("n_shingles > 0").join(groups, ["a", "b"]).select(
        F.col("key").alias(key), "n_shingles", "component_id")
    return linked.unionAll(outlines.where("n_shingles = 0").select(F.col("key").alias(key), "n_shingles", "key"))


def _digests(sets: list[np.ndarray]) -> dict[str, list[int]]:
    """Two 64-bit digests of every set."""
    total = lambda values: int(values.sum(dtype=np.uint64).view(np.int64))
    return {"a": [total(s) for s in sets], "b": [total(_mixed(s ^ BASE)) for s in sets]}
