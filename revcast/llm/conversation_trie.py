"""The prefix tree of conversations: what they share, and how many tokens shared prefixes save.

A prefix is known by a digest of its turns. A count-min sketch of all digests,
small enough for every worker, screens them: an estimate of one proves that a
single conversation has the prefix. From the turn behind its first such prefix
on, a conversation's nodes are written where they are. Only prefixes that may
be shared are shuffled, and grouped exactly.

Sums over subtrees need no walk up the tree. A node belongs to its smallest
conversation, so the nodes of one conversation are the lower end of its path,
and every prefix of a conversation gains the same sum from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.storage import stored

#: Rows of the sketch, and bounds for the cells of each (a byte a cell; the sketch is sent to every worker).
SKETCH_ROWS, LEAST_CELLS, MOST_CELLS = 3, 1 << 16, 1 << 24
#: Cells that are merged together, turns of a long conversation that are added up together, ids hashed together.
SLICE, PIECE, IDS = 1 << 16, 1 << 12, 1 << 13
PLACES = 33  # bits of a row's place in its partition, as Spark numbers rows


def _running(rows: DataFrame, key: str, by: str, piece: Column, /, **totals: tuple[Column, object, object]) -> DataFrame:
    """``rows`` with running totals of each ``key``'s rows in order of ``by``, named as given, and the whole as ``all_<name>``.

    Each total is a column, the aggregate function for it and what adds two
    results. A key with very many rows is cut into pieces, added up apart.
    """
    rows = rows.withColumn("piece", piece)
    here = Window.partitionBy(key, "piece").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    pieces = rows.groupBy(key, "piece").agg(*[function(column).alias(f"in_{name}")
                                              for name, (column, function, _) in totals.items()])
    before = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    pieces = pieces.select(key, "piece", *[
        expr for name, (_, function, _) in totals.items()
        for expr in (F.coalesce(function(F.col(f"in_{name}")).over(before), F.lit(0)).alias(f"before_{name}"),
                     function(F.col(f"in_{name}")).over(whole).alias(f"all_{name}"))])
    local = rows.withColumns({name: function(column).over(here) for name, (column, function, _) in totals.items()})
    return local.join(pieces, [key, "piece"]).withColumns(
        {name: add(F.col(name), F.col(f"before_{name}")) for name, (_, _, add) in totals.items()}).drop(
        "piece", *[f"before_{name}" for name in totals])


def in_order(turns: DataFrame, **carried: Column) -> DataFrame:
    """Each conversation's turns numbered from 1: conv_id, place, all_place (how many there are) and the ``carried`` columns.

    Turns are in order of ``turn``, null first; equal ones in order of role and
    text, null as empty. Rows without a conv_id are left out.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("at"), *[c.alias(n) for n, c in carried.items()]), "turns")
    counted = _running(rows, "conv_id", "at", F.shiftright("at", PLACES),
                       place=(F.lit(1).cast("long"), F.sum, lambda a, b: a + b))
    return counted.select("conv_id", "place", "all_place", *carried)


def _cells(a: np.ndarray, b: np.ndarray, width: int) -> list[np.ndarray]:
    """A digest's cell in each row of a sketch."""
    return [(half.view(np.uint64) >> np.uint64(shift) & np.uint64(width - 1)).astype(np.int64)
            for half, shift in ((a, 0), (a, 32), (b, 0))]


def _sketch(prefixes: DataFrame, width: int) -> np.ndarray:
    """Count-min sketch of the digests ``a``, ``b``; counts stop at two."""
    slices = width // SLICE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            digests = (batch.column(c).to_numpy() for c in ("a", "b"))
            for row, cells in zip(table, _cells(*digests, width)):
                cells, times = np.unique(cells, return_counts=True)
                row[cells] = np.minimum(row[cells] + np.minimum(times, 2), 2)
        parts = table.reshape(-1, SLICE)
        used = np.flatnonzero(parts.any(axis=1))
        for k in used:
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([parts[k].tobytes()])], ["slice", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((k, v) for batch in batches for k, v in zip(batch["slice"].to_pylist(), batch["counts"]))
        for k, parts in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(SLICE, np.uint8)
            for _, part in parts:
                total = np.minimum(total + np.frombuffer(part.as_buffer(), np.uint8), 2)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([total.tobytes()])], ["slice", "counts"])

    schema = "slice long, counts binary"
    merged = (prefixes.select("a", "b").mapInArrow(count, schema).repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(merge, schema))
    table = np.zeros((SKETCH_ROWS * slices, SLICE), np.uint8)
    for row in merged.toLocalIterator():
        table[row.slice] = np.frombuffer(row.counts, np.uint8)
    return table.reshape(SKETCH_ROWS, width)


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``alone``: whether the sketch proves both a prefix and the one before it to be of one conversation."""
    n = prefixes.count()
    width = min(max(LEAST_CELLS, 1 << (4 * n).bit_length()), MOST_CELLS)
    sketch = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, width))

    @F.pandas_udf("boolean")
    def once(a: pd.Series, b: pd.Series) -> pd.Series:
        cells = _cells(a.to_numpy(), b.to_numpy(), width)
        return pd.Series(np.min([row[at] for row, at in zip(sketch.value, cells)], axis=0) == 1)

    return prefixes.withColumn("alone", once("a", "b") & once("up_a", "up_b") & (F.col("depth") > 1))


def _ids_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids that end at each digest ``a``, ``b``.

    Ids are joined in runs of bounded length wherever they lie; only these runs of text come together for hashing.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            new = np.flatnonzero((np.diff(a, prepend=~a[:1]) != 0) | (np.diff(b, prepend=~b[:1]) != 0))
            cuts = np.union1d(new, np.arange(0, len(a), IDS))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(a[cuts]), pa.array(b[cuts]), pa.array(ids[cuts]), pa.array(texts)],
                                             ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))))
        for (a, b), runs in groupby(rows, key=lambda row: row[:2]):
            hashed = hashlib.sha256(next(runs)[2].encode())
            for run in runs:
                hashed.update(b"," + run[2].encode())
            yield pa.RecordBatch.from_arrays([pa.array([a]), pa.array([b]), pa.array([hashed.hexdigest()])], ["a", "b", "hash"])

    order = ["a", "b", "conv_id"]
    runs = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join, "a long, b long, first long, ids string")
    return runs.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, hash string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (conv_id, turn, role, text), one row each, all numbers long.

    A node at depth d is a sequence of d turns with which conversations begin,
    and these are its members. The root has depth 0. Columns: conv_id, the
    smallest member; depth; parent_conv_id, the parent's conv_id (null for the
    root); n_convs, the members; n_children; n_leaves, childless nodes in its
    subtree, itself included; saved_tokens, the characters that the subtree's
    nodes hold once instead of once for each member; ends_sha256, the SHA-256
    of the comma-joined ids of members that end here.

    ``conversations`` (conv_id) may name further conversations, which have no
    turns. Rows without a conv_id are left out; see ``in_order`` for the order
    of turns. Equal rows of a conversation are turns of their own. Without any
    conversation there is no node. Digests have 128 bits.
    """
    xor = lambda a, b: a.bitwiseXOR(b)
    placed = in_order(turns, a=F.xxhash64("role", "text"), b=F.xxhash64(F.lit(1), "text", "role"),
                      chars=F.length("text").cast("long"))
    placed = placed.select("conv_id", F.col("place").alias("depth"), F.col("all_place").alias("n"), "chars",
                           F.xxhash64("place", "a").alias("turn_a"), F.xxhash64(F.lit(1), "b", "place").alias("turn_b"))
    prefixes = _running(placed, "conv_id", "depth", F.shiftright("depth", PIECE.bit_length() - 1),
                        a=(F.col("turn_a"), F.bit_xor, xor), b=(F.col("turn_b"), F.bit_xor, xor))
    prefixes = stored(prefixes.select("conv_id", "depth", "n", "chars", "a", "b", xor(F.col("a"), F.col("turn_a")).alias("up_a"),
                                      xor(F.col("b"), F.col("turn_b")).alias("up_b")), "prefixes")
    prefixes = stored(_screened(prefixes), "screened-prefixes")

    known = prefixes.where("depth = 1").select("conv_id", "n")
    if conversations is not None:
        known = known.unionAll(conversations.select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("n"))
                               .where("conv_id is not null"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = known.groupBy("conv_id").agg(F.max("n").alias("n")).select(
        "conv_id", zero.alias("depth"), "n", zero.alias("chars"), zero.alias("a"), zero.alias("b"), none.alias("up_a"),
        none.alias("up_b"))
    maybe_shared = stored(roots.unionAll(prefixes.where("not alone").drop("alone")), "shared-prefixes")

    nodes = stored(maybe_shared.groupBy("a", "b", "up_a", "up_b", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n").alias("n")), "nodes")
    children = nodes.where("up_a is not null").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    # Prefixes of one conversation go on in nodes that were left out above.
    nodes = stored(nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.when(
        F.col("n_convs") == 1, (F.col("depth") < F.col("n")).cast("long")).otherwise(F.coalesce("n_children", zero))),
        "nodes")

    # Each conversation's own nodes: where they begin, what they save, and whether they end in a leaf.
    saved = (F.col("n_convs") - 1) * F.col("chars")
    own = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.sum(saved).alias("saves"),
        F.max(((F.col("n_convs") == 1) | (F.col("n_children") == 0)).cast("long")).alias("leaves"))
    below = maybe_shared.join(own, "conv_id").groupBy("a", "b").agg(
        F.sum("leaves").alias("n_leaves"), F.sum(F.when(F.col("depth") < F.col("top"), F.col("saves")).otherwise(0)).alias("below"))
    along = _running(nodes.where("n_convs > 1").select("conv_id", "depth", "a", "b", saved.alias("saves")), "conv_id", "depth",
                     F.shiftright("depth", PIECE.bit_length() - 1), so_far=(F.col("saves"), F.sum, lambda a, b: a + b))
    along = along.select("a", "b", (F.col("all_so_far") - F.col("so_far") + F.col("saves")).alias("along"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))

    empty = hashlib.sha256(b"").hexdigest()
    shared = (nodes.join(parents, ["up_a", "up_b"], "left").join(below, ["a", "b"]).join(along, ["a", "b"], "left")
              .join(_ids_hashes(maybe_shared.where("depth = n")), ["a", "b"], "left"))
    # A parent that isn't among the nodes here is a prefix of this conversation alone.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    shared = shared.select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.coalesce("along", zero) + F.col("below")).alias("saved_tokens"), F.coalesce("hash", F.lit(empty)).alias("ends_sha256"))
    last = F.col("depth") == F.col("n")
    tails = prefixes.where("alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~last).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(empty).alias("ends_sha256"))
    return shared.unionAll(tails)
