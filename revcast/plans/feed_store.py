"""Upsert store for the revenue feed: latest posting versions plus derived
monthly tables, kept current batch by batch.

Layout under the store folder:

* ``postings``: the valid version of every posting, partitioned by posting
  month and a hash bucket of ``posting_id``;
* one folder per derived table (monthly fact, group-month totals, series
  cells), partitioned by month and a hash bucket of the table's key;
* ``quarantine``: feed rows whose names find no ids, with the reason;
* ``_merges/<run>``: what a merge will write, complete before any table
  changes, so that a merge that was stopped midway is finished by the next one.

A merge keeps, per ``posting_id``, the version with the greatest
``loaded_at`` among the stored and the incoming rows. Derived rows are
recomputed exactly for the keys the batch touches (its own rows and the
versions it replaces), and only the partitions holding those keys are
rewritten; one whose rows have all moved away is emptied. Merging is
idempotent and order-free: the same feed, merged again or in batches in any
order, leaves the same tables. One merge runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.catalog import POSTINGS_SCHEMA, SERIES_KEYS
from revcast.operators import dimensions, postings
from revcast.sources import files

STATE_SCHEMA = T.StructType(POSTINGS_SCHEMA.fields + [T.StructField("month", T.DateType()),
                                                       T.StructField("bucket", T.IntegerType())])


@dataclass(frozen=True)
class Derived:
    """A table derived from the stored postings, grouped by ``keys`` (month included)."""

    name: str
    keys: tuple[str, ...]
    project: Callable[[DataFrame], DataFrame]
    aggregate: Callable[[DataFrame], DataFrame]
    schema: T.StructType


def monthly_fact_table(dims: dict[str, DataFrame]) -> Derived:
    """(master_account_id, product_id, bu_region_id, month) -> revenue sum (NULL if all NULL)."""
    keys = ("master_account_id", "product_id", "bu_region_id", "month")

    def project(rows):
        return dimensions.resolve(rows, dims).select(*keys, "revenue")

    def aggregate(rows):
        return rows.groupBy(*keys).agg(F.sum("revenue").alias("revenue"))

    schema = T.StructType([T.StructField("master_account_id", T.LongType()), T.StructField("product_id", T.LongType()),
                           T.StructField("bu_region_id", T.LongType()), T.StructField("month", T.DateType()),
                           T.StructField("revenue", T.DoubleType())])
    return Derived("monthly_fact", keys, project, aggregate, schema)


def group_month_table() -> Derived:
    """(region, bu, month) -> revenue (0 if all NULL) and posting count."""
    keys = ("region", "bu", "month")

    def project(rows):
        return rows.select(*keys, "revenue")

    def aggregate(rows):
        return rows.groupBy(*keys).agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                                       F.count(F.lit(1)).alias("postings"))

    schema = T.StructType([T.StructField("region", T.StringType()), T.StructField("bu", T.StringType()),
                           T.StructField("month", T.DateType()), T.StructField("revenue", T.DoubleType()),
                           T.StructField("postings", T.LongType())])
    return Derived("group_month", keys, project, aggregate, schema)


def series_cells_table() -> Derived:
    """(region, bu, master_account_id, product, month) -> revenue (0 if all NULL)."""
    keys = (*SERIES_KEYS, "month")

    def project(rows):
        return rows.select(*keys, "revenue")

    def aggregate(rows):
        # Nearly as many cells as postings: combining them before the shuffle would only fill the tasks' memory.
        return rows.repartition(*keys).groupBy(*keys).agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))

    schema = T.StructType([T.StructField("region", T.StringType()), T.StructField("bu", T.StringType()),
                           T.StructField("master_account_id", T.LongType()), T.StructField("product", T.StringType()),
                           T.StructField("month", T.DateType()), T.StructField("revenue", T.DoubleType())])
    return Derived("series_cells", keys, project, aggregate, schema)


def _null_safe(left: DataFrame, right: DataFrame, keys) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _bucket(cols, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _with_schema_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class PostingStore:
    """Latest posting versions and derived tables in ``root`` (see module doc)."""

    def __init__(self, spark: SparkSession, root: str, derived: list[Derived] = (), buckets: int = 4,
                 dims: dict[str, DataFrame] | None = None):
        """``buckets`` splits each month of postings into that many partitions; it is
        fixed when the store is first written (size it so that one month-bucket
        holds on the order of a gigabyte) and read back from the store afterwards."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.derived = {d.name: d for d in derived}
        self.dims = dims
        settings = self._path("_settings")
        if files.exists(spark, settings):
            buckets = spark.read.schema("buckets int").json(settings).collect()[0]["buckets"]
        self.buckets = int(buckets)

    # -- reading -------------------------------------------------------------

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame | None:
        path = self._path(name)
        if not files.exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def postings(self) -> DataFrame:
        """The stored valid version of every posting, feed columns only."""
        state = self._read("postings", STATE_SCHEMA)
        if state is None:
            return self.spark.createDataFrame([], POSTINGS_SCHEMA)
        return state.select(*POSTINGS_SCHEMA.names)

    def table(self, name: str) -> DataFrame:
        """A derived table, without its bucket column."""
        d = self.derived[name]
        stored = self._read(name, T.StructType(d.schema.fields + [T.StructField("bucket", T.IntegerType())]))
        if stored is None:
            return self.spark.createDataFrame([], d.schema)
        return stored.select(*d.schema.names)

    # -- quarantine ----------------------------------------------------------

    def quarantine(self, batch: DataFrame, batch_key: str = "all") -> DataFrame:
        """Write the batch's rows whose names do not resolve (every version, with
        the reason) to ``quarantine/batch=<key>`` beside the store's tables.

        Overwriting the batch's folder keeps a replayed batch from adding rows
        twice. Returns the whole quarantine table.
        """
        if self.dims is None:
            raise ValueError("the store has no dimension tables to resolve names with")
        self._set_aside(dimensions.with_outcome(batch.select(*POSTINGS_SCHEMA.names), self.dims), batch_key)
        return self.quarantined()

    def _set_aside(self, looked_up: DataFrame, batch_key: str) -> None:
        bad = looked_up.where(F.col("outcome") != dimensions.LOADED) \
            .select("posting_id", "loaded_at", "region", "bu", "product", F.col("outcome").alias("reason"))
        bad.write.mode("overwrite").parquet(self._path(f"quarantine/batch={batch_key}"))

    def _split(self, batch: DataFrame, batch_key: str, folder: str) -> DataFrame:
        """The batch, read once: its rows are stored by the outcome of their lookups, and those without ids set aside."""
        looked_up = dimensions.with_outcome(batch, self.dims).select(*batch.columns, "outcome")
        looked_up.write.partitionBy("outcome").parquet(folder)
        split = self.spark.read.schema(looked_up.schema).parquet(folder)
        self._set_aside(split, batch_key)
        return split.select(*batch.columns)

    def quarantined(self) -> DataFrame:
        schema = T.StructType([POSTINGS_SCHEMA["posting_id"], POSTINGS_SCHEMA["loaded_at"], POSTINGS_SCHEMA["region"],
                               POSTINGS_SCHEMA["bu"], POSTINGS_SCHEMA["product"], T.StructField("reason", T.StringType())])
        return self.spark.read.schema(schema).parquet(self._path("quarantine")).select(*schema.names)

    # -- merging -------------------------------------------------------------

    def merge(self, batch: DataFrame, batch_id: int | str | None = None) -> None:
        """Merge a batch of feed rows (any order, repeats allowed) into the store."""
        spark = self.spark
        run = uuid.uuid4().hex[:12]
        self._finish_stopped_merges()
        rows = batch.select(*POSTINGS_SCHEMA.names)
        if self.dims is None:
            self._merge(rows, run)
            return
        split = self._path(f"_batches/{run}")
        try:
            self._merge(self._split(rows, str(batch_id) if batch_id is not None else f"run-{run}", split), run)
        finally:
            files.remove_own(spark, split)

    def _merge(self, rows: DataFrame, run: str) -> None:
        spark = self.spark
        incoming = postings.latest_versions(rows)
        incoming = incoming.withColumn("month", F.trunc("posting_date", "MM")) \
            .withColumn("bucket", _bucket(["posting_id"], self.buckets))
        state = self._read("postings", STATE_SCHEMA)
        if state is None:
            # First load: nothing to replace, no partition to merge with.
            spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write \
                .mode("overwrite").json(self._path("_settings"))
            self._write(_with_schema_types(incoming, STATE_SCHEMA), "postings")
            for d in self.derived.values():
                self._rebuild(d)
            return
        plan = self._path(f"_merges/{run}")
        try:
            self._stage(files.store_once(_with_schema_types(incoming, STATE_SCHEMA), f"{plan}/incoming"), state, plan)
            files.create_marker(spark, f"{plan}/_staged")
            self._apply(plan)
            files.create_marker(spark, f"{plan}/_applied")
        finally:
            # A merge that began to change tables keeps its plan until it is complete.
            if not files.exists(spark, f"{plan}/_staged") or files.exists(spark, f"{plan}/_applied"):
                files.remove_own(spark, plan)

    def _finish_stopped_merges(self) -> None:
        for run in files.folder_names(self.spark, self._path("_merges")):
            plan = self._path(f"_merges/{run}")
            if files.exists(self.spark, f"{plan}/_staged") and not files.exists(self.spark, f"{plan}/_applied"):
                self._apply(plan)
                files.create_marker(self.spark, f"{plan}/_applied")

    @staticmethod
    def _full_schema(d: Derived) -> T.StructType:
        return T.StructType(d.schema.fields + [T.StructField("bucket", T.IntegerType())])

    def _write(self, df: DataFrame, name: str) -> None:
        """Write a whole table by (month, bucket); small partitions get one file, large ones several."""
        df.hint("rebalance", "month", "bucket").write.mode("overwrite").partitionBy("month", "bucket") \
            .parquet(self._path(name))

    def _rebuild(self, d: Derived) -> None:
        """Compute a derived table from all stored postings."""
        state = self._read("postings", STATE_SCHEMA)
        rows = d.aggregate(d.project(state.select(*POSTINGS_SCHEMA.names, "month")))
        rows = rows.withColumn("bucket", _bucket(d.keys, self.buckets))
        self._write(_with_schema_types(rows, self._full_schema(d)), d.name)

    def _stage(self, incoming: DataFrame, state: DataFrame, plan: str) -> None:
        """Write the new rows of every partition that the batch touches, and the list of those partitions."""
        replaced = state.join(incoming.select("posting_id"), "posting_id", "left_semi")
        touched = files.store_once(incoming.unionByName(replaced), f"{plan}/touched")
        parts = files.store_once(touched.select("month", "bucket").distinct(), f"{plan}/postings/parts")
        stored = self._of_months(state, parts)
        latest = postings.latest_versions(stored.join(parts, ["month", "bucket"], "left_semi").unionByName(incoming))
        latest = files.store_once(_with_schema_types(latest, STATE_SCHEMA), f"{plan}/postings/rows")
        for d in self.derived.values():
            derived = self._read(d.name, self._full_schema(d))
            if derived is None:
                continue
            keys = d.project(touched.select(*POSTINGS_SCHEMA.names, "month")).select(*d.keys).distinct()
            keys = files.store_once(keys.withColumn("bucket", _bucket(d.keys, self.buckets)), f"{plan}/{d.name}/keys")
            parts_of = files.store_once(keys.select("month", "bucket").distinct(), f"{plan}/{d.name}/parts")
            # The postings as they will be: the new rows, and the partitions that stay.
            current = self._of_months(state, keys).join(parts, ["month", "bucket"], "left_anti").unionByName(latest)
            projected = d.project(current.select(*POSTINGS_SCHEMA.names, "month"))
            fresh = d.aggregate(projected.join(keys, _null_safe(projected, keys, d.keys), "left_semi"))
            fresh = fresh.withColumn("bucket", _bucket(d.keys, self.buckets))
            kept = self._of_months(derived, keys).join(parts_of, ["month", "bucket"], "left_semi")
            kept = kept.join(keys, _null_safe(kept, keys, d.keys), "left_anti")
            names = self._full_schema(d).names
            _with_schema_types(kept.select(*names).unionByName(fresh.select(*names)), self._full_schema(d)) \
                .write.parquet(f"{plan}/{d.name}/rows")

    @staticmethod
    def _of_months(table: DataFrame, touched: DataFrame) -> DataFrame:
        """Rows of the touched months, so that other months' partitions are never read."""
        return table.where(F.col("month").isin([r["month"] for r in touched.select("month").distinct().collect()]))

    def _apply(self, plan: str) -> None:
        """Replace the touched partitions by the staged rows; doing it twice changes nothing."""
        for name, schema in {"postings": STATE_SCHEMA,
                             **{d.name: self._full_schema(d) for d in self.derived.values()}}.items():
            if files.exists(self.spark, f"{plan}/{name}/rows"):
                parts = self.spark.read.parquet(f"{plan}/{name}/parts").select("month", "bucket").collect()
                files.replace_partitions(self.spark.read.schema(schema).parquet(f"{plan}/{name}/rows"), self._path(name),
                                         ("month", "bucket"), [tuple(r) for r in parts])
        for d in self.derived.values():
            if self._read(d.name, self._full_schema(d)) is None:
                self._rebuild(d)
