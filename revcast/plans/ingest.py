"""Load the wide history into the revenue fact table.

Each history row resolves its product and (business unit, region) names to
ids once, before the unpivot, so the lookups touch one row per history row
rather than one per month. The 24 months then become fact rows:
``(master_account_id, product_id, bu_region_id, revenue, date)``, with zero,
NULL and NaN revenue kept. The fact table is partitioned by ``date``.

``load_with_quarantine`` keeps the rows that find no ids: one pass looks all
names up and stores the rows by outcome, and both the facts and the rows set
aside are written from there.

``mode="replace"`` makes a re-run safe: every month the load covers is
replaced (dynamic partition overwrite), and emptied if the load has no rows
for it, so earlier runs, complete or stopped midway, leave no doubled or
partial rows in those months. Other months are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import catalog, session
from revcast.catalog import FACT_SCHEMA
from revcast.functions import values as V
from revcast.operators import accounts, dimensions
from revcast.operators.series import long_rows
from revcast.sources import files
from revcast.sources.feed import read_postings
from revcast.sources.history import check_history_schema, read_history


def ingest_rows(history: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of a wide history (schema checked, months found by name)."""
    key_names, months = check_history_schema(history)
    base = history.select(F.col(key_names["master_account_id"]).alias("master_account_id"),
                          F.col(key_names["product"]).alias("product"), F.col(key_names["bu"]).alias("bu"),
                          F.col(key_names["region"]).alias("region"),
                          *[F.col(m.name).alias(f"_m{i}") for i, m in enumerate(months)])
    return _fact_rows(dimensions.resolve(base, dims), [(m.month, f"_m{i}") for i, m in enumerate(months)])


def _fact_rows(resolved: DataFrame, months: list[tuple]) -> DataFrame:
    rows = long_rows(resolved, ["master_account_id", "product_id", "bu_region_id"], months,
                     month_name="date", value_name="revenue")
    return rows.select(*FACT_SCHEMA.names)


def write_fact(rows: DataFrame, fact_path: str, mode: str = "append", months=()) -> None:
    """Append to the fact table at ``fact_path``, or replace the months that ``rows`` or ``months`` name."""
    if mode == "append":
        rows.hint("rebalance", "date").write.partitionBy("date").mode("append").parquet(fact_path)
    elif mode == "replace":
        files.replace_partitions(rows, fact_path, ("date",), [(m,) for m in months])
    else:
        raise ValueError(f"unknown write mode {mode!r}; use 'append' or 'replace'")


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path).select(*FACT_SCHEMA.names)


def ingest_history(spark: SparkSession, history: DataFrame, dims: dict[str, DataFrame], fact_path: str,
                   mode: str = "append") -> None:
    """The ingest job: resolve, unpivot and write the history's fact rows."""
    months = [m.month for m in check_history_schema(history)[1]]
    write_fact(ingest_rows(history, dims), fact_path, mode, months)


def load_with_quarantine(spark: SparkSession, history: DataFrame, dims: dict[str, DataFrame], fact_path: str,
                         aside_path: str, ignore_case: bool = True) -> DataFrame:
    """Append the history's facts to ``fact_path`` and write the rows without ids, unchanged, with their outcome.

    Returns every history row once with its outcome and ids, as stored.
    """
    key_names, months = check_history_schema(history)
    found = dimensions.with_outcome(history, dims, *[key_names[k] for k in ("product", "bu", "region")], ignore_case)
    split = session.stored(found, "history-by-outcome")
    split.where(F.col("outcome") != dimensions.LOADED).select(*history.columns, "outcome").write.parquet(aside_path)
    loaded = split.where(F.col("outcome") == dimensions.LOADED) \
        .withColumn("product_id", F.explode("product_ids")).withColumn("bu_region_id", F.explode("bu_region_ids"))
    write_fact(_fact_rows(loaded, [(m.month, V.sql_ident(m.name)) for m in months]), fact_path)
    return split


def load_summary(split: DataFrame, facts: DataFrame) -> DataFrame:
    """Per outcome and month: history rows, the facts they gave and their revenue, to prove that none got lost.

    ``split`` comes from ``load_with_quarantine`` and ``facts`` are the rows it loaded.
    """
    spark, months = split.sparkSession, check_history_schema(split)[1]
    sums = split.groupBy("outcome").agg(F.count(F.lit(1)).alias("source_rows"),
                                        *[F.sum(V.zero_if_missing(m.name)).alias(m.name) for m in months])
    every = spark.createDataFrame([(o,) for o in dimensions.OUTCOMES], "outcome string")
    sums = every.join(sums, "outcome", "left").na.fill(0)
    rows = long_rows(sums, ["outcome", "source_rows"], [(m.month, V.sql_ident(m.name)) for m in months], value_name="revenue")
    counts = facts.groupBy(F.lit(dimensions.LOADED).alias("outcome"), F.col("date").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows"))
    return rows.join(counts, ["outcome", "month"], "left").select(
        "outcome", "month", "source_rows", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"), "revenue")


def monthly_totals_by_name(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Monthly revenue per region and business unit name from fact rows."""
    # Fact rows are added up by their id first, so only these few sums are joined with the names.
    sums = fact.groupBy("bu_region_id", "date").agg(
        F.sum(F.when(V.is_number("revenue"), F.col("revenue"))).alias("revenue"), F.count(F.lit(1)).alias("fact_rows"))
    named = sums.join(dimensions.bridge_names(dims), "bu_region_id", "inner")
    return (named.groupBy(F.col("region_name").alias("region"), F.col("bu_name").alias("bu"),
                          F.col("date").alias("month"))
            .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.sum("fact_rows").alias("fact_rows")))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_history(spark, catalog.table_path(root, "account_history"))


def ingest_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored history into a new fact table (append) and read it back."""
    path = f"{session.work_dir(spark, 'ingest_revenue')}/revenue"
    ingest_history(spark, _history(spark, root), catalog.dimensions(spark, root), path, mode="append")
    return read_fact(spark, path)


def fact_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per region and business unit over the ingested fact rows."""
    dims = catalog.dimensions(spark, root)
    return monthly_totals_by_name(ingest_rows(_history(spark, root), dims), dims)


def ingest_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the history with names matched whatever their case, and account for every row and its revenue."""
    out = session.work_dir(spark, "ingest_with_quarantine")
    split = load_with_quarantine(spark, _history(spark, root), catalog.dimensions(spark, root), f"{out}/revenue",
                                 f"{out}/set_aside")
    return load_summary(split, read_fact(spark, f"{out}/revenue"))


def account_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The account dimension, written beside the fact table."""
    path = f"{session.work_dir(spark, 'account_dimension')}/dim_account"
    postings = read_postings(spark, catalog.table_path(root, "revenue_postings"))
    accounts.account_dimension(_history(spark, root), postings).write.parquet(path)
    return spark.read.parquet(path)
