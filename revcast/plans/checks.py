"""Loading and data-quality queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import catalog, session
from revcast.catalog import GOAL_COLUMN, GOAL_KEYS, SERIES_KEYS
from revcast.functions.values import zero_if_missing
from revcast.functions.months import find_month_columns
from revcast.operators import holt, quality, standardise
from revcast.operators.series import long_rows
from revcast.plans import inputs
from revcast.sources import sql


def history_load(spark: SparkSession, root: str) -> DataFrame:
    """The forecast input: series keys and month columns, schema checked first."""
    return inputs.history_rows(spark, root)[0]


def goals_load(spark: SparkSession, root: str) -> DataFrame:
    """The goal table, failing on a repeated group or an amount that is not a number."""
    return inputs.goals(spark, root)


def sql_preview(spark: SparkSession, root: str) -> DataFrame:
    """``SELECT * FROM account_history LIMIT 10`` over the registered table."""
    table = catalog.read_table(spark, root, "account_history")
    return sql.run_sql(spark, sql.PREVIEW_SQL, {"account_history": table})


def unpivot_history(spark: SparkSession, root: str) -> DataFrame:
    """The wide history as long rows: one per input row and month column."""
    raw = catalog.read_raw(spark, root, "account_history")
    months = find_month_columns(raw.columns)
    attributes = [c for c in raw.columns if c not in {m.name for m in months}]
    return long_rows(raw, attributes, [(m.month, f"`{m.name}`") for m in months], value_name="revenue")


def history_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per series data-quality profile: active months, credits, missing cells and totals."""
    hist, months = inputs.history_rows(spark, root)
    return quality.history_profile(hist, SERIES_KEYS, months)


def repeated_series_keys(spark: SparkSession, root: str) -> DataFrame:
    """Series keys held by more than one history row, exact repeats told apart."""
    return quality.repeated_series_keys(catalog.read_raw(spark, root, "account_history"), SERIES_KEYS)


def history_validation(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the history's defects, one row per check."""
    raw = catalog.read_raw(spark, root, "account_history")
    months = find_month_columns(raw.columns)
    return quality.history_validation(raw, SERIES_KEYS, months, catalog.dimensions(spark, root))


def goal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Groups with series but no goal, and goals with no series."""
    keys = inputs.history_series(spark, root).frame.select(*SERIES_KEYS)
    return quality.goal_coverage(keys, inputs.goals(spark, root))


def goal_growth_check(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Per region and business unit: the yearly goal, the history's revenue over
    its last ``months`` months (NULL and NaN cells count as 0) and the growth the
    goal implies (goal / run rate - 1, NULL without a positive run rate), to flag
    goals far from the run rate before they are allocated.

    Groups with history but no goal, or a goal but no history, appear with the
    missing side NULL; keys match exactly and a NULL key part matches nothing.
    The history side is one aggregation with map-side combine, so a group with
    a third of the rows costs one partial row per map task; both join sides hold
    one row per group.
    """
    hist, month_cols = inputs.history_rows(spark, root)
    recent = [zero_if_missing(m.name) for m in month_cols[-months:]]
    run_rate = sum(recent[1:], recent[0])
    per_group = hist.groupBy(*GOAL_KEYS).agg(F.sum(run_rate).alias("last_year_revenue"))
    goals = inputs.goals(spark, root).select(*GOAL_KEYS, F.col(GOAL_COLUMN).alias("goal"))
    joined = per_group.join(goals, list(GOAL_KEYS), "full")
    growth = F.when(F.col("last_year_revenue") > 0, F.col("goal") / F.col("last_year_revenue") - 1)
    return joined.select(*GOAL_KEYS, "goal", "last_year_revenue", growth.alias("growth"))


def standardise_history(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned history, one row per series, as written for the planning jobs.

    The rows set aside are written beside it, with the reason.
    """
    raw = catalog.read_table(spark, root, "account_history")
    clean, aside = standardise.standardise(raw, find_month_columns(raw.columns), catalog.dimensions(spark, root))
    out = session.work_dir(spark, "standardise_history")
    aside.write.parquet(f"{out}/set_aside.parquet")
    clean.write.parquet(f"{out}/account_history.parquet")
    return spark.read.schema(clean.schema).parquet(f"{out}/account_history.parquet")


def revenue_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Months whose revenue is far from what their series led to expect."""
    return holt.outliers(inputs.history_series(spark, root))
