"""What planners do with the yearly targets: publish them under the warehouse's ids, replan in mid-year, compare scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast import catalog, session
from revcast.catalog import GOAL_KEYS, SERIES_KEYS
from revcast.functions import values as V
from revcast.functions.months import horizon_months, month_label
from revcast.operators import allocation, dimensions, holt, standardise
from revcast.operators.series import SeriesPanel, long_rows, merge_series
from revcast.plans import inputs, planning
from revcast.sources import files
from revcast.sources.history import check_history_schema

TARGET_SCHEMA = T.StructType([T.StructField("master_account_id", T.LongType()), T.StructField("product_id", T.LongType()),
                              T.StructField("bu_region_id", T.LongType()), T.StructField("target", T.DoubleType()),
                              T.StructField("month", T.DateType())])


def publish(spark: SparkSession, history: DataFrame, goals: DataFrame, dims: dict[str, DataFrame], out_dir: str,
            table: str) -> DataFrame:
    """Clean the history, plan the year and replace its months in the target ``table``; returns the table.

    Writes to ``out_dir`` the history rows that cleaning sets aside
    (``history_aside``, with the reason), the planning reports, and the series
    without ids with their targets (``without_id``). A name with several ids
    is published under the smallest, so that no target counts twice.
    """
    months = check_history_schema(history)[1]
    clean, aside = standardise.standardise(history, months, dims)
    aside.write.parquet(f"{out_dir}/history_aside")
    clean = session.stored(clean, "clean-history")
    targets = planning.forecast_revenue(spark, SeriesPanel(clean, SERIES_KEYS, tuple(months)), goals, f"{out_dir}/plan")[1]
    found = dimensions.with_outcome(targets, dims)
    found.where(F.col("outcome") != dimensions.LOADED).select(*targets.columns, "outcome").write.parquet(
        f"{out_dir}/without_id")
    labels = targets.columns[len(SERIES_KEYS):]
    year = horizon_months(list(months), len(labels))
    ids = found.where(F.col("outcome") == dimensions.LOADED).select(
        "master_account_id", F.array_min("product_ids").alias("product_id"),
        F.array_min("bu_region_ids").alias("bu_region_id"), *labels)
    # One row per key with its months side by side, so that the sums shuffle no month by itself.
    keys = ["master_account_id", "product_id", "bu_region_id"]
    sums = ids.groupBy(*keys).agg(*[F.sum(label).alias(label) for label in labels])
    rows = long_rows(sums, keys, list(zip(year, labels)), value_name="target")
    files.replace_partitions(rows.select(*TARGET_SCHEMA.names), table, ("month",), [(m,) for m in year])
    return spark.read.schema(TARGET_SCHEMA).parquet(table).select(*keys, "month", "target")


def publish_targets(spark: SparkSession, root: str) -> DataFrame:
    """Next year's monthly targets under the ids of the revenue facts."""
    out = session.work_dir(spark, "publish_targets")
    history = catalog.read_table(spark, root, "account_history")
    return publish(spark, history, inputs.goals(spark, root), catalog.dimensions(spark, root), out, f"{out}/targets")


def midyear_replan(spark: SparkSession, root: str, growth: float = 1.2, booked_months: int = 6) -> DataFrame:
    """Share out what the first half of the last year left of each group's goal over the months to come.

    The goal is ``growth`` times the group's revenue of the year before. What
    is left of it after the booked months, at least 0, is allocated by Holt
    forecasts from the history up to then.
    """
    history, months = inputs.history_rows(spark, root)
    year = months[-1].month.year
    before = [V.zero_if_missing(m.name) for m in months if m.month.year == year - 1]
    known = len([m for m in months if m.month.year < year]) + booked_months
    booked = [V.zero_if_missing(m.name) for m in months[known - booked_months:known]]
    panel = merge_series(history, SERIES_KEYS, months, extra_aggs=[
        F.sum(V.total(before)).alias("last_year"), F.sum(V.total(booked)).alias("booked")]).slice_months(0, known)
    ahead = horizon_months(list(panel.months), 12 - booked_months)
    fcols = [f"f{h}" for h in range(1, len(ahead) + 1)]
    series = session.stored(planning.method_forecasts(panel, horizon=len(ahead), carry=["last_year", "booked"]), "midyear-replan")
    left = F.greatest(growth * F.sum("last_year") - F.sum("booked"), F.lit(0.0))
    groups = series.groupBy(*GOAL_KEYS).agg(left.alias("left"), F.sum(V.total(fcols)).alias("forecast"))
    return allocation.join_groups(series, groups).select(*SERIES_KEYS, "booked", *[
        V.safe_ratio(F.col(f) * F.col("left"), F.col("forecast")).alias(month_label(m).replace("rev", "target"))
        for f, m in zip(fcols, ahead)])


def scenario_comparison(spark: SparkSession, root: str, least: float = 0.01) -> DataFrame:
    """Each account's yearly target under both methods, with and without a floor of 0, and how far these are apart.

    Both methods forecast in one pass over the series. A series' yearly target
    is its share of the group's forecast total, so months needn't be allocated.
    """
    panel = inputs.history_series(spark, root)
    fcols = [f"f{h}" for h in range(1, planning.HORIZON + 1)]
    floored = [F.greatest(F.col(f), F.lit(0.0)) for f in fcols]
    wide, _ = holt.holt_forecast_wide(panel, planning.HORIZON, finish="coalesce(nanvl({f}, 0.0D), 0.0D)")
    both = panel.with_frame(wide.select(*panel.frame.columns, V.total(floored).alias("holt"),
                                        V.total(fcols).alias("holt_unclamped")))
    series = planning.method_forecasts(both, "Holt-Winters", clamp=False, carry=["holt", "holt_unclamped"])
    scenarios = ["holt", "holt_unclamped", "hw", "hw_unclamped"]
    series = session.stored(series.select(*SERIES_KEYS, "holt", "holt_unclamped", V.total(floored).alias("hw"),
                                          V.total(fcols).alias("hw_unclamped")), "scenarios")
    groups = series.groupBy(*GOAL_KEYS).agg(*[F.sum(s).alias(f"all_{s}") for s in scenarios])
    shared = allocation.join_groups(series, allocation.attach_goals(groups, inputs.goals(spark, root)))
    accounts = shared.groupBy("master_account_id").agg(*[
        F.sum(V.safe_ratio(F.col(s) * F.col("goal"), F.col(f"all_{s}"))).alias(s) for s in scenarios])
    spread = F.greatest(*scenarios) - F.least(*scenarios)
    return accounts.withColumn("spread", F.when(spread < least, 0.0).otherwise(spread))
