"""Reviews around the plan: what it asks of each account, how last year's would have
done, what late postings changed, and where the history and the feed disagree.

Both sides of every comparison are aggregated to its key and then added up in one
more aggregation of their union. That needs no join, NULL keys compare equal, and
map-side combine keeps a very large account or group out of single tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast import catalog, session
from revcast.catalog import GOAL_KEYS, HISTORY_MONTHS, SERIES_KEYS
from revcast.functions import values as V
from revcast.functions.months import MonthColumn, month_label, month_start
from revcast.operators import allocation, postings
from revcast.operators.series import SeriesPanel, long_rows, merge_series
from revcast.plans import inputs, planning
from revcast.sources.feed import read_postings


def _year_total(months, year: int):
    """Sum of a year's month columns; NULL and NaN cells count as 0."""
    cells = [V.zero_if_missing(m.name) for m in months if m.month.year == year]
    return V.total(cells)


def account_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per account: series, last year's revenue and the default plan's targets by quarter.

    ``account_name`` is the last of the account's names in code point order.
    """
    names, months = inputs.history_rows(spark, root, ("master_account_id", "account_name"))
    targets = planning.forecast_allocate_holt(spark, root)
    labels = targets.columns[len(SERIES_KEYS):]
    quarters = [f"target_q{q}" for q in range(1, 5)]
    booked = names.select("master_account_id", "account_name", F.lit(0).alias("series"),
                          _year_total(months, months[-1].month.year).alias("revenue_2017"),
                          *[F.lit(0.0).alias(q) for q in quarters])
    planned = targets.select("master_account_id", F.lit(None).cast("string").alias("account_name"),
                             F.lit(1).alias("series"), F.lit(0.0).alias("revenue_2017"),
                             *[V.total(labels[3 * q:3 * q + 3]).alias(name) for q, name in enumerate(quarters)])
    per_account = booked.unionByName(planned).groupBy("master_account_id").agg(
        F.max("account_name").alias("account_name"), F.sum("series").alias("series"),
        *[F.sum(c).alias(c) for c in ["revenue_2017", *quarters]])
    return per_account.withColumn("target_2018", V.total(quarters))


def allocation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per region and business unit: how far last year's plan would have missed each series' revenue.

    The group's revenue of 2017 is shared out by Holt forecasts from 2016
    (``plan_error``) and by the revenue of 2016, floored at 0
    (``baseline_error``); both are sums of absolute misses.
    """
    history, months = inputs.history_rows(spark, root)
    panel = merge_series(history, SERIES_KEYS, months, extra_aggs=[
        F.sum(_year_total(months, 2017)).alias("actual"), F.sum(_year_total(months, 2016)).alias("last")])
    first_year = panel.slice_months(0, 12)
    fcols = [f"f{h}" for h in range(1, 13)]
    forecast = planning.method_forecasts(first_year, "Holt-Linear", 12, clamp=True, carry=["actual", "last"])
    series = session.stored(forecast.select(*GOAL_KEYS, "actual", F.greatest("last", F.lit(0.0)).alias("weight"),
                                            V.total(fcols).alias("forecast")), "allocation-backtest")
    totals = series.groupBy(*GOAL_KEYS).agg(
        F.sum("actual").alias("goal"), F.sum("weight").alias("weights"), F.sum("forecast").alias("forecasts"))
    shared = allocation.join_groups(series, totals)
    target = V.safe_ratio(F.col("forecast") * F.col("goal"), F.col("forecasts"))
    baseline = V.safe_ratio(F.col("weight") * F.col("goal"), F.col("weights"))
    return shared.groupBy(*GOAL_KEYS).agg(
        F.count(F.lit(1)).alias("series"), F.sum("actual").alias("revenue_2017"),
        F.sum(F.abs(target - F.col("actual"))).alias("plan_error"),
        F.sum(F.abs(baseline - F.col("actual"))).alias("baseline_error"))


def plan_revision(spark: SparkSession, root: str, as_of: str = "2018-01-01 00:00:00Z") -> DataFrame:
    """Every series' yearly target planned from the postings loaded before ``as_of``, and from all of them.

    A target is NULL where the series isn't in that plan. Both plans are made
    side by side, from one pass over the feed: a series that isn't in a plan has
    no revenue there, so it forecasts 0 and takes no part of a goal.
    """
    rows = read_postings(spark, catalog.table_path(root, "revenue_postings"))
    versions = postings.known_and_latest(rows, F.col("loaded_at") < F.lit(as_of).cast("timestamp"))
    # A version that is known and latest counts in both plans.
    cells = postings.with_month(versions).select(
        *SERIES_KEYS, "month", "is_known", "is_latest", F.when(F.col("is_known"), F.col("revenue")).alias("old"),
        F.when(F.col("is_latest"), F.col("revenue")).alias("new"))
    series = postings.series_wide(cells, HISTORY_MONTHS, value_col="new", extra_aggs=[
        *postings.month_sums(HISTORY_MONTHS, value_col="old", prefix="old_"),
        F.max("is_known").alias("in_old"), F.max("is_latest").alias("in_new")])
    carried = ["in_old", "in_new"]
    for plan, prefix in (("new", ""), ("old", "old_")):
        months = tuple(MonthColumn(prefix + month_label(m), m) for m in HISTORY_MONTHS)
        others = [f"old_{month_label(m)}" for m in HISTORY_MONTHS] if plan == "new" else []
        forecast = planning.method_forecasts(SeriesPanel(series, SERIES_KEYS, months), carry=[*carried, *others])
        series = forecast.select(*SERIES_KEYS, *carried, *others, V.total([f"f{h}" for h in range(1, 13)]).alias(f"{plan}_year"))
        carried.append(f"{plan}_year")
    # Shares of a goal are in proportion to the forecast, so a year's target follows from the year's forecast.
    targets = session.stored(series, "plan-revision")
    goals = inputs.goals(spark, root)
    kept = [*SERIES_KEYS, *carried]
    for plan in ("old", "new"):
        targets = allocation.allocate(targets, goals, kept, [f"{plan}_year"], out_cols=[f"{plan}_target"])
        kept.append(f"{plan}_target")
    return targets.select(*SERIES_KEYS, *[F.when(F.col(f"in_{p}"), F.col(f"{p}_target")).alias(f"{p}_target") for p in ("old", "new")])


def reconcile_history_feed(spark: SparkSession, root: str, tolerance: float = 0.005) -> DataFrame:
    """Series and months whose revenue differs between the history (booked) and the feed (posted).

    NULL, NaN and absent values count as 0. ``found_in`` tells whether the
    series occurs in the 'history', the 'feed' or 'both'.
    """
    history, months = inputs.history_rows(spark, root)
    labels = [month_label(m) for m in HISTORY_MONTHS]
    have = {m.name for m in months}
    booked = history.select(*SERIES_KEYS, F.lit(True).alias("in_history"), F.lit(False).alias("in_feed"), *[
        (V.zero_if_missing(c) if c in have else F.lit(0.0)).alias(c) for c in labels])
    latest = postings.latest_versions(read_postings(spark, catalog.table_path(root, "revenue_postings")))
    dated = postings.with_month(latest).where(F.col("month").between(HISTORY_MONTHS[0], HISTORY_MONTHS[-1]))
    wide = postings.series_wide(dated.withColumn("revenue", V.zero_if_missing("revenue")), HISTORY_MONTHS)
    posted = wide.select(*SERIES_KEYS, F.lit(False).alias("in_history"), F.lit(True).alias("in_feed"), *[
        F.col(c).alias(f"posted_{c}") for c in labels])
    both = booked.unionByName(posted, allowMissingColumns=True).groupBy(*SERIES_KEYS).agg(
        F.max("in_history").alias("in_history"), F.max("in_feed").alias("in_feed"),
        *[F.expr(f"coalesce(sum({c}), 0.0D)").alias(c) for c in [*labels, *[f"posted_{c}" for c in labels]]])
    # Stored once, so that filters on the result see plain columns.
    found = session.stored(both, "reconcile-history-feed").withColumn("found_in", F.expr(
        "CASE WHEN in_history AND in_feed THEN 'both' WHEN in_history THEN 'history' ELSE 'feed' END"))
    rows = long_rows(found, [*SERIES_KEYS, "found_in"], list(zip(HISTORY_MONTHS, labels)), value_name="booked",
                     extra={"posted": [f"posted_{c}" for c in labels]})
    return rows.where(F.abs(F.col("booked") - F.col("posted")) >= tolerance).select(
        *SERIES_KEYS, "month", "booked", "posted", "found_in")


def revenue_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's final revenue was known at the end of each month of loading."""
    return postings.completeness(read_postings(spark, catalog.table_path(root, "revenue_postings")))
