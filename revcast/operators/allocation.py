"""Top-down allocation of each group's yearly goal to its series and months.

With f a month's forecast, S a series' horizon total, T the sum of S over
its group and G the group's goal, a month's target is ``f * G / T``, or 0
where S or T is 0. Where T is not 0 a group's targets add up to G; a
negative T flips signs and the group still adds up to G.

Group totals are a partial aggregation down to one row per group, joined
back to the series. A window over the group would put every series of a
group into one task, which a dominant group cannot afford. The totals,
one row per group, are stored first: the planner then sees their true size
and broadcasts them instead of shuffling the series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast import session
from revcast.catalog import GOAL_COLUMN, GOAL_KEYS
from revcast.functions import values as V


def null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def horizon_total(forecast: DataFrame, fcols: list[str], name: str = "year_total") -> DataFrame:
    """Adds the sum of the forecast columns."""
    return forecast.withColumn(name, V.total(fcols))


def goal_lookup(goals: DataFrame, group_keys=GOAL_KEYS, amount: str = GOAL_COLUMN) -> DataFrame:
    """Group keys and ``goal`` (NULL amounts become 0)."""
    return goals.select(*group_keys, V.zero_if_missing(F.col(amount)).alias("goal"))


def attach_goals(series: DataFrame, goals: DataFrame, group_keys=GOAL_KEYS,
                 amount: str = GOAL_COLUMN) -> DataFrame:
    """Adds ``goal``: the group's amount on an exact key match, else 0.

    A NULL key part never matches, and goals without series add no rows.
    """
    lookup = goal_lookup(goals, group_keys, amount)
    joined = series.join(lookup, list(group_keys), "left")
    return joined.select(*series.columns, F.coalesce(F.col("goal"), F.lit(0.0)).alias("goal"))


def group_totals(series: DataFrame, total_col: str, group_keys=GOAL_KEYS, name: str = "group_total") -> DataFrame:
    """One row per group (NULL keys form groups): the sum of ``total_col`` and the series count."""
    return series.groupBy(*group_keys).agg(F.sum(total_col).alias(name), F.count(F.lit(1)).alias("series"))


def join_groups(series: DataFrame, per_group: DataFrame, group_keys=GOAL_KEYS) -> DataFrame:
    """Adds the other columns of ``per_group`` to the series of each group; NULL keys match."""
    small = session.stored(per_group, "group-totals")
    renamed = small.select(*[F.col(k).alias(f"_g_{k}") for k in group_keys],
                           *[c for c in small.columns if c not in group_keys])
    cond = reduce(lambda a, b: a & b, [series[k].eqNullSafe(renamed[f"_g_{k}"]) for k in group_keys])
    return series.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in group_keys])


def with_group_totals(series: DataFrame, total_col: str, group_keys=GOAL_KEYS,
                      goals: DataFrame | None = None, amount: str = GOAL_COLUMN) -> DataFrame:
    """Adds ``group_total`` (and ``goal`` when goals are given) to every series row."""
    totals = group_totals(series, total_col, group_keys).drop("series")
    if goals is not None:
        totals = attach_goals(totals, goals, group_keys, amount)
    return join_groups(series, totals, group_keys)


def group_share(series: DataFrame, total_col: str, group_keys=GOAL_KEYS) -> DataFrame:
    """Adds ``share = S / T`` (0 where T is 0)."""
    df = with_group_totals(series, total_col, group_keys)
    return df.withColumn("share", V.safe_ratio(F.col(total_col), F.col("group_total"))).drop("group_total")


def allocate(forecast: DataFrame, goals: DataFrame, keys, fcols: list[str], group_keys=GOAL_KEYS,
             amount: str = GOAL_COLUMN, out_cols: list[str] | None = None) -> DataFrame:
    """Keys and one target column per forecast column: ``f * G / T``, 0 where S or T is 0."""
    out_cols = out_cols or fcols
    with_total = forecast.select(*keys, *fcols, V.total(fcols).alias("_S"))
    df = with_group_totals(with_total, "_S", group_keys, goals, amount)
    usable = (F.col("_S") != 0.0) & F.coalesce(F.col("group_total") != 0.0, F.lit(False)) & (F.col("goal") != 0.0)
    targets = [F.when(usable, F.col(f) * F.col("goal") / F.col("group_total")).otherwise(F.lit(0.0)).alias(o)
               for f, o in zip(fcols, out_cols)]
    return df.select(*keys, *targets)
