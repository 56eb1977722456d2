"""Model and allocation queries over the stored history.

Each function takes ``(spark, root)`` and returns a DataFrame; they share
the series assembly of ``inputs.history_series`` and the forecast rules of
``planning.method_forecasts``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast import session
from revcast.catalog import GOAL_COLUMN, GOAL_KEYS, SERIES_KEYS
from revcast.functions import values as V
from revcast.functions.months import horizon_months, month_label
from revcast.operators import allocation, holt, holt_winters, kernels
from revcast.operators import series as S
from revcast.plans import inputs
from revcast.plans.planning import HORIZON, method_forecasts

FCOLS = [f"f{h}" for h in range(1, HORIZON + 1)]


# -- series --------------------------------------------------------------------

def series_arrays(spark: SparkSession, root: str) -> DataFrame:
    """One month-ordered revenue vector per series, repeated keys merged."""
    return S.series_arrays(inputs.history_series(spark, root))


def zero_series(spark: SparkSession, root: str) -> DataFrame:
    """Series whose whole history is zero (kept by the forecast, not fitted)."""
    return S.zero_series(inputs.history_series(spark, root))


def first_n_series(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The first ``n`` series in key order, as the backtest and debug runs use."""
    return S.first_n_series(inputs.history_series(spark, root), n)


# -- models --------------------------------------------------------------------

def holt_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Holt forecasts (fitted start) per series and month; all-zero series forecast 0."""
    return holt.holt_forecast_long(inputs.history_series(spark, root), HORIZON, start="estimated")


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Holt forecasts per series and month with their 95% range."""
    return holt.forecast_intervals(inputs.history_series(spark, root), HORIZON)


def holt_forecast_simple(spark: SparkSession, root: str) -> DataFrame:
    """Holt forecasts with the start taken from the first two months."""
    return holt.holt_forecast_long(inputs.history_series(spark, root), HORIZON, start="simple",
                                   zero_skip=False)


def holt_states(spark: SparkSession, root: str) -> DataFrame:
    """Fitted Holt model per series: start, final level and trend, in-sample SSE."""
    return holt.holt_states(inputs.history_series(spark, root))


def holt_winters_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Holt-Winters forecasts with fixed weights 0.3, 0.1, 0.1 and period 12."""
    return holt_winters.fixed_forecast_long(inputs.history_series(spark, root))


def holt_winters_grid_fit(spark: SparkSession, root: str) -> DataFrame:
    """Holt-Winters weights chosen per series from the grid, with SSE and forecasts."""
    return holt_winters.grid_fit(inputs.history_series(spark, root), period=12, horizon=HORIZON)


def holt_winters_optimised(spark: SparkSession, root: str) -> DataFrame:
    """Holt-Winters with weights and starting state fitted per series."""
    return holt_winters.optimised_fit(inputs.history_series(spark, root), period=12, horizon=HORIZON)


# -- allocation parts ----------------------------------------------------------

def _clamped_holt(spark: SparkSession, root: str, reused: bool = False):
    """Series and their floored Holt forecasts. With ``reused`` the forecasts
    (one row per series) are checkpointed, because the caller reads them twice
    (group totals and the rows joined back) and the history should be scanned
    and merged once."""
    panel = inputs.history_series(spark, root)
    fc = method_forecasts(panel, "Holt-Linear", HORIZON, clamp=True)
    if reused:
        session.checkpoint_root(spark)
        fc = fc.checkpoint(eager=True)
    return panel, fc


def horizon_total(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month total of each series' floored Holt forecast."""
    _, fc = _clamped_holt(spark, root)
    return fc.select(*SERIES_KEYS, V.total(FCOLS).alias("year_total"))


def group_share(spark: SparkSession, root: str) -> DataFrame:
    """Each series' share of its region and business unit's forecast year total."""
    _, fc = _clamped_holt(spark, root, reused=True)
    totals = fc.select(*SERIES_KEYS, V.total(FCOLS).alias("_S"))
    return allocation.group_share(totals, "_S").select(*SERIES_KEYS, "share")


def attach_goals(spark: SparkSession, root: str) -> DataFrame:
    """Every series with its region and business unit's goal (0 when none)."""
    keys = inputs.history_series(spark, root).frame.select(*SERIES_KEYS)
    return allocation.attach_goals(keys, inputs.goals(spark, root))


def allocate_goal(spark: SparkSession, root: str) -> DataFrame:
    """Goal allocated to series and months in proportion to floored Holt forecasts, long rows."""
    panel, fc = _clamped_holt(spark, root, reused=True)
    targets = allocation.allocate(fc, inputs.goals(spark, root), SERIES_KEYS, FCOLS)
    months = horizon_months(list(panel.months), HORIZON)
    return S.long_rows(targets, list(SERIES_KEYS), [(m, c) for m, c in zip(months, FCOLS)],
                       value_name="target")


def group_scale_factors(spark: SparkSession, root: str) -> DataFrame:
    """Per group: series, forecast total, last year's actuals, goal and the scale applied."""
    hist, months = inputs.history_rows(spark, root)
    last_year = [m.name for m in months if m.month.year == months[-1].month.year]
    actual = F.sum(V.total([V.zero_if_missing(c) for c in last_year])).alias("actual_last")
    panel = S.merge_series(hist, SERIES_KEYS, months, extra_aggs=[actual])
    fc = method_forecasts(panel, "Holt-Linear", HORIZON, clamp=True, carry=["actual_last"])
    totals = fc.groupBy(*GOAL_KEYS).agg(F.count(F.lit(1)).alias("series"),
                                        F.sum(V.total(FCOLS)).alias("forecast_total"),
                                        F.sum("actual_last").alias("actual_2017"))
    with_goal = allocation.attach_goals(totals, inputs.goals(spark, root))
    return with_goal.select(*GOAL_KEYS, "series", "forecast_total", "actual_2017", "goal",
                            V.safe_ratio(F.col("goal"), F.col("forecast_total"), None).alias("scale"))


# -- charts and model choice ---------------------------------------------------

def forecast_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """History line ('Train') and unclamped Holt line ('Holt-Linear') per series."""
    panel = inputs.history_series(spark, root)
    keys = list(panel.keys)
    wide, months = holt.holt_forecast_wide(panel, HORIZON, zero_skip=False)
    wide = wide.withColumn("_fitted", panel.valid() & ~panel.all_zero())
    # One generator writes both lines, so the history is read and merged once.
    lines = S.long_rows(wide, [*keys, "_fitted"],
                        [(m.month, V.sql_ident(m.name)) for m in panel.months] + [(m, f"f{h}") for h, m in enumerate(months, 1)],
                        extra={"line": ["'Train'"] * len(panel.months) + ["'Holt-Linear'"] * HORIZON})
    return lines.where("_fitted OR line = 'Train'").select(*keys, "line", "month", "value")


def forecast_best_method(spark: SparkSession, root: str, test_months: int = 3) -> DataFrame:
    """Per series: the method with the lower holdout RMSE, then its 2018 forecasts (floored)."""
    panel = inputs.history_series(spark, root)
    n = len(panel.months)
    fn = kernels.best_method_batches(
        list(panel.keys), holt_winters.kernel_months(n), test_months, 7, 12, HORIZON,
        kernels.smoothing_grid(), kernels.holt_linear_map(n - test_months, holt.DEFAULT_ALPHA, holt.DEFAULT_BETA),
        kernels.holt_linear_map(n, holt.DEFAULT_ALPHA, holt.DEFAULT_BETA))
    fields = [T.StructField("method", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in FCOLS]
    out = holt_winters.run_kernel(panel, fn, fields)
    labels = [month_label(m) for m in horizon_months(list(panel.months), HORIZON)]
    return out.select(*panel.keys, "method", *[F.col(c).alias(l) for c, l in zip(FCOLS, labels)])


def allocation_check(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile every group's goal with what the default allocation hands out.

    One row per (region, bu) seen in the series or the goals: goal (NULL when
    there is none or it is NULL), allocated (sum of the group's targets),
    gap = goal - allocated (the goal counts as 0 when missing), series, and
    status: 'allocated', 'no_series' (a goal nobody receives),
    'zero_forecast' (series whose forecasts total 0, so the goal stays
    unallocated) or 'no_goal' (series without a usable goal).
    """
    _, fc = _clamped_holt(spark, root, reused=True)
    goals = inputs.goals(spark, root)
    targets = allocation.allocate(fc, goals, SERIES_KEYS, FCOLS)
    allocated = targets.groupBy(*GOAL_KEYS).agg(F.count(F.lit(1)).alias("series"),
                                                F.sum(V.total(FCOLS)).alias("allocated"))
    forecast_totals = fc.groupBy(*GOAL_KEYS).agg(F.sum(V.total(FCOLS)).alias("forecast_total"))
    per_group = allocated.join(forecast_totals, allocation.null_safe_on(allocated, forecast_totals, GOAL_KEYS),
                               "inner").select(*[allocated[k] for k in GOAL_KEYS], "series", "allocated",
                                               "forecast_total")
    g = goals.select(*[F.col(k).alias(f"_g_{k}") for k in GOAL_KEYS], F.col(GOAL_COLUMN).alias("goal"),
                     F.lit(True).alias("_has"))
    cond = reduce(lambda a, b: a & b, [per_group[k].eqNullSafe(g[f"_g_{k}"]) for k in GOAL_KEYS])
    joined = per_group.join(g, cond, "full_outer")
    goal0 = F.coalesce(F.col("goal"), F.lit(0.0))
    status = (F.when(F.col("series").isNull(), F.lit("no_series"))
              .when(F.col("goal").isNull() | (F.col("goal") == 0.0), F.lit("no_goal"))
              .when(F.col("forecast_total") == 0.0, F.lit("zero_forecast"))
              .otherwise(F.lit("allocated")))
    return joined.select(*[F.when(F.col("_has").isNotNull(), F.col(f"_g_{k}")).otherwise(F.col(k)).alias(k)
                           for k in GOAL_KEYS],
                         F.col("goal"), F.coalesce("allocated", F.lit(0.0)).alias("allocated"),
                         (goal0 - F.coalesce("allocated", F.lit(0.0))).alias("gap"),
                         F.coalesce("series", F.lit(0)).cast("bigint").alias("series"), status.alias("status"))
