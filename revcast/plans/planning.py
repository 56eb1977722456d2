"""The planning run: forecast every series, write the forecast report, then
allocate each region and business unit's goal and write the adjusted report.

Steps, as one Spark plan per output:

1. history -> series (one shuffle on the series key, map-side combined);
2. forecasts per series (Holt: JVM arithmetic; Holt-Winters: a grid search
   in ``mapInPandas``), NULL/NaN history and all-zero series forecast 0,
   optionally floored at 0;
3. the forecast report is written, keys first, then ``rev_YYYY_MM`` months;
4. the written report is read back as the allocation input, so the model
   never runs twice and a lost executor only repeats the allocation;
5. group totals (partial aggregation to one row per group) and goals are
   joined back; the adjusted report is written sorted by the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast import session
from revcast.catalog import GOAL_COLUMN, GOAL_KEYS
from revcast.functions import values as V
from revcast.functions.months import horizon_months, month_label
from revcast.operators import allocation, holt, holt_winters
from revcast.operators.series import SeriesPanel
from revcast.plans import inputs
from revcast.sources import reports

METHODS = ("Holt-Linear", "Holt-Winters")
HORIZON = 12


def check_method(method: str) -> str:
    if method not in METHODS:
        raise ValueError(f"unknown forecast method {method!r}; use one of {', '.join(METHODS)}")
    return method


def method_forecasts(panel: SeriesPanel, method: str = "Holt-Linear", horizon: int = HORIZON,
                     clamp: bool = True, period: int = 12, carry: list[str] = ()) -> DataFrame:
    """Keys and ``f1..fH``: the forecasts the allocation uses.

    All-zero series are not fitted and forecast 0; a NULL or NaN month gives
    0 as well. With ``clamp`` negative forecasts become 0. ``carry`` names
    more panel columns to keep next to the keys.
    """
    check_method(method)
    fcols = [f"f{h}" for h in range(1, horizon + 1)]
    finish = "coalesce(nanvl({f}, 0.0D), 0.0D)"
    if clamp:
        finish = f"greatest({finish}, 0.0D)"
    keep = [V.sql_ident(c) for c in [*panel.keys, *carry]]
    if method == "Holt-Linear":
        wide, _ = holt.holt_forecast_wide(panel, horizon, zero_skip=True, finish=finish)
        return wide.selectExpr(*keep, *fcols)
    # An all-zero series starts at level, trend and seasons 0, so the fit
    # forecasts exactly 0 for it without a special case.
    fitted = holt_winters.grid_fit(panel, period=period, horizon=horizon, carry=[*panel.keys, *carry])
    return fitted.selectExpr(*keep, *[finish.format(f=f"forecast[{h - 1}]") + f" AS f{h}"
                                      for h in range(1, horizon + 1)])


def report_schema(panel_keys_schema: T.StructType, labels: list[str]) -> T.StructType:
    return T.StructType(list(panel_keys_schema.fields) + [T.StructField(l, T.DoubleType()) for l in labels])


def forecast_revenue(spark: SparkSession, history: SeriesPanel, goals: DataFrame, out_dir: str,
                     method: str = "Holt-Linear", clamp: bool = True, horizon: int = HORIZON,
                     report_format: str = "parquet", group_keys=GOAL_KEYS,
                     goal_column: str = GOAL_COLUMN) -> tuple[DataFrame, DataFrame]:
    """Run the planning job; returns the forecast and adjusted reports as written.

    Writes ``out_dir/forecast`` (keys, then the horizon months as
    ``rev_YYYY_MM``) and ``out_dir/adjusted`` (same layout, goal-allocated,
    sorted by the keys).
    """
    check_method(method)
    keys = list(history.keys)
    labels = [month_label(m) for m in horizon_months(list(history.months), horizon)]
    fc = method_forecasts(history, method, horizon, clamp)
    fcols = [f"f{h}" for h in range(1, horizon + 1)]
    report = fc.select(*keys, *[F.col(f).alias(l) for f, l in zip(fcols, labels)])
    schema = report_schema(T.StructType([history.frame.schema[k] for k in keys]), labels)
    reports.write_report(report, f"{out_dir}/forecast", fmt=report_format)
    written = reports.read_report(spark, f"{out_dir}/forecast", schema, fmt=report_format)
    adjusted = allocation.allocate(written, goals, keys, labels, group_keys, goal_column)
    reports.write_report(adjusted, f"{out_dir}/adjusted", fmt=report_format, sort_keys=keys)
    return written, reports.read_report(spark, f"{out_dir}/adjusted", schema, fmt=report_format)


def run_planning(spark: SparkSession, root: str, job: str, method: str, clamp: bool):
    check_method(method)
    out = session.work_dir(spark, job)
    return forecast_revenue(spark, inputs.history_series(spark, root), inputs.goals(spark, root), out,
                            method=method, clamp=clamp)


def forecast_allocate_holt(spark: SparkSession, root: str) -> DataFrame:
    """Default planning run: Holt forecasts floored at 0, goals allocated in proportion."""
    return run_planning(spark, root, "forecast_allocate_holt", "Holt-Linear", True)[1]


def forecast_allocate_holt_unclamped(spark: SparkSession, root: str) -> DataFrame:
    """Planning run with signed Holt forecasts."""
    return run_planning(spark, root, "forecast_allocate_holt_unclamped", "Holt-Linear", False)[1]


def forecast_allocate_hw(spark: SparkSession, root: str) -> DataFrame:
    """Planning run with grid-fitted Holt-Winters forecasts floored at 0."""
    return run_planning(spark, root, "forecast_allocate_hw", "Holt-Winters", True)[1]


def forecast_allocate_hw_unclamped(spark: SparkSession, root: str) -> DataFrame:
    """Planning run with signed Holt-Winters forecasts."""
    return run_planning(spark, root, "forecast_allocate_hw_unclamped", "Holt-Winters", False)[1]


def planning_csv_reports(spark: SparkSession, root: str) -> DataFrame:
    """The default planning run's two CSV reports, read back: 'forecast' and 'adjusted'."""
    written = forecast_revenue(spark, inputs.history_series(spark, root), inputs.goals(spark, root),
                               session.work_dir(spark, "planning_csv_reports"), report_format="csv")
    forecast, adjusted = [frame.select(F.lit(name).alias("report"), "*")
                          for name, frame in zip(("forecast", "adjusted"), written)]
    return forecast.unionByName(adjusted)


def _forecast_report(spark: SparkSession, root: str, job: str, method: str) -> DataFrame:
    panel = inputs.history_series(spark, root)
    keys = list(panel.keys)
    labels = [month_label(m) for m in horizon_months(list(panel.months), HORIZON)]
    fc = method_forecasts(panel, method, HORIZON, clamp=True)
    report = fc.select(*keys, *[F.col(f"f{h}").alias(l) for h, l in enumerate(labels, 1)])
    path = f"{session.work_dir(spark, job)}/forecast"
    reports.write_report(report, path, fmt="parquet")
    schema = report_schema(T.StructType([panel.frame.schema[k] for k in keys]), labels)
    return reports.read_report(spark, path, schema, fmt="parquet")


def forecast_report_holt(spark: SparkSession, root: str) -> DataFrame:
    """Unadjusted Holt forecast report (floored at 0), keys first, then months."""
    return _forecast_report(spark, root, "forecast_report_holt", "Holt-Linear")


def forecast_report_hw(spark: SparkSession, root: str) -> DataFrame:
    """Unadjusted Holt-Winters forecast report (floored at 0), keys first, then months."""
    return _forecast_report(spark, root, "forecast_report_hw", "Holt-Winters")
