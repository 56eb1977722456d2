"""Holt's linear-trend method for every series, as JVM column arithmetic.

With the smoothing weights fixed, the final level and trend, the starting
state and the one-step errors are all linear in the series (for the fitted
start too: the least-squares start is a fixed matrix times the series). The
weights come from ``kernels.holt_linear_map`` and depend only on (n, alpha,
beta), so each state is a short sum of products over the month columns:
whole-stage code generation, no Python and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.functions import values as V
from revcast.functions.months import horizon_months
from revcast.operators import kernels
from revcast.operators.series import SeriesPanel

DEFAULT_ALPHA = 0.3
DEFAULT_BETA = 0.1
DEFAULT_HORIZON = 12


def _linear_sql(weights, cols: list[str]) -> str:
    """``sum(w_i * y_i)`` over NULL-free month values.

    Non-nullable inputs compile without NULL branches, which keeps long
    combinations well inside one generated method; results of series with a
    NULL or NaN month are masked by ``_valid``.
    """
    terms = [f"{V.sql_double(w)} * coalesce({V.sql_ident(c)}, 0.0D)" for w, c in zip(weights, cols) if w != 0.0]
    return " + ".join(terms) if terms else "0.0D"


def holt_state_columns(panel: SeriesPanel, alpha=DEFAULT_ALPHA, beta=DEFAULT_BETA,
                       start="estimated") -> dict[str, str]:
    """SQL expressions for level0, trend0, level and trend of each series."""
    weights = kernels.holt_linear_map(len(panel.months), alpha, beta, start)
    return {name: _linear_sql(weights[name], panel.month_cols)
            for name in ("level0", "trend0", "level", "trend")}


def _with_states(panel: SeriesPanel, alpha, beta, start, with_sse=False) -> DataFrame:
    """The panel's frame plus ``_valid``, ``_zero`` and ``_level0 .. _trend`` (and ``_sse``)."""
    states = holt_state_columns(panel, alpha, beta, start)
    valid = " AND ".join(f"({V.sql_ident(c)} IS NOT NULL AND NOT isnan({V.sql_ident(c)}))" for c in panel.month_cols)
    zero = " AND ".join(f"coalesce({V.sql_ident(c)} = 0.0D, false)" for c in panel.month_cols)
    exprs = ["*", f"{valid} AS _valid", f"{zero} AS _zero"] + [f"{e} AS _{n}" for n, e in states.items()]
    out = panel.frame.selectExpr(*exprs)
    if with_sse:
        weights = kernels.holt_linear_map(len(panel.months), alpha, beta, start)
        errors = [f"{_linear_sql(row, panel.month_cols)} AS _e{t}" for t, row in enumerate(weights["residual"])]
        out = out.selectExpr("*", *errors)
        out = out.selectExpr("*", " + ".join(f"_e{t} * _e{t}" for t in range(len(errors))) + " AS _sse")
    return out


def with_holt_states(panel: SeriesPanel, alpha=DEFAULT_ALPHA, beta=DEFAULT_BETA,
                     start="estimated", with_sse=False) -> DataFrame:
    """The panel's frame plus state columns; states are NULL for a series with a NULL or NaN month."""
    names = ["level0", "trend0", "level", "trend"] + (["sse"] if with_sse else [])
    out = _with_states(panel, alpha, beta, start, with_sse)
    return out.selectExpr(*[V.sql_ident(c) for c in panel.frame.columns],
                          *[f"CASE WHEN _valid THEN _{n} END AS {n}" for n in names])


def holt_states(panel: SeriesPanel, alpha=DEFAULT_ALPHA, beta=DEFAULT_BETA, start="estimated") -> DataFrame:
    """Keys, level0, trend0, level, trend and in-sample SSE per series."""
    df = with_holt_states(panel, alpha, beta, start, with_sse=True)
    return df.select(*panel.keys, "level0", "trend0", "level", "trend", "sse")


def forecast_columns(level: Column, trend: Column, horizon: int) -> list[Column]:
    """forecast[h] = level + h * trend, h = 1..horizon."""
    return [level + F.lit(float(h)) * trend for h in range(1, horizon + 1)]


def holt_forecast_wide(panel: SeriesPanel, horizon=DEFAULT_HORIZON, alpha=DEFAULT_ALPHA,
                       beta=DEFAULT_BETA, start="estimated", zero_skip=True,
                       finish: str = "{f}") -> tuple[DataFrame, list[date]]:
    """Keys, the panel's other columns and one forecast column per horizon month.

    Forecast columns are named ``f1..fH``. A series with a NULL or NaN month
    gets NULL forecasts; with ``zero_skip`` an all-zero series is not fitted
    and forecasts 0. ``finish`` wraps each value, as SQL with ``{f}`` for it
    (for example a floor at zero, or ``coalesce`` for missing forecasts).
    """
    out = _with_states(panel, alpha, beta, start)
    cols = []
    for h in range(1, horizon + 1):
        f = f"(_level + {float(h)!r}D * _trend)"
        if zero_skip:
            f = f"(CASE WHEN _zero THEN 0.0D ELSE {f} END)"
        cols.append(finish.format(f=f"(CASE WHEN _valid THEN {f} END)") + f" AS f{h}")
    wide = out.selectExpr(*[V.sql_ident(c) for c in panel.frame.columns], *cols)
    return wide, horizon_months(list(panel.months), horizon)


def holt_forecast_long(panel: SeriesPanel, horizon=DEFAULT_HORIZON, alpha=DEFAULT_ALPHA,
                       beta=DEFAULT_BETA, start="estimated", zero_skip=True) -> DataFrame:
    """Keys, month and forecast: one row per series and horizon month."""
    from revcast.operators.series import long_rows

    wide, months = holt_forecast_wide(panel, horizon, alpha, beta, start, zero_skip)
    items = [(m, f"f{h}") for h, m in enumerate(months, 1)]
    return long_rows(wide, list(panel.keys), items, value_name="forecast")


def forecast_intervals(panel: SeriesPanel, horizon=DEFAULT_HORIZON, alpha=DEFAULT_ALPHA, beta=DEFAULT_BETA,
                       z: float = 1.959964) -> DataFrame:
    """Keys, month, forecast, its range ``lower`` to ``upper`` and ``stderr``; by default a 95% range.

    The error variance of h months ahead is that of one month times
    ``1 + sum((alpha + alpha * beta * j)^2, j = 1..h-1)``. The one-month
    variance is the in-sample squared error over the months less the two
    fitted start values.
    """
    from revcast.operators.series import long_rows

    states = with_holt_states(panel, alpha, beta, with_sse=True)
    root = f"sqrt(sse / {float(len(panel.months) - 2)!r}D)"
    items, more, spread = [], {"lower": [], "upper": [], "stderr": []}, 1.0
    for h, month in enumerate(horizon_months(list(panel.months), horizon), 1):
        forecast, stderr = f"(level + {float(h)!r}D * trend)", f"(_root * {V.sql_double(spread ** 0.5)})"
        items.append((month, forecast))
        more["lower"].append(f"{forecast} - {V.sql_double(z)} * {stderr}")
        more["upper"].append(f"{forecast} + {V.sql_double(z)} * {stderr}")
        more["stderr"].append(stderr)
        spread += (alpha + alpha * beta * h) ** 2
    rooted = states.selectExpr(*[V.sql_ident(k) for k in panel.keys], "level", "trend", f"{root} AS _root")
    return long_rows(rooted, list(panel.keys), items, value_name="forecast", extra=more)


def outliers(panel: SeriesPanel, alpha=DEFAULT_ALPHA, beta=DEFAULT_BETA, width: float = 3.0, least: float = 0.01) -> DataFrame:
    """Keys, month, revenue, expected and score of the months that break with their series' own course.

    ``expected`` is the forecast from the months before. The score is the
    distance from it in standard errors; months further off than ``width`` of
    them, and at least ``least``, are returned. All-zero series and series with
    a NULL or NaN month are left out.
    """
    from revcast.operators.series import long_rows

    n = len(panel.months)
    fitted = _with_states(panel, alpha, beta, "estimated", with_sse=True)
    fitted = fitted.selectExpr("*", f"sqrt(_sse / {float(n - 2)!r}D) AS _s")
    # Months within the range become NULL in the generator, which keeps the filter below free of the model.
    far = [f"if(_valid AND NOT _zero AND abs(_e{t}) > {float(width)!r}D * _s AND abs(_e{t}) >= {float(least)!r}D, _e{t}, NULL)"
           for t in range(n)]
    rows = long_rows(fitted, [*panel.keys, "_s"], [(m.month, V.sql_ident(m.name)) for m in panel.months],
                     value_name="revenue", extra={"error": far})
    return rows.where("error IS NOT NULL").select(
        *panel.keys, "month", "revenue", (F.col("revenue") - F.col("error")).alias("expected"),
        (F.col("error") / F.col("_s")).alias("score"))


def weight_errors(panel: SeriesPanel, cutoffs: list[int], weights: list[tuple[float, float]], test_months: int = 3) -> DataFrame:
    """How well each pair of ``weights`` (alpha, beta) forecasts all series: cutoff, pair, series and total_error.

    For every cut-off, a number of months, the start is fitted anew to the
    months up to it and the next ``test_months`` are predicted. Series with a
    NULL or NaN month among these aren't scored. A series' error is the root of
    its mean squared miss. Errors are added up batch by batch in the tasks.
    """
    maps = []
    for n in cutoffs:
        for pair, (alpha, beta) in enumerate(weights):
            lin = kernels.holt_linear_map(n, alpha, beta)
            maps.append((n, pair, np.stack([lin["level"] + h * lin["trend"] for h in range(1, test_months + 1)], axis=1)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            y, rows = batch.to_numpy(dtype=np.float64), []
            for n, pair, forecast in maps:
                known = y[~np.isnan(y[:, :n + test_months]).any(axis=1)]
                miss = known[:, :n] @ forecast - known[:, n:n + test_months]
                rows.append((n, pair, len(known), np.sqrt((miss ** 2).mean(axis=1)).sum()))
            yield pd.DataFrame(rows, columns=["cutoff", "pair", "series", "total_error"])

    months = panel.frame.select(*[F.col(V.sql_ident(c)) for c in panel.month_cols])
    return (months.mapInPandas(score, "cutoff int, pair int, series long, total_error double")
            .groupBy("cutoff", "pair").agg(F.sum("series").alias("series"), F.sum("total_error").alias("total_error")))
