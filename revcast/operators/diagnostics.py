"""Per-series diagnostics: seasonal decomposition and unit-root tests.

Decomposition and the lag-0 Dickey-Fuller statistic are closed-form sums over
the month columns, so they stay on the JVM. The augmented test, with its lag
order chosen by AIC, fits up to ten small regressions per series and runs as
a NumPy batch kernel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from revcast.functions import values as V
from revcast.operators import holt_winters, kernels
from revcast.operators.series import SeriesPanel, long_rows


def _q(name: str) -> str:
    return V.sql_ident(name)


def _sum_sql(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")"


def decompose(panel: SeriesPanel, period: int = 12) -> DataFrame:
    """Additive decomposition: one row per series and month with observed,
    trend, seasonal and resid.

    Trend is the centred moving average over one period (2 x m for even m),
    NULL where the window does not fit. Each position's raw seasonal (the
    calendar month, for series starting in January) is the mean of y - trend
    over its months with a trend; seasonal is raw minus the mean of the m raw
    values. Invalid series get NULL parts.
    """
    cols = panel.month_cols
    n = len(cols)
    half = period // 2
    trend = {}
    for t in range(half, n - half):
        if period % 2 == 0:
            window = [f"0.5D * {_q(cols[t - half])}"] + [_q(cols[i]) for i in range(t - half + 1, t + half)] \
                + [f"0.5D * {_q(cols[t + half])}"]
        else:
            window = [_q(cols[i]) for i in range(t - half, t + half + 1)]
        trend[t] = f"{_sum_sql(window)} / {float(period)!r}D"
    valid = " AND ".join(f"({_q(c)} IS NOT NULL AND NOT isnan({_q(c)}))" for c in cols)
    step1 = panel.frame.selectExpr(*[_q(k) for k in panel.keys], *[_q(c) for c in cols], f"{valid} AS _valid",
                                   *[f"{e} AS _tr{t}" for t, e in trend.items()])
    positions: dict[int, list[str]] = {}
    for t in trend:
        positions.setdefault(t % period, []).append(f"({_q(cols[t])} - _tr{t})")
    raw = [(f"{_sum_sql(positions[p])} / {float(len(positions[p]))!r}D" if p in positions else "CAST(NULL AS DOUBLE)")
           + f" AS _raw{p}" for p in range(period)]
    step2 = step1.selectExpr("*", *raw)
    raw_mean = f"{_sum_sql([f'_raw{p}' for p in range(period)])} / {float(period)!r}D"
    step3 = step2.selectExpr("*", f"{raw_mean} AS _rawmean")
    step4 = step3.selectExpr("*", *[f"_raw{p} - _rawmean AS _sea{p}" for p in range(period)])
    null = "CAST(NULL AS DOUBLE)"
    items, extra = [], {"trend": [], "seasonal": [], "resid": []}
    for t, m in enumerate(panel.months):
        items.append((m.month, _q(cols[t])))
        extra["trend"].append(f"CASE WHEN _valid THEN _tr{t} END" if t in trend else null)
        extra["seasonal"].append(f"CASE WHEN _valid THEN _sea{t % period} END")
        extra["resid"].append(f"CASE WHEN _valid THEN {_q(cols[t])} - _tr{t} - _sea{t % period} END"
                              if t in trend else null)
    out = long_rows(step4, list(panel.keys), items, value_name="observed", extra=extra)
    return out.selectExpr(*[_q(k) for k in panel.keys], "month", "observed", "trend", "seasonal", "resid")


def adf_lag0(panel: SeriesPanel) -> DataFrame:
    """Dickey-Fuller tau without lagged differences: d[t] on 1 and y[t-1], t = 2..n.

    tau = slope / se with residual variance SSR / (nobs - 2); NULL for a
    constant series, a singular fit or SSR = 0. A series with a NULL or NaN
    month gets NULL for both tau and nobs.
    """
    fn = kernels.dickey_fuller_batches(list(panel.keys), holt_winters.kernel_months(len(panel.months)))
    return holt_winters.run_kernel(panel, fn, [ADF_FIELDS[0], ADF_FIELDS[3]])


ADF_FIELDS = [
    T.StructField("tau", T.DoubleType()),
    T.StructField("pvalue", T.DoubleType()),
    T.StructField("lags", T.IntegerType()),
    T.StructField("nobs", T.IntegerType()),
]


def adf_test(panel: SeriesPanel, max_lag: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller per series with AIC lag choice and MacKinnon p-value."""
    fn = kernels.adf_batches(list(panel.keys), holt_winters.kernel_months(len(panel.months)), max_lag)
    return holt_winters.run_kernel(panel, fn, ADF_FIELDS)
