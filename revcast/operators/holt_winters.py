"""Additive Holt-Winters for every series.

* Fixed weights: with the simple start, forecasts are linear in the series,
  so they are column arithmetic on the JVM like Holt's method.
* Grid fit: the weights are chosen per series from a small grid by in-sample
  SSE. The search runs in ``mapInPandas``: each Arrow batch of series goes
  through one NumPy recursion vectorised across series and grid points.
* Free-start fit: weights from a finer lattice, each with its least-squares
  starting state (a fixed matrix per lattice point).

Series are independent, so every fit is a narrow stage: no shuffle beyond
the one that assembled the series.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.functions import values as V
from revcast.functions.months import horizon_months
from revcast.operators import kernels
from revcast.operators.series import SeriesPanel, long_rows

DEFAULT_PERIOD = 12
DEFAULT_HORIZON = 12
FIXED_WEIGHTS = (0.3, 0.1, 0.1)

cloudpickle.register_pickle_by_value(sys.modules[kernels.__name__])


_INTEGER_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def run_kernel(panel: SeriesPanel, fn, result_fields: list[T.StructField],
               carry: list[str] | None = None, month_cols: list[str] | None = None) -> DataFrame:
    """Run a batch kernel over the panel's series.

    ``carry`` columns (default: the keys) pass through Python unchanged and
    come back first, then the result fields. Integer columns travel as
    strings, so that NULLs never turn them into floats on the way.
    """
    carry = list(carry or panel.keys)
    month_cols = list(month_cols or panel.month_cols)
    schema = panel.frame.schema
    to_py, back, fields = [], [], []
    for c in carry:
        dtype = schema[c].dataType
        if isinstance(dtype, _INTEGER_TYPES):
            to_py.append(F.col(c).cast("string").alias(c))
            back.append(F.col(c).cast(dtype).alias(c))
            fields.append(T.StructField(c, T.StringType()))
        else:
            to_py.append(F.col(c))
            back.append(F.col(c))
            fields.append(T.StructField(c, dtype))
    months_in = [F.col(c).alias(f"_m{i}") for i, c in enumerate(month_cols)]
    inp = panel.frame.select(*to_py, *months_in)
    out = inp.mapInPandas(fn, T.StructType(fields + list(result_fields)))
    return out.select(*back, *[F.col(f.name) for f in result_fields])


def kernel_months(n: int) -> list[str]:
    """Names under which ``run_kernel`` hands the month columns to a kernel."""
    return [f"_m{i}" for i in range(n)]


GRID_FIELDS = [
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
]


def grid_fit(panel: SeriesPanel, period=DEFAULT_PERIOD, horizon=DEFAULT_HORIZON, grid=None,
             carry: list[str] | None = None) -> DataFrame:
    """Per series: the grid weights with the least simple-start SSE, the SSE and the forecasts.

    SSE values equal to 10 significant digits tie; the smallest
    (alpha, beta, gamma) wins. A series with a NULL or NaN month gets NULLs.
    """
    if len(panel.months) < 2 * period:
        raise ValueError(f"period {period} needs at least {2 * period} months, got {len(panel.months)}")
    grid = kernels.smoothing_grid() if grid is None else grid
    fn = kernels.grid_fit_batches(list(carry or panel.keys), kernel_months(len(panel.months)),
                                  period, grid, horizon)
    return run_kernel(panel, fn, GRID_FIELDS, carry=carry)


OPTIMISED_FIELDS = [
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("level0", T.DoubleType()),
    T.StructField("trend0", T.DoubleType()),
    T.StructField("season0", T.ArrayType(T.DoubleType())),
    T.StructField("sse", T.DoubleType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
]


def optimised_fit(panel: SeriesPanel, period=DEFAULT_PERIOD, horizon=DEFAULT_HORIZON,
                  partitions: int | None = None) -> DataFrame:
    """Per series: weights in [0, 1] and a free starting state minimising SSE.

    Candidate weights are the search grid plus a finer lattice; for each, the
    starting level, trend and seasons come from least squares, so the SSE is
    never above the grid fit's. A pattern search then moves the weights from
    the best candidate while the SSE falls. SSE and forecasts are recomputed
    from the reported weights and start.

    The fit costs about 2 ms of CPU per series, far more than moving the
    series, so they are spread over ``partitions`` tasks (default the
    session's shuffle partitions) rather than the few large partitions a
    size-based plan would choose; lost tasks then also redo little work.
    """
    spark = panel.frame.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = panel.with_frame(panel.frame.repartition(partitions))
    candidates = kernels.optimised_candidates(len(panel.months), period, horizon)
    fn = kernels.optimised_fit_batches(list(panel.keys), kernel_months(len(panel.months)), period, horizon,
                                       candidates)
    return run_kernel(spread, fn, OPTIMISED_FIELDS)


def fixed_forecast_wide(panel: SeriesPanel, weights=FIXED_WEIGHTS, period=DEFAULT_PERIOD,
                        horizon=DEFAULT_HORIZON) -> DataFrame:
    """Keys and forecast columns ``f1..fH`` for fixed weights and the simple start."""
    lin = kernels.holt_winters_linear_map(len(panel.months), period, *weights, horizon)
    valid = panel.valid()
    cols = [F.when(valid, V.linear_combination(row, panel.month_cols)).alias(f"f{h}")
            for h, row in enumerate(lin["forecast"], 1)]
    return panel.frame.select(*panel.keys, *cols)


def fixed_forecast_long(panel: SeriesPanel, weights=FIXED_WEIGHTS, period=DEFAULT_PERIOD,
                        horizon=DEFAULT_HORIZON) -> DataFrame:
    wide = fixed_forecast_wide(panel, weights, period, horizon)
    months = horizon_months(list(panel.months), horizon)
    return long_rows(wide, list(panel.keys), [(m, f"f{h}") for h, m in enumerate(months, 1)],
                     value_name="forecast")
