"""Holdout backtest of Holt linear and Holt-Winters on every series.

The last ``test_months`` of each series are held out. Holt (fitted start) and
Holt-Winters (grid-fitted) predict them in one ``mapInPandas`` pass, which also
carries the months through, so no join is needed afterwards. No zero skip and
no clamp apply here. A series with a NULL or NaN month scores NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.functions import values as V
from revcast.operators import holt, holt_winters, kernels
from revcast.operators.series import SeriesPanel, long_rows

HOLT = "Holt-Linear"
HOLT_WINTERS = "Holt-Winters"


@dataclass(frozen=True)
class Backtest:
    """Per series: keys, ``extra`` columns, months, ``_valid`` and both methods'
    predictions ``hl_h``, ``hw_h``."""

    frame: DataFrame
    panel: SeriesPanel
    test_months: int
    extra: tuple = ()

    @property
    def train_months(self):
        return self.panel.months[: len(self.panel.months) - self.test_months]

    @property
    def holdout_months(self):
        return self.panel.months[len(self.panel.months) - self.test_months:]

    def predictions(self, method: str) -> list:
        prefix = "hl" if method == HOLT else "hw"
        return [F.col(f"{prefix}_{h}") for h in range(1, self.test_months + 1)]


def run_backtest(panel: SeriesPanel, test_months: int = 3, period: int = 7,
                 alpha: float = holt.DEFAULT_ALPHA, beta: float = holt.DEFAULT_BETA,
                 extra: tuple = ()) -> Backtest:
    """Score both methods on every series; ``extra`` names per-series columns
    of the panel (besides keys and months) that travel with the result."""
    extra = tuple(extra)
    n = len(panel.months)
    carry = [*panel.keys, *extra, *panel.month_cols]
    fn = kernels.backtest_batches(carry, holt_winters.kernel_months(n), test_months, period, kernels.smoothing_grid(),
                                  kernels.holt_linear_map(n - test_months, alpha, beta, start="estimated"))
    fields = [T.StructField("valid", T.BooleanType()), *[T.StructField(f"{m}_{h}", T.DoubleType())
                                                         for m in ("hl", "hw") for h in range(1, test_months + 1)]]
    frame = holt_winters.run_kernel(panel, fn, fields, carry=carry).withColumnRenamed("valid", "_valid")
    return Backtest(frame, panel, test_months, extra)


def _q(name: str) -> str:
    return V.sql_ident(name)


def _predictions(bt: Backtest, method: str) -> list[str]:
    prefix = "hl" if method == HOLT else "hw"
    return [f"{prefix}_{h}" for h in range(1, bt.test_months + 1)]


def series_rmse(bt: Backtest) -> DataFrame:
    """Keys, extra columns, method and holdout RMSE per series and method."""
    actual = [_q(m.name) for m in bt.holdout_months]
    structs = []
    for method in (HOLT, HOLT_WINTERS):
        sq = " + ".join(f"({a} - {p}) * ({a} - {p})" for a, p in zip(actual, _predictions(bt, method)))
        structs.append(f"named_struct('method', '{method}', 'rmse', "
                       f"CASE WHEN _valid THEN sqrt(({sq}) / {float(len(actual))!r}D) END)")
    return bt.frame.selectExpr(*[_q(k) for k in (*bt.panel.keys, *bt.extra)],
                               f"inline(array({', '.join(structs)}))")


def total_error(rmse: DataFrame) -> DataFrame:
    """Per method: the sum of per-series RMSE (NULLs skipped) and how many were summed."""
    return rmse.groupBy("method").agg(F.sum("rmse").alias("total_error"), F.count("rmse").alias("series"))


def rmse_quantiles(rmse: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per method: count and approximate quantiles of the non-NULL RMSE values."""
    q = F.percentile_approx("rmse", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    agg = rmse.groupBy("method").agg(F.count("rmse").alias("n"), q.alias("_q"))
    return agg.select("method", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def align_actuals(bt: Backtest) -> DataFrame:
    """Keys, method, month, actual and predicted per holdout month; NULL for invalid series."""
    structs = []
    for method in (HOLT, HOLT_WINTERS):
        for m, pred in zip(bt.holdout_months, _predictions(bt, method)):
            structs.append(f"named_struct('method', '{method}', 'month', DATE'{m.month.isoformat()}', "
                           f"'actual', CASE WHEN _valid THEN {_q(m.name)} END, 'predicted', {pred})")
    return bt.frame.selectExpr(*[_q(k) for k in bt.panel.keys], f"inline(array({', '.join(structs)}))")


def chart_series(bt: Backtest, train_line="Train", test_line="Test",
                 holt_line="Holt_linear", hw_line="Holt_Winter") -> DataFrame:
    """The table behind the backtest charts: train, test and both prediction lines."""
    def cell(name):
        c = _q(name)
        return f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN {c} END"

    holdout = [m.month for m in bt.holdout_months]
    lines = {
        train_line: [(m.month, cell(m.name)) for m in bt.train_months],
        test_line: [(m.month, cell(m.name)) for m in bt.holdout_months],
        holt_line: list(zip(holdout, _predictions(bt, HOLT))),
        hw_line: list(zip(holdout, _predictions(bt, HOLT_WINTERS))),
    }
    items, labels = [], []
    for line, pairs in lines.items():
        items.extend(pairs)
        labels.extend([f"'{line}'"] * len(pairs))
    out = long_rows(bt.frame, list(bt.panel.keys), items, extra={"line": labels})
    return out.selectExpr(*[_q(k) for k in bt.panel.keys], "line", "month", "value")
