"""Backtest and diagnostic queries over the stored history.

The backtest keys series by (region, master_account_id, product): business
units are left out, so rows of one account and product in several units are
summed into one series. Train on the first 21 months, test on the last 3,
Holt-Winters with period 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.catalog import BACKTEST_KEYS
from revcast.operators import backtest, diagnostics, holt
from revcast.operators import series as S
from revcast.plans import inputs

TEST_MONTHS = 3
BACKTEST_PERIOD = 7
# Size given to series whose account has no size in the history.
UNKNOWN_SIZE = "Unknown"


def _backtest(spark: SparkSession, root: str) -> backtest.Backtest:
    panel = inputs.history_series(spark, root, keys=BACKTEST_KEYS)
    return backtest.run_backtest(panel, TEST_MONTHS, BACKTEST_PERIOD)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Every backtest series split into its training and test months."""
    return S.holdout_split(inputs.history_series(spark, root, keys=BACKTEST_KEYS), TEST_MONTHS)


def backtest_series_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Holdout RMSE per backtest series and method."""
    return backtest.series_rmse(_backtest(spark, root))


def backtest_total_error(spark: SparkSession, root: str) -> DataFrame:
    """Per method: the sum of per-series holdout RMSE; the smaller total wins."""
    return backtest.total_error(backtest.series_rmse(_backtest(spark, root)))


def approx_rmse_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-series RMSE by method."""
    return backtest.rmse_quantiles(backtest.series_rmse(_backtest(spark, root)))


def align_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Holdout actuals next to each method's predictions, month by month."""
    return backtest.align_actuals(_backtest(spark, root))


def backtest_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Train, test and predicted lines per backtest series."""
    return backtest.chart_series(_backtest(spark, root))


def seasonal_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Trend, seasonal and residual parts of every series."""
    return diagnostics.decompose(inputs.history_series(spark, root), period=12)


def adf_lag0(spark: SparkSession, root: str) -> DataFrame:
    """Dickey-Fuller statistic without lagged differences per series."""
    return diagnostics.adf_lag0(inputs.history_series(spark, root))


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test per series, lag order by AIC."""
    return diagnostics.adf_test(inputs.history_series(spark, root))


_METHODS = (("hl", backtest.HOLT), ("hw", backtest.HOLT_WINTERS))


def _method_sums(rmse: DataFrame, key: str) -> DataFrame:
    """Per ``key``: count and sum of each method's RMSE, side by side."""
    aggs = []
    for tag, method in _METHODS:
        value = F.when(F.col("method") == method, F.col("rmse"))
        aggs += [F.count(value).alias(f"{tag}_n"), F.sum(value).alias(f"{tag}_total")]
    return rmse.groupBy(key).agg(*aggs)


def _method_rows(per_group: DataFrame, key: str) -> DataFrame:
    """One row per group and method: series, total and mean error, and whether
    the method has the group's lowest total (ties go to Holt-Linear)."""
    hw_best = F.coalesce(F.col("hw_total") < F.col("hl_total"), F.col("hl_total").isNull() & F.col("hw_total").isNotNull())
    rows = []
    for tag, method in _METHODS:
        n, total = F.col(f"{tag}_n"), F.col(f"{tag}_total")
        rows.append(F.struct(F.lit(method).alias("method"), n.alias("series"), total.alias("total_error"),
                             F.when(n > 0, total / n).alias("mean_error"),
                             (hw_best if tag == "hw" else ~hw_best).alias("best")))
    return per_group.select(key, F.inline(F.array(*rows)))


def backtest_region_error(spark: SparkSession, root: str) -> DataFrame:
    """Per region and method: scored series, total and mean holdout RMSE, and
    whether the method has the region's lowest total (ties go to Holt-Linear).

    One aggregation by region computes both methods side by side, so the best
    method is known without joining the totals back.
    """
    rmse = backtest.series_rmse(_backtest(spark, root))
    return _method_rows(_method_sums(rmse, "region"), "region")


def backtest_size_error(spark: SparkSession, root: str) -> DataFrame:
    """Per account size and method: scored series, total and mean holdout RMSE,
    and whether the method has the lowest total for that size (ties go to
    Holt-Linear).

    A series takes the size most of its history rows carry (the alphabetically
    first on a tie; rows without a size do not vote), or 'Unknown'. The vote is
    one more aggregate of the merge that builds the series, so the size costs
    no join and no second scan of the history.
    """
    hist, months = inputs.history_rows(spark, root, keys=(*BACKTEST_KEYS, "account_size"))
    size = F.coalesce(F.mode("account_size", deterministic=True), F.lit(UNKNOWN_SIZE)).alias("account_size")
    panel = S.merge_series(hist, BACKTEST_KEYS, months, extra_aggs=[size])
    rmse = backtest.series_rmse(backtest.run_backtest(panel, TEST_MONTHS, BACKTEST_PERIOD, extra=("account_size",)))
    return _method_rows(_method_sums(rmse, "account_size"), "account_size")


def backtest_horizon_error(spark: SparkSession, root: str) -> DataFrame:
    """Per method and holdout month: months ahead, scored series, RMSE, mean
    absolute error and mean bias (predicted minus actual) across every scored
    series, to show how quickly each method's accuracy falls off with the
    horizon. Unscored series (a NULL or NaN month) drop out of the aggregates.
    """
    bt = _backtest(spark, root)
    err = F.col("predicted") - F.col("actual")
    ahead = F.months_between("month", F.lit(bt.holdout_months[0].month)).cast("int") + 1
    per_month = backtest.align_actuals(bt).groupBy("method", "month").agg(
        F.count(err).alias("series"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))
    return per_month.select("method", "month", ahead.alias("months_ahead"), "series", "rmse", "mae", "bias")


def tune_holt_weights(spark: SparkSession, root: str) -> DataFrame:
    """How well all pairs of Holt's weights forecast three quarters of the last year, and the best pair of each."""
    panel = inputs.history_series(spark, root, BACKTEST_KEYS)
    weights = [(a / 10, b / 10) for a in range(1, 10) for b in range(1, 10)]
    # The last training month of each test.
    tests = {n: panel.months[n - 1].month for n in (len(panel.months) - 9, len(panel.months) - 6, len(panel.months) - 3)}
    errors = holt.weight_errors(panel, list(tests), weights)
    names = spark.createDataFrame([(n, pair, month, a, b) for n, month in tests.items() for pair, (a, b) in enumerate(weights)],
                                  "cutoff int, pair int, month date, alpha double, beta double")
    first = F.row_number().over(Window.partitionBy("month").orderBy("total_error", "alpha", "beta")) == 1
    return errors.join(names, ["cutoff", "pair"]).select(
        F.col("month").alias("cutoff"), F.col("alpha").cast("decimal(2,1)").alias("alpha"),
        F.col("beta").cast("decimal(2,1)").alias("beta"), "series", "total_error", first.alias("best"))
