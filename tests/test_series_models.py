"""Series assembly and the Spark-side models against direct recursions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcast.operators import backtest, diagnostics, holt, holt_winters, kernels
from revcast.operators import series as S
from tests.helpers import close, panel_of, rows_by_key

NAN = float("nan")


def test_merge_sums_repeats_and_propagates_null_then_nan(spark):
    rows = [
        ("R", "B", 1, "P", [1.0] * 24),
        ("R", "B", 1, "P", [2.0] * 23 + [None]),
        ("R", "B", 2, "P", [NAN] + [0.0] * 23),
        ("R", "B", 2, "P", [None] + [0.0] * 23),
        (None, "B", 3, None, [1.0] * 24),
        (None, "B", 3, None, [1.0] * 24),
    ]
    panel = panel_of(spark, rows)
    got = rows_by_key(S.series_arrays(panel).collect(), ["master_account_id"])
    assert got[(1,)]["y"][:23] == [3.0] * 23 and got[(1,)]["y"][23] is None
    assert got[(2,)]["y"][0] is None and got[(2,)]["y"][1] == 0.0
    assert got[(3,)]["source_rows"] == 2 and got[(3,)]["y"] == [2.0] * 24
    assert sum(r["source_rows"] for r in got.values()) == len(rows)


def test_zero_series_counts_negative_zero_but_not_null(spark):
    rows = [("R", "B", 1, "P", [0.0] * 23 + [-0.0]), ("R", "B", 2, "P", [0.0] * 23 + [None]),
            ("R", "B", 3, "P", [0.0] * 23 + [NAN]), ("R", "B", 4, "P", [0.0] * 23 + [1.0])]
    out = S.zero_series(panel_of(spark, rows)).collect()
    assert [r["master_account_id"] for r in out] == [1]


def test_first_n_orders_nulls_first_and_by_code_point(spark):
    rows = [("b", "B", 1, "P", [1.0] * 24), ("B", "B", 1, "P", [1.0] * 24), (None, "B", 9, "P", [1.0] * 24),
            ("é", "B", 1, "P", [1.0] * 24)]
    out = S.first_n_series(panel_of(spark, rows), 3).collect()
    assert [r["region"] for r in out] == [None, "B", "b"]
    assert len(S.first_n_series(panel_of(spark, rows), 10).collect()) == 4


def test_holdout_split(spark):
    rows = [("R", "B", 1, "P", list(range(24)))]
    out = S.holdout_split(panel_of(spark, rows), 3).collect()[0]
    assert out["train"] == [float(i) for i in range(21)] and out["test"] == [21.0, 22.0, 23.0]


def random_rows(n=12, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        vals = list(rng.normal(1000, 300, 24).round(2))
        if i == 0:
            vals[5] = None
        if i == 1:
            vals[7] = NAN
        if i == 2:
            vals = [0.0] * 24
        rows.append(("R", "B", i, "P", vals))
    return rows


@pytest.mark.parametrize("start", ["estimated", "simple"])
def test_holt_states_match_recursion(spark, start):
    rows = random_rows()
    out = rows_by_key(holt.holt_states(panel_of(spark, rows), start=start).collect(), ["master_account_id"])
    m = kernels.holt_linear_map(24, 0.3, 0.1, start)
    for _, _, acct, _, vals in rows:
        r = out[(acct,)]
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            assert r["level"] is None and r["sse"] is None
            continue
        y = np.array(vals)
        l0, b0 = m["level0"] @ y, m["trend0"] @ y
        level, trend, errors = kernels.holt_pass(list(y), l0, b0, 0.3, 0.1)
        assert close(r["level0"], l0) and close(r["level"], level, rel=1e-9) and close(r["trend"], trend, rel=1e-9)
        assert close(r["sse"], sum(e * e for e in errors), rel=1e-8)


def test_holt_forecast_long_rules(spark):
    rows = random_rows()
    panel = panel_of(spark, rows)
    out = holt.holt_forecast_long(panel, 12).collect()
    assert len(out) == 12 * len(rows)
    by = {}
    for r in out:
        by.setdefault(r["master_account_id"], []).append(r)
    assert all(r["forecast"] is None for r in by[0]) and all(r["forecast"] is None for r in by[1])
    assert all(r["forecast"] == 0.0 for r in by[2])
    assert sorted(r["month"].isoformat() for r in by[3])[0] == "2018-01-01"


def test_holt_winters_grid_fit_spark_matches_kernel(spark):
    rows = random_rows()
    out = rows_by_key(holt_winters.grid_fit(panel_of(spark, rows), 12, 12).collect(), ["master_account_id"])
    for _, _, acct, _, vals in rows:
        y = np.array([[np.nan if v is None else v for v in vals]], dtype=float)
        ref = kernels.grid_fit(y, 12, kernels.smoothing_grid(), 12)
        r = out[(acct,)]
        if math.isnan(ref["sse"][0]):
            assert r["sse"] is None and r["forecast"] is None
        else:
            assert (r["alpha"], r["beta"], r["gamma"]) == (ref["alpha"][0], ref["beta"][0], ref["gamma"][0])
            assert r["forecast"] == pytest.approx(list(ref["forecast"][0]), rel=1e-12)


def test_fixed_holt_winters_known_series(spark):
    season = [-11, -9, -7, -5, -3, -1, 1, 3, 5, 7, 9, 11]
    rows = [("R", "B", 1, "P", [100 + s for s in season * 2])]
    out = sorted(holt_winters.fixed_forecast_long(panel_of(spark, rows)).collect(), key=lambda r: r["month"])
    assert [round(r["forecast"], 9) for r in out] == [float(v) for v in range(89, 112, 2)]


def test_decompose_law(spark):
    season = [-11, -9, -7, -5, -3, -1, 1, 3, 5, 7, 9, 11]
    rows = [("R", "B", 1, "P", [100 + 2 * t + season[(t - 1) % 12] for t in range(1, 25)]),
            ("R", "B", 2, "P", [1.0] * 23 + [None])]
    out = diagnostics.decompose(panel_of(spark, rows)).collect()
    good = sorted([r for r in out if r["master_account_id"] == 1], key=lambda r: r["month"])
    for t, r in enumerate(good, 1):
        assert close(r["seasonal"], float(season[(t - 1) % 12]), abs_=1e-9)
        if 7 <= t <= 18:
            assert close(r["trend"], 100.0 + 2 * t, abs_=1e-9) and close(r["resid"], 0.0, abs_=1e-9)
        else:
            assert r["trend"] is None and r["resid"] is None
    bad = [r for r in out if r["master_account_id"] == 2]
    assert all(r["trend"] is None and r["seasonal"] is None for r in bad) and len(bad) == 24


def test_adf_lag0_matches_ols(spark):
    rows = random_rows(6, seed=4) + [("R", "B", 99, "P", [5.0] * 24)]
    out = rows_by_key(diagnostics.adf_lag0(panel_of(spark, rows)).collect(), ["master_account_id"])
    for _, _, acct, _, vals in rows:
        r = out[(acct,)]
        invalid = any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals)
        assert r["nobs"] == (None if invalid else 23)
        if len(set(vals)) == 1 or invalid:
            assert r["tau"] is None
            continue
        y = np.array(vals)
        x = np.column_stack([np.ones(23), y[:-1]])
        d = np.diff(y)
        coef, *_ = np.linalg.lstsq(x, d, rcond=None)
        resid = d - x @ coef
        se = math.sqrt((resid @ resid) / 21 * np.linalg.inv(x.T @ x)[1, 1])
        assert close(r["tau"], coef[1] / se, rel=1e-8)


def test_backtest_rmse_and_alignment(spark):
    rows = random_rows(5, seed=9)
    panel = panel_of(spark, rows, keys=("region", "master_account_id", "product"))
    bt = backtest.run_backtest(panel, 3, 7)
    rmse = rows_by_key(backtest.series_rmse(bt).collect(), ["master_account_id", "method"])
    aligned = backtest.align_actuals(bt).collect()
    for _, _, acct, _, vals in rows:
        bad = any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals)
        for method in ("Holt-Linear", "Holt-Winters"):
            pairs = [(a["actual"], a["predicted"]) for a in aligned
                     if a["master_account_id"] == acct and a["method"] == method]
            assert len(pairs) == 3
            if bad:
                assert rmse[(acct, method)]["rmse"] is None and all(p == (None, None) for p in pairs)
            else:
                expect = math.sqrt(sum((a - p) ** 2 for a, p in pairs) / 3)
                assert close(rmse[(acct, method)]["rmse"], expect)
    y = np.array(rows[3][4])
    m = kernels.holt_linear_map(21, 0.3, 0.1)
    pred = [m["level"] @ y[:21] + h * (m["trend"] @ y[:21]) for h in (1, 2, 3)]
    got = sorted([a for a in aligned if a["master_account_id"] == 3 and a["method"] == "Holt-Linear"],
                 key=lambda a: a["month"])
    assert [a["predicted"] for a in got] == pytest.approx(pred, rel=1e-9)


def test_rmse_law():
    assert math.sqrt(((1 - 2) ** 2 + 0 + (3 - 5) ** 2) / 3) == pytest.approx(1.290994, abs=1e-6)


def test_fixed_holt_winters_matches_recursion(spark):
    rows = random_rows(8, seed=21)
    out = holt_winters.fixed_forecast_long(panel_of(spark, rows)).collect()
    got = {}
    for r in out:
        got.setdefault(r["master_account_id"], {})[r["month"]] = r["forecast"]
    for _, _, acct, _, vals in rows:
        months = sorted(got[acct])
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            assert all(got[acct][m] is None for m in months)
            continue
        level, trend, season = kernels.holt_winters_simple_start(list(vals), 12)
        level, trend, season, _ = kernels.holt_winters_pass(list(vals), level, trend, season, 0.3, 0.1, 0.1)
        expect = kernels.holt_winters_forecast(level, trend, season, 12)
        assert [got[acct][m] for m in months] == pytest.approx(expect, rel=1e-9, abs=1e-6)


def _hw_sse_by_hand(y, m, a, b, g):
    """Plain-Python Holt-Winters with the simple start, written independently of the kernels."""
    level = sum(y[:m]) / m
    trend = (sum(y[m:2 * m]) / m - level) / m
    season = [y[i] - level for i in range(m)]
    sse = 0.0
    for t, v in enumerate(y):
        s_old = season[t]
        err = v - (level + trend + s_old)
        sse += err * err
        new_level = a * (v - s_old) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        season.append(g * (v - level - trend) + (1 - g) * s_old)
        level, trend = new_level, new_trend
    forecast = [level + h * trend + season[len(y) + (h - 1) % m] for h in range(1, 13)]
    return sse, forecast


def test_grid_fit_on_real_series_matches_plain_python(spark, data_dir):
    import os
    from revcast.plans import forecasts as Q

    fitted = Q.holt_winters_grid_fit(spark, os.path.join(data_dir, "sf0.01"))
    arrays = Q.series_arrays(spark, os.path.join(data_dir, "sf0.01"))
    keys = ["region", "bu", "master_account_id", "product"]
    sample = fitted.join(arrays, [fitted[k].eqNullSafe(arrays[k]) for k in keys]).select(
        fitted["alpha"], fitted["beta"], fitted["gamma"], fitted["sse"], fitted["forecast"], arrays["y"]) \
        .where(F.col("sse").isNotNull()).orderBy(F.xxhash64(*[fitted[k] for k in keys])).limit(40).collect()
    assert len(sample) == 40
    grid = [(a, b, g) for a in (0.1, 0.3, 0.5, 0.7, 0.9) for b in (0.01, 0.1, 0.3) for g in (0.01, 0.1, 0.3, 0.5)
            if b <= a + 1e-12 and g <= 1 - a + 1e-12]
    for r in sample:
        scored = [(float(f"{_hw_sse_by_hand(r['y'], 12, *p)[0]:.9e}"), p) for p in grid]
        best = min(scored)[1]
        assert (r["alpha"], r["beta"], r["gamma"]) == best
        sse, forecast = _hw_sse_by_hand(r["y"], 12, *best)
        assert r["sse"] == pytest.approx(sse, rel=1e-9)
        assert r["forecast"] == pytest.approx(forecast, rel=1e-9, abs=1e-6)
