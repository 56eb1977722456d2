"""Known answers of the model kernels (formulas of Holt, Holt-Winters, Dickey-Fuller)."""

import math

import numpy as np
import pytest

from revcast.operators import kernels as K

T24 = np.arange(1, 25)
SEASON = np.array([-11, -9, -7, -5, -3, -1, 1, 3, 5, 7, 9, 11] * 2, dtype=float)


def holt_by_recursion(y, level, trend, a=0.3, b=0.1):
    for v in y:
        new = a * v + (1 - a) * (level + trend)
        trend = b * (new - level) + (1 - b) * trend
        level = new
    return level, trend


@pytest.mark.parametrize("start,level,trend", [("estimated", 58.0, 2.0), ("simple", 57.930803, 1.984262)])
def test_holt_linear_series(start, level, trend):
    m = K.holt_linear_map(24, 0.3, 0.1, start)
    y = 10 + 2 * T24
    assert m["level"] @ y == pytest.approx(level, abs=1e-6)
    assert m["trend"] @ y == pytest.approx(trend, abs=1e-6)


def test_holt_constant_and_short_series():
    for start in ("estimated", "simple"):
        m = K.holt_linear_map(24, 0.3, 0.1, start)
        assert m["level"] @ np.full(24, 5.0) == pytest.approx(5.0)
        assert m["trend"] @ np.full(24, 5.0) == pytest.approx(0.0, abs=1e-12)
    y = np.array([10, 12, 13, 17.0])
    simple = K.holt_linear_map(4, 0.3, 0.1, "simple")
    est = K.holt_linear_map(4, 0.3, 0.1, "estimated")
    assert (simple["level"] @ y, simple["trend"] @ y) == pytest.approx((16.391788, 1.870732), abs=1e-6)
    assert (est["level"] @ y, est["trend"] @ y) == pytest.approx((16.317168, 2.202918), abs=1e-6)


def test_holt_estimated_start_minimises_sse():
    rng = np.random.default_rng(3)
    y = rng.normal(100, 20, 24)
    m = K.holt_linear_map(24, 0.3, 0.1, "estimated")
    l0, b0 = m["level0"] @ y, m["trend0"] @ y

    def sse(l, b):
        total = 0.0
        for v in y:
            total += (v - l - b) ** 2
            new = 0.3 * v + 0.7 * (l + b)
            b = 0.1 * (new - l) + 0.9 * b
            l = new
        return total

    best = sse(l0, b0)
    assert best == pytest.approx(((m["residual"] @ y) ** 2).sum(), rel=1e-9)
    for dl, db in [(1, 0), (-1, 0), (0, 0.1), (0, -0.1)]:
        assert sse(l0 + dl, b0 + db) > best
    assert (m["level"] @ y, m["trend"] @ y) == pytest.approx(holt_by_recursion(y, l0, b0), rel=1e-10)


def test_holt_declining_series():
    m = K.holt_linear_map(24, 0.3, 0.1, "estimated")
    y = 240 - 10 * T24
    assert m["level"] @ y == pytest.approx(0.0, abs=1e-8)
    assert m["trend"] @ y == pytest.approx(-10.0)


def test_holt_winters_fixed_weights():
    lin = K.holt_winters_linear_map(24, 12, 0.3, 0.1, 0.1, 12)
    assert lin["forecast"] @ (100 + SEASON) == pytest.approx(np.arange(89, 112, 2), abs=1e-9)
    short = K.holt_winters_linear_map(8, 4, 0.3, 0.1, 0.1, 4)
    y = np.array([10, 20, 30, 20, 14, 24, 34, 24.0])
    assert ((short["residual"] @ y) ** 2).sum() == pytest.approx(18.209296, abs=1e-6)
    assert short["forecast"] @ y == pytest.approx([15.924256, 26.529160, 37.193767, 27.904848], abs=1e-6)


def test_grid_has_47_points_in_order():
    grid = K.smoothing_grid()
    assert len(grid) == 47
    assert [tuple(p) for p in grid] == sorted(tuple(p) for p in grid)
    assert all(b <= a + 1e-12 and g <= 1 - a + 1e-12 for a, b, g in grid)


def test_grid_fit_ties_and_invalid_rows():
    y = np.array([100 + SEASON, np.zeros(24), np.r_[np.full(23, 1.0), np.nan]])
    res = K.grid_fit(y, 12, K.smoothing_grid(), 12)
    assert res["sse"][0] == pytest.approx(0.0, abs=1e-12)
    assert (res["alpha"][1], res["beta"][1], res["gamma"][1]) == (0.1, 0.01, 0.01)
    assert np.all(res["forecast"][1] == 0.0)
    assert math.isnan(res["sse"][2]) and np.all(np.isnan(res["forecast"][2]))


def test_grid_fit_matches_single_point_recursion():
    rng = np.random.default_rng(7)
    y = rng.normal(50, 10, (5, 21))
    grid = K.smoothing_grid()
    res = K.grid_fit(y, 7, grid, 3)
    for row in range(5):
        best = None
        for a, b, g in grid:
            level, trend, season = K.holt_winters_simple_start(list(y[row]), 7)
            level, trend, season, errors = K.holt_winters_pass(list(y[row]), level, trend, season, a, b, g)
            sse = sum(e * e for e in errors)
            key = float(f"{sse:.9e}")
            if best is None or key < best[0]:
                best = (key, (a, b, g), K.holt_winters_forecast(level, trend, season, 3))
        assert (res["alpha"][row], res["beta"][row], res["gamma"][row]) == best[1]
        assert res["forecast"][row] == pytest.approx(best[2], rel=1e-12)


def test_optimised_fit_never_worse_than_grid_and_consistent():
    rng = np.random.default_rng(11)
    y = np.vstack([100 + 2 * T24 + SEASON, rng.normal(100, 15, (4, 24))])
    grid = K.grid_fit(y, 12, K.smoothing_grid(), 12)
    opt = K.optimised_fit(y, 12, 12, K.optimised_candidates(24, 12, 12))
    assert opt["sse"][0] == pytest.approx(0.0, abs=1e-8)
    assert opt["forecast"][0] == pytest.approx(100 + 2 * np.arange(25, 37) + SEASON[:12], rel=1e-9)
    for row in range(len(y)):
        assert opt["sse"][row] <= grid["sse"][row] * (1 + 1e-6) + 1e-9
        season0 = list(opt["season0"][row])
        level, trend, season, errors = K.holt_winters_pass(
            list(y[row]), opt["level0"][row], opt["trend0"][row], season0,
            opt["alpha"][row], opt["beta"][row], opt["gamma"][row])
        assert sum(e * e for e in errors) == pytest.approx(opt["sse"][row], rel=1e-9, abs=1e-9)
        assert opt["forecast"][row] == pytest.approx(K.holt_winters_forecast(level, trend, season, 12), rel=1e-9)


def test_adf_lag0_known_value_and_pvalue_anchors():
    y = np.array([[5, 7, 4, 8, 6, 9, 3, 7, 5, 10, 4, 6]], dtype=float)
    assert K.adf_test(y, max_lag=0)["tau"][0] == pytest.approx(-6.754382, abs=1e-6)
    p = K.mackinnon_pvalue(np.array([-3.43035, -2.86154, -2.56677, -20.0, 3.0]))
    assert p[:3] == pytest.approx([0.01, 0.05, 0.10], abs=1.5e-3)
    assert p[3] == 0.0 and p[4] == 1.0


def test_adf_nulls_for_constant_linear_and_invalid():
    y = np.array([np.full(24, 3.0), 10 + 2 * T24, np.r_[np.arange(23.0), np.nan]])
    res = K.adf_test(y)
    assert np.all(np.isnan(res["tau"])) and np.all(np.isnan(res["pvalue"]))


def test_adf_lag_choice_uses_common_sample():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=(3, 24)), axis=1)
    res = K.adf_test(y)
    for row in range(3):
        p = res["lags"][row]
        assert 0 <= p <= 9 and res["nobs"][row] == 23 - p
        aics = []
        for lag in range(10):
            idx = np.arange(11, 25) - 1
            z = y[row, idx] - y[row, idx - 1]
            cols = [np.ones(14), y[row, idx - 1]] + [y[row, idx - i] - y[row, idx - i - 1] for i in range(1, lag + 1)]
            x = np.column_stack(cols)
            coef, *_ = np.linalg.lstsq(x, z, rcond=None)
            ssr = ((z - x @ coef) ** 2).sum()
            aics.append(14 * math.log(ssr / 14) + 2 * (lag + 2))
        assert p == int(np.argmin(aics))
