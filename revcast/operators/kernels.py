"""NumPy kernels for the per-series models.

Every recursion here is written once, over "values" that may be plain
numbers, arrays of series (one row per series, one column per parameter
set) or coefficient vectors. Run on unit vectors, the same code yields the
exact linear map from a series to its states, errors and forecasts, which the
Spark side turns into plain column arithmetic.

The module imports only NumPy, pandas and ``math``: Spark ships it by value
to the Python workers that run the batch kernels.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd

# ---------------------------------------------------------------------------
# Recursions

def holt_pass(ys, level, trend, alpha, beta):
    """Holt's linear method over ``ys``; returns final level, trend and one-step errors.

    l[t] = alpha*y[t] + (1-alpha)*(l[t-1]+b[t-1])
    b[t] = beta*(l[t]-l[t-1]) + (1-beta)*b[t-1]
    e[t] = y[t] - (l[t-1]+b[t-1])
    """
    errors = []
    for y in ys:
        pred = level + trend
        errors.append(y - pred)
        new_level = alpha * y + (1 - alpha) * pred
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return level, trend, errors


def holt_winters_pass(ys, level, trend, season, alpha, beta, gamma, keep_errors=True):
    """Additive-trend, additive-season smoothing over ``ys``.

    ``season`` lists the last m seasonal states, oldest (s[t-m]) first.
    e[t] = y[t] - (l[t-1] + b[t-1] + s[t-m])
    l[t] = alpha*(y[t]-s[t-m]) + (1-alpha)*(l[t-1]+b[t-1])
    b[t] = beta*(l[t]-l[t-1]) + (1-beta)*b[t-1]
    s[t] = gamma*(y[t]-l[t-1]-b[t-1]) + (1-gamma)*s[t-m]
    Returns final level, trend, season (last m, oldest first) and the errors,
    or with ``keep_errors=False`` their sum of squares (accumulated in order,
    so a batch never holds every step's errors at once).
    """
    season = list(season)
    errors = [] if keep_errors else 0.0
    for y in ys:
        s_old = season[0]
        base = level + trend
        e = y - (base + s_old)
        if keep_errors:
            errors.append(e)
        else:
            errors = errors + e * e
        new_level = alpha * (y - s_old) + (1 - alpha) * base
        new_trend = beta * (new_level - level) + (1 - beta) * trend
        new_season = gamma * (y - level - trend) + (1 - gamma) * s_old
        season = season[1:] + [new_season]
        level, trend = new_level, new_trend
    return level, trend, season, errors


def holt_winters_forecast(level, trend, season, horizon):
    """forecast[h] = l[n] + h*b[n] + s[n-m+1+((h-1) mod m)], h = 1..horizon."""
    m = len(season)
    return [level + h * trend + season[(h - 1) % m] for h in range(1, horizon + 1)]


def holt_winters_simple_start(ys, m):
    """l[0] = mean(y[1..m]), b[0] = (mean(y[m+1..2m]) - l[0]) / m, s[i-m] = y[i] - l[0]."""
    level = sum(ys[:m]) / m
    trend = (sum(ys[m:2 * m]) / m - level) / m
    season = [ys[i] - level for i in range(m)]
    return level, trend, season


# ---------------------------------------------------------------------------
# Linear maps

def holt_linear_map(n, alpha, beta, start="estimated"):
    """Weights of Holt's states as linear functions of a length-``n`` series.

    ``start="estimated"`` picks (l[0], b[0]) by least squares on the one-step
    errors, which are affine in that pair, so the solution is a fixed 2 x n
    matrix. ``start="simple"`` uses l[0] = y[1], b[0] = y[2] - y[1].
    Returns a dict of weight arrays: level0, trend0, level, trend (each n) and
    residual (n x n: one-step errors).
    """
    if n < 2:
        raise ValueError("Holt's method needs at least two observations")
    basis = np.eye(n + 2)
    level, trend, errors = holt_pass([basis[t] for t in range(n)], basis[n], basis[n + 1], alpha, beta)
    err = np.array(errors)
    err_y, err_x = err[:, :n], err[:, n:]
    if start == "estimated":
        start_map = -np.linalg.pinv(err_x) @ err_y
    elif start == "simple":
        start_map = np.zeros((2, n))
        start_map[0, 0] = 1.0
        start_map[1, 0], start_map[1, 1] = -1.0, 1.0
    else:
        raise ValueError(f"unknown start {start!r}; use 'estimated' or 'simple'")

    def on_series(v):
        return v[:n] + v[n:] @ start_map

    return {
        "level0": start_map[0], "trend0": start_map[1],
        "level": on_series(level), "trend": on_series(trend),
        "residual": err_y + err_x @ start_map,
    }


def holt_winters_linear_map(n, m, alpha, beta, gamma, horizon):
    """Weights of fixed-weight Holt-Winters (simple start) as linear maps of the series."""
    if n < 2 * m:
        raise ValueError(f"Holt-Winters with period {m} needs at least {2 * m} observations")
    basis = np.eye(n)
    ys = [basis[t] for t in range(n)]
    level, trend, season = holt_winters_simple_start(ys, m)
    level, trend, season, errors = holt_winters_pass(ys, level, trend, season, alpha, beta, gamma)
    return {
        "forecast": np.array(holt_winters_forecast(level, trend, season, horizon)),
        "residual": np.array(errors),
        "level": level, "trend": trend,
    }


def _free_start_maps(n, m, alpha, beta, gamma, horizon):
    """Holt-Winters with a free start: least-squares start map and residual map.

    The start x0 = (l[0], b[0], s[1-m..0]) is chosen by least squares over the
    one-step errors; the seasonal starts are constrained to sum to zero, which
    removes the one direction (level up, seasons down) that leaves every
    prediction unchanged.
    """
    k = 2 + m
    basis = np.eye(n + k)
    ys = [basis[t] for t in range(n)]
    season = [basis[n + 2 + i] for i in range(m)]
    _, _, _, errors = holt_winters_pass(ys, basis[n], basis[n + 1], season, alpha, beta, gamma)
    err = np.array(errors)
    err_y, err_x = err[:, :n], err[:, n:]
    # x0 = C z with z free (k-1 values): seasons s[1-m..-1] free, s[0] = -sum(others).
    c = np.zeros((k, k - 1))
    c[0, 0] = c[1, 1] = 1.0
    for i in range(m - 1):
        c[2 + i, 2 + i] = 1.0
    c[k - 1, 2:] = -1.0
    reduced = err_x @ c
    start_map = c @ (-np.linalg.pinv(reduced) @ err_y)
    return start_map, err_y + err_x @ start_map


# ---------------------------------------------------------------------------
# Parameter grids

#: Holt-Winters search grid: smoothing weights tried for level, trend and season.
HW_ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)
HW_BETAS = (0.01, 0.1, 0.3)
HW_GAMMAS = (0.01, 0.1, 0.3, 0.5)


def smoothing_grid(alphas=HW_ALPHAS, betas=HW_BETAS, gammas=HW_GAMMAS, tol=1e-12):
    """Grid points with beta <= alpha and gamma <= 1 - alpha, in ascending order."""
    points = [(a, b, g) for a, b, g in product(sorted(alphas), sorted(betas), sorted(gammas))
              if b <= a + tol and g <= 1 - a + tol]
    return np.array(points, dtype=float)


def round_significant(x, digits=10):
    """Round to ``digits`` significant digits (0, NaN and inf unchanged)."""
    x = np.asarray(x, dtype=float)
    out = x.copy()
    nz = np.isfinite(x) & (x != 0)
    if nz.any():
        exponent = np.floor(np.log10(np.abs(x[nz])))
        scale = 10.0 ** (digits - 1 - exponent)
        out[nz] = np.rint(x[nz] * scale) / scale
    return out


# ---------------------------------------------------------------------------
# Batch kernels (NumPy, vectorised across the series of one Arrow batch)

def grid_fit(values, m, grid, horizon, digits=10):
    """Choose (alpha, beta, gamma) per series from ``grid`` by simple-start SSE.

    ``values`` is (N, n). Rows containing NaN give NaN results. SSE values
    equal to ``digits`` significant digits tie; ties go to the earliest grid
    point, which is the smallest (alpha, beta, gamma).
    Returns alpha, beta, gamma, sse (N,) and forecast (N, horizon).
    """
    y = np.asarray(values, dtype=float)
    count, n = y.shape
    valid = np.isfinite(y).all(axis=1)
    y = np.where(valid[:, None], y, 0.0)
    a, b, g = grid[:, 0], grid[:, 1], grid[:, 2]
    ones = np.ones((1, len(grid)))
    cols = [y[:, t:t + 1] for t in range(n)]
    level, trend, season = holt_winters_simple_start(cols, m)
    level, trend, season, sse = holt_winters_pass(
        cols, level * ones, trend * ones, [s * ones for s in season], a, b, g, keep_errors=False)
    sse = np.broadcast_to(sse, (count, len(grid)))
    # What rounding leaves of an exact fit counts as 0, whatever the series' scale.
    exact = sse <= 1e-20 * np.einsum("ij,ij->i", y, y)[:, None]
    best = np.argmin(np.where(exact, 0.0, round_significant(sse, digits)), axis=1)
    rows = np.arange(count)
    fc = np.stack(holt_winters_forecast(level[rows, best], trend[rows, best],
                                        [s[rows, best] for s in season], horizon), axis=1)
    out = {"alpha": a[best], "beta": b[best], "gamma": g[best], "sse": sse[rows, best], "forecast": fc}
    for k in out:
        out[k] = np.where(valid if out[k].ndim == 1 else valid[:, None], out[k], np.nan)
    return out


#: Weight lattice the free-start fit searches, on top of the grid above.
OPT_ALPHAS = tuple(i / 10 for i in range(11))
OPT_BETAS = (0.0, 0.01, 0.05, 0.1, 0.2, 0.3)
OPT_GAMMAS = (0.0, 0.01, 0.05, 0.1, 0.2, 0.3, 0.5)


def optimised_candidates(n, m, horizon):
    """Candidate weights with their least-squares start and residual maps."""
    lattice = [tuple(p) for p in smoothing_grid()] + list(product(OPT_ALPHAS, OPT_BETAS, OPT_GAMMAS))
    seen, params, starts, residuals = set(), [], [], []
    for p in lattice:
        key = tuple(round(v, 12) for v in p)
        if key in seen:
            continue
        seen.add(key)
        start_map, residual = _free_start_maps(n, m, *p, horizon)
        params.append(p)
        starts.append(start_map)
        residuals.append(residual)
    return np.array(params), np.array(starts), np.array(residuals)


def _free_start_maps_batch(n, m, params):
    """``_free_start_maps`` for many weight triples at once: (P, 2+m, n) starts, (P, n, n) residuals."""
    count = len(params)
    k = 2 + m
    basis = np.eye(n + k)
    a, b, g = params[:, 0:1], params[:, 1:2], params[:, 2:3]

    def row(i):
        return np.broadcast_to(basis[i], (count, n + k))

    _, _, _, errors = holt_winters_pass([row(t) for t in range(n)], row(n), row(n + 1),
                                        [row(n + 2 + i) for i in range(m)], a, b, g)
    err = np.stack(errors, axis=1)
    err_y, err_x = err[:, :, :n], err[:, :, n:]
    c = np.zeros((k, k - 1))
    c[0, 0] = c[1, 1] = 1.0
    for i in range(m - 1):
        c[2 + i, 2 + i] = 1.0
    c[k - 1, 2:] = -1.0
    reduced = err_x @ c                                        # (P, n, k-1)
    gram = np.swapaxes(reduced, 1, 2) @ reduced
    ridge = 1e-12 * np.trace(gram, axis1=1, axis2=2)[:, None, None] * np.eye(k - 1)
    coef = np.linalg.solve(gram + ridge, np.swapaxes(reduced, 1, 2) @ err_y)
    start = c @ (-coef)
    return start, err_y + err_x @ start


def refine_weights(y, params, sse, m, steps=(0.05, 0.025, 0.0125, 0.00625), chunk=256):
    """Pattern search over (alpha, beta, gamma) in [0, 1], the start re-solved by least
    squares at every trial point. Moves only on strict improvement, so the SSE never rises."""
    params, sse = params.copy(), sse.copy()
    n = y.shape[1]
    moves = np.array([[s * d if j == i else 0.0 for j in range(3)] for i in range(3) for d in (1, -1) for s in (1,)])
    for step in steps:
        for lo in range(0, len(y), chunk):
            rows = slice(lo, lo + chunk)
            cand = np.clip(params[rows, None, :] + step * moves[None, :, :], 0.0, 1.0)   # (c, 6, 3)
            flat = cand.reshape(-1, 3)
            _, residual = _free_start_maps_batch(n, m, flat)
            yy = np.repeat(y[rows], len(moves), axis=0)
            err = np.einsum("pij,pj->pi", residual, yy)
            trial = np.einsum("pi,pi->p", err, err).reshape(-1, len(moves))
            best = np.argmin(trial, axis=1)
            val = trial[np.arange(len(best)), best]
            better = val < sse[rows]
            idx = np.arange(lo, min(lo + chunk, len(y)))[better]
            params[idx] = cand[better, best[better]]
            sse[idx] = val[better]
    return params


def optimised_fit(values, m, horizon, candidates, chunk=32, refine=True):
    """Free-start Holt-Winters: the best weights over the candidates, then a pattern
    search from there; the start is least squares for the chosen weights.

    The returned SSE and forecast are recomputed by running the recursion from
    the chosen start, so they are consistent with the reported parameters.
    """
    params, starts, residuals = candidates
    y = np.asarray(values, dtype=float)
    count, n = y.shape
    valid = np.isfinite(y).all(axis=1)
    y = np.where(valid[:, None], y, 0.0)
    best_sse = np.full(count, np.inf)
    best = np.zeros(count, dtype=int)
    for lo in range(0, len(params), chunk):
        block = residuals[lo:lo + chunk]                      # (c, n, n)
        err = np.einsum("kij,sj->ski", block, y)              # (N, c, n)
        sse = np.einsum("ski,ski->sk", err, err)
        idx = np.argmin(sse, axis=1)
        val = sse[np.arange(count), idx]
        better = val < best_sse
        best_sse = np.where(better, val, best_sse)
        best = np.where(better, lo + idx, best)
    chosen = params[best]
    x0 = np.einsum("sij,sj->si", starts[best], y)              # (N, 2+m)
    if refine and count:
        refined = refine_weights(y, chosen, best_sse, m)
        moved = np.any(refined != chosen, axis=1)
        if moved.any():
            new_start, _ = _free_start_maps_batch(n, m, refined[moved])
            x0[moved] = np.einsum("sij,sj->si", new_start, y[moved])
        chosen = refined
    a, b, g = chosen[:, 0], chosen[:, 1], chosen[:, 2]
    cols = [y[:, t] for t in range(n)]
    season0 = [x0[:, 2 + i] for i in range(m)]
    level, trend, season, sse = holt_winters_pass(cols, x0[:, 0], x0[:, 1], season0, a, b, g, keep_errors=False)
    fc = np.stack(holt_winters_forecast(level, trend, season, horizon), axis=1)
    out = {"alpha": a, "beta": b, "gamma": g, "level0": x0[:, 0], "trend0": x0[:, 1],
           "season0": x0[:, 2:], "sse": np.asarray(sse, dtype=float) * np.ones(count), "forecast": fc}
    for k in out:
        out[k] = np.where(valid if out[k].ndim == 1 else valid[:, None], out[k], np.nan)
    return out


def _normal_cdf(x):
    return np.array([0.5 * math.erfc(-v / math.sqrt(2.0)) for v in np.ravel(x)]).reshape(np.shape(x))


def mackinnon_pvalue(tau):
    """Approximate p-value of the Dickey-Fuller statistic (constant, no trend)."""
    tau = np.asarray(tau, dtype=float)
    low = 2.1659 + 1.4412 * tau + 0.038269 * tau ** 2
    high = 1.7339 + 0.93202 * tau - 0.12745 * tau ** 2 - 0.010368 * tau ** 3
    p = _normal_cdf(np.where(tau <= -1.61, low, high))
    p = np.where(tau < -18.83, 0.0, p)
    p = np.where(tau > 2.74, 1.0, p)
    return np.where(np.isfinite(tau), p, np.nan)


def _adf_design(y, p, first):
    """Regression of d[t] on 1, y[t-1], d[t-1..t-p] for t = first..n (1-based)."""
    n = y.shape[1]
    idx = np.arange(first, n + 1) - 1                # 0-based position of y[t]
    target = y[:, idx] - y[:, idx - 1]
    cols = [np.ones_like(target), y[:, idx - 1]]
    for i in range(1, p + 1):
        cols.append(y[:, idx - i] - y[:, idx - i - 1])
    return np.stack(cols, axis=2), target


def _ols(x, z):
    pinv = np.linalg.pinv(x)                         # (N, k, T)
    coef = np.einsum("nkt,nt->nk", pinv, z)
    resid = z - np.einsum("ntk,nk->nt", x, coef)
    return coef, np.einsum("nt,nt->n", resid, resid), pinv


def _full_rank(x, tol=1e-9):
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    norms = np.where(norms == 0, 1.0, norms)
    s = np.linalg.svd(x / norms, compute_uv=False)
    return s[:, -1] > tol * s[:, 0]


def adf_test(values, max_lag=None):
    """Augmented Dickey-Fuller test per series, lag order chosen by AIC.

    Every p in 0..max_lag is fitted on the common sample t = max_lag+2..n and
    scored by AIC = nobs*ln(SSR/nobs) + 2(p+2) (ties to the smaller p); the
    chosen p is refitted on t = p+2..n. Returns tau, pvalue, lags, nobs;
    constant, singular or exactly fitted series give NaN.
    """
    y = np.asarray(values, dtype=float)
    count, n = y.shape
    if max_lag is None:
        max_lag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    valid = np.isfinite(y).all(axis=1)
    y = np.where(valid[:, None], y, 0.0)
    first = max_lag + 2
    aics = []
    with np.errstate(divide="ignore", invalid="ignore"):
        for p in range(max_lag + 1):
            x, z = _adf_design(y, p, first)
            _, ssr, _ = _ols(x, z)
            nobs = z.shape[1]
            ssr = np.where(ssr <= 1e-20 * np.einsum("ij,ij->i", y, y), 0.0, ssr)  # an exact fit, but for rounding
            aics.append(nobs * np.log(ssr / nobs) + 2 * (p + 2))
        aic = np.stack(aics, axis=1)
        aic = np.where(np.isnan(aic), np.inf, aic)
        lags = np.argmin(aic, axis=1)
        tau = np.full(count, np.nan)
        nobs_out = np.zeros(count, dtype=int)
        for p in np.unique(lags):
            rows = np.where(lags == p)[0]
            x, z = _adf_design(y[rows], int(p), int(p) + 2)
            coef, ssr, pinv = _ols(x, z)
            nobs, k = z.shape[1], x.shape[2]
            exact = ssr <= 1e-20 * np.einsum("ij,ij->i", y[rows], y[rows])
            ok = _full_rank(x) & ~exact
            sigma2 = ssr / (nobs - k)
            se = np.sqrt(sigma2 * np.einsum("nt,nt->n", pinv[:, 1, :], pinv[:, 1, :]))
            tau[rows] = np.where(ok & (se > 0), coef[:, 1] / se, np.nan)
            nobs_out[rows] = nobs
    tau = np.where(valid, tau, np.nan)
    ok = np.isfinite(tau)
    return {"tau": tau, "pvalue": mackinnon_pvalue(tau),
            "lags": np.where(ok, lags, -1), "nobs": np.where(ok, nobs_out, -1)}


# ---------------------------------------------------------------------------
# mapInPandas adapters

def _matrix(pdf, month_cols):
    return pdf[list(month_cols)].to_numpy(dtype=float, na_value=np.nan)


def _nullable(arr):
    return pd.Series(arr).astype(object).where(~pd.isna(arr), None)


def _array_column(mat, valid):
    return [list(map(float, row)) if ok else None for row, ok in zip(mat, valid)]


def grid_fit_batches(key_cols, month_cols, m, grid, horizon):
    """mapInPandas function: keys + months -> keys + alpha, beta, gamma, sse, forecast."""
    def run(batches):
        for pdf in batches:
            res = grid_fit(_matrix(pdf, month_cols), m, grid, horizon)
            out = pdf[list(key_cols)].reset_index(drop=True)
            valid = np.isfinite(res["sse"])
            for name in ("alpha", "beta", "gamma", "sse"):
                out[name] = _nullable(res[name])
            out["forecast"] = _array_column(res["forecast"], valid)
            yield out
    return run


def optimised_fit_batches(key_cols, month_cols, m, horizon, candidates=None):
    """mapInPandas function for the free-start Holt-Winters fit.

    ``candidates`` (from ``optimised_candidates``) are best built once where
    the plan is made and shipped with the function; otherwise each task
    builds them."""
    def run(batches):
        cands = candidates
        for pdf in batches:
            if cands is None:
                cands = optimised_candidates(len(month_cols), m, horizon)
            res = optimised_fit(_matrix(pdf, month_cols), m, horizon, cands)
            out = pdf[list(key_cols)].reset_index(drop=True)
            valid = np.isfinite(res["sse"])
            for name in ("alpha", "beta", "gamma", "level0", "trend0", "sse"):
                out[name] = _nullable(res[name])
            out["season0"] = _array_column(res["season0"], valid)
            out["forecast"] = _array_column(res["forecast"], valid)
            yield out
    return run


def dickey_fuller_batches(key_cols, month_cols):
    """mapInPandas function: keys + months -> keys + tau and nobs of the test without lagged differences."""
    def run(batches):
        for pdf in batches:
            values = _matrix(pdf, month_cols)
            out = pdf[list(key_cols)].reset_index(drop=True)
            out["tau"] = _nullable(adf_test(values, max_lag=0)["tau"])
            out["nobs"] = pd.array(np.full(len(pdf), len(month_cols) - 1), dtype="Int32")
            out.loc[~np.isfinite(values).all(axis=1), "nobs"] = pd.NA
            yield out
    return run


def backtest_batches(carry, month_cols, test_months, period, grid, holt_train):
    """mapInPandas function: carry + months -> carry + valid, hl_1.. and hw_1.., both methods' predictions
    of the last ``test_months``; NULL for series with a NULL or NaN month."""
    def run(batches):
        steps = np.arange(1, test_months + 1)
        for pdf in batches:
            y = _matrix(pdf, month_cols)
            valid = np.isfinite(y).all(axis=1)
            train = np.where(valid[:, None], y, 0.0)[:, : y.shape[1] - test_months]
            predicted = {"hl": (train @ holt_train["level"])[:, None] + steps * (train @ holt_train["trend"])[:, None],
                         "hw": grid_fit(train, period, grid, test_months)["forecast"]}
            out = pdf[list(carry)].reset_index(drop=True)
            out["valid"] = valid
            for name, values in predicted.items():
                for h in range(test_months):
                    out[f"{name}_{h + 1}"] = _nullable(np.where(valid, values[:, h], np.nan))
            yield out
    return run


def adf_batches(key_cols, month_cols, max_lag=None):
    """mapInPandas function: keys + months -> keys + tau, pvalue, lags, nobs."""
    def run(batches):
        for pdf in batches:
            res = adf_test(_matrix(pdf, month_cols), max_lag)
            out = pdf[list(key_cols)].reset_index(drop=True)
            out["tau"] = _nullable(res["tau"])
            out["pvalue"] = _nullable(res["pvalue"])
            out["lags"] = pd.array(np.where(res["lags"] >= 0, res["lags"], 0), dtype="Int32")
            out["nobs"] = pd.array(np.where(res["nobs"] >= 0, res["nobs"], 0), dtype="Int32")
            out.loc[res["lags"] < 0, ["lags", "nobs"]] = pd.NA
            yield out
    return run


def best_method(values, test_months, period_backtest, period_forecast, horizon, grid,
                holt_train, holt_full):
    """Per series: backtest both methods on the last ``test_months``, keep the
    one with the lower RMSE (Holt-Winters only when strictly lower), and
    forecast ``horizon`` months with it on the full series, floored at 0.

    ``holt_train`` and ``holt_full`` are ``holt_linear_map`` results for the
    training and the full length. Rows with NaN get Holt-Linear and zeros.
    """
    y = np.asarray(values, dtype=float)
    count, n = y.shape
    valid = np.isfinite(y).all(axis=1)
    y = np.where(valid[:, None], y, 0.0)
    train, test = y[:, : n - test_months], y[:, n - test_months:]
    steps = np.arange(1, test_months + 1)
    holt_pred = (train @ holt_train["level"])[:, None] + steps * (train @ holt_train["trend"])[:, None]
    hw_pred = grid_fit(train, period_backtest, grid, test_months)["forecast"]
    rmse_holt = np.sqrt(np.mean((test - holt_pred) ** 2, axis=1))
    rmse_hw = np.sqrt(np.mean((test - hw_pred) ** 2, axis=1))
    use_hw = valid & (rmse_hw < rmse_holt)
    h = np.arange(1, horizon + 1)
    holt_fc = (y @ holt_full["level"])[:, None] + h * (y @ holt_full["trend"])[:, None]
    fc = holt_fc
    if use_hw.any():
        rows = np.where(use_hw)[0]
        fc = fc.copy()
        fc[rows] = grid_fit(y[rows], period_forecast, grid, horizon)["forecast"]
    fc = np.where(valid[:, None], np.maximum(fc, 0.0), 0.0)
    fc = np.where((y == 0).all(axis=1)[:, None], 0.0, fc)
    return np.where(use_hw, "Holt-Winters", "Holt-Linear"), fc


def best_method_batches(carry, month_cols, test_months, period_backtest, period_forecast, horizon,
                        grid, holt_train, holt_full):
    """mapInPandas function: carry + months -> carry + method + f1..fH."""
    def run(batches):
        for pdf in batches:
            method, fc = best_method(_matrix(pdf, month_cols), test_months, period_backtest,
                                     period_forecast, horizon, grid, holt_train, holt_full)
            out = pdf[list(carry)].reset_index(drop=True)
            out["method"] = method
            for i in range(horizon):
                out[f"f{i + 1}"] = fc[:, i]
            yield out
    return run
