"""Backtest error by account size, on a history the test builds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from revcast import catalog
from revcast.catalog import HISTORY_SCHEMA
from revcast.plans import evaluation


def _row(account, product, size, values):
    return ("R1", account, "Made-up Account", None, size, product, "B1", *[float(v) for v in values])


def _trend(start, step):
    return [start + step * t + (t % 7) for t in range(24)]


def test_series_take_their_rows_majority_size(spark, scratch_dir):
    rows = [
        # Two of three rows say Large: the series is Large.
        _row(1, "P1", "Small", _trend(100, 3)), _row(1, "P1", "Large", _trend(50, 1)), _row(1, "P1", "Large", _trend(10, 0)),
        # One Small, one Medium: the tie goes to the alphabetically first, Medium.
        _row(2, "P1", "Small", _trend(80, -1)), _row(2, "P1", "Medium", _trend(5, 2)),
        # No size on any row: Unknown.
        _row(3, "P2", None, _trend(20, 4)),
        # A NULL size does not vote against a single Small.
        _row(4, "P2", None, _trend(7, 1)), _row(4, "P2", "Small", _trend(9, 1)),
        # A NaN month leaves the series unscored, but still counted under no size.
        _row(5, "P2", "Enterprise", [math.nan] + _trend(1, 1)[1:]),
    ]
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(catalog.table_path(scratch_dir, "account_history"))
    out = evaluation.backtest_size_error(spark, scratch_dir).collect()
    got = {(r["account_size"], r["method"]): r for r in out}
    assert {s for s, _ in got} == {"Large", "Medium", "Unknown", "Small", "Enterprise"}
    assert {s: got[(s, "Holt-Linear")]["series"] for s, _ in got} == \
        {"Large": 1, "Medium": 1, "Unknown": 1, "Small": 1, "Enterprise": 0}
    assert got[("Enterprise", "Holt-Winters")]["total_error"] is None
    assert got[("Enterprise", "Holt-Linear")]["best"] and not got[("Enterprise", "Holt-Winters")]["best"]

    rmse = evaluation.backtest_series_rmse(spark, scratch_dir)
    per_account = {(r["master_account_id"], r["method"]): r["rmse"] for r in rmse.collect()}
    size_of = {1: "Large", 2: "Medium", 3: "Unknown", 4: "Small"}
    for (size, method), r in got.items():
        expected = [v for (a, m), v in per_account.items() if m == method and size_of.get(a) == size]
        if expected:
            assert r["total_error"] == pytest.approx(sum(expected))
            assert r["mean_error"] == pytest.approx(sum(expected) / len(expected))
    for size in size_of.values():
        hl, hw = got[(size, "Holt-Linear")], got[(size, "Holt-Winters")]
        assert hw["best"] == (hw["total_error"] < hl["total_error"]) and hl["best"] != hw["best"]


def test_size_totals_add_the_series_errors(spark, data_dir):
    odd = f"{data_dir}/odd"
    by_size = evaluation.backtest_size_error(spark, odd)
    totals = {r["method"]: r["t"] for r in by_size.groupBy("method").agg(F.sum("total_error").alias("t")).collect()}
    whole = {r["method"]: r["total_error"] for r in evaluation.backtest_total_error(spark, odd).collect()}
    assert totals.keys() == whole.keys()
    for method, total in whole.items():
        assert totals[method] == pytest.approx(total)
