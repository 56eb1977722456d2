"""Error bounds of the approximate queries against exact answers (sf0.01)."""

import math
import os

from pyspark.sql import functions as F

from revcast import catalog
from revcast.plans import evaluation, feed


def rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_distinct_accounts_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {(r["region"], r["bu"], r["month"]): r["accounts"] for r in feed.approx_distinct_accounts(spark, root).collect()}
    postings = catalog.read_table(spark, root, "revenue_postings")
    exact = {(r["region"], r["bu"], r["month"]): r["n"] for r in postings.groupBy(
        "region", "bu", F.trunc("posting_date", "MM").alias("month")).agg(
        F.countDistinct("master_account_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 10:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_posting_quantiles_within_rank_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    latest = feed.postings_latest(spark, root).collect()
    by_bu = {}
    for r in latest:
        if r["revenue"] is not None:
            by_bu.setdefault(r["bu"], []).append(r["revenue"])
    for r in feed.approx_posting_quantiles(spark, root).collect():
        values = by_bu.get(r["bu"], [])
        assert r["n"] == len(values)
        if values:
            assert rank_ok(values, r["p50"], 0.5) and rank_ok(values, r["p90"], 0.9)


def test_rmse_quantiles_within_rank_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rmse = {}
    for r in evaluation.backtest_series_rmse(spark, root).collect():
        if r["rmse"] is not None:
            rmse.setdefault(r["method"], []).append(r["rmse"])
    for r in evaluation.approx_rmse_quantiles(spark, root).collect():
        values = rmse[r["method"]]
        assert r["n"] == len(values)
        assert rank_ok(values, r["p50"], 0.5) and rank_ok(values, r["p90"], 0.9) and rank_ok(values, r["p99"], 0.99)
