"""Laws that must hold on the odd tables (NULLs, repeated rows, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from revcast import catalog
from revcast.plans import checks, evaluation, feed, forecasts, planning

MONTHS = [f"rev_2018_{m:02d}" for m in range(1, 13)]
SERIES = ["region", "bu", "master_account_id", "product"]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_series_keep_every_row(spark, odd):
    arrays = forecasts.series_arrays(spark, odd)
    assert arrays.agg(F.sum("source_rows")).first()[0] == catalog.read_table(spark, odd, "account_history").count()
    assert arrays.count() == arrays.select(*SERIES).distinct().count()


@pytest.mark.parametrize("name", ["forecast_allocate_holt", "forecast_allocate_hw_unclamped"])
def test_groups_add_up_to_their_goal(spark, odd, name):
    adjusted = getattr(planning, name)(spark, odd)
    totals = adjusted.groupBy("region", "bu").agg(F.sum(sum(F.col(m) for m in MONTHS)).alias("allocated"))
    goals = catalog.read_table(spark, odd, "revenue_goals")
    joined = totals.join(goals, ["region", "bu"], "inner").where(F.col("rev_2018_to_be_allocated").isNotNull())
    rows = joined.collect()
    assert rows
    nonzero = [r for r in rows if abs(r["allocated"]) > 0]
    assert nonzero
    for r in nonzero:
        assert r["allocated"] == pytest.approx(r["rev_2018_to_be_allocated"], rel=1e-9)
    series = forecasts.series_arrays(spark, odd).count()
    assert adjusted.count() == series


def test_reports_are_floored(spark, odd):
    report = planning.forecast_report_holt(spark, odd)
    assert report.where(" OR ".join(f"{m} < 0 OR {m} IS NULL" for m in MONTHS)).count() == 0


def test_shares_lie_in_unit_interval_and_sum_to_one(spark, odd):
    shares = forecasts.group_share(spark, odd)
    assert shares.where("share < 0 OR share > 1 + 1e-12").count() == 0
    sums = shares.groupBy("region", "bu").agg(F.sum("share").alias("s")).where("s > 0").collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_backtest_totals_add_the_series_errors(spark, odd):
    rmse = evaluation.backtest_series_rmse(spark, odd)
    totals = {r["method"]: r for r in evaluation.backtest_total_error(spark, odd).collect()}
    for r in rmse.groupBy("method").agg(F.sum("rmse").alias("t"), F.count("rmse").alias("n")).collect():
        assert totals[r["method"]]["total_error"] == pytest.approx(r["t"])
        assert totals[r["method"]]["series"] == r["n"]


def test_feed_upsert_batch_equals_stream(spark, odd):
    # Sums may differ in the last bits: partial sums merge in shuffle order.
    keys = ["master_account_id", "product_id", "bu_region_id", "month"]
    batch = {tuple(r[k] for k in keys): r["revenue"] for r in feed.postings_upsert(spark, odd).collect()}
    stream = {tuple(r[k] for k in keys): r["revenue"] for r in feed.postings_stream_upsert(spark, odd).collect()}
    assert batch.keys() == stream.keys()
    for k, v in batch.items():
        assert (v is None and stream[k] is None) or v == pytest.approx(stream[k], rel=1e-12, abs=1e-9)


def test_feed_series_round_trip(spark, odd):
    wide = feed.history_wide_from_postings(spark, odd)
    long = feed.monthly_series_from_postings(spark, odd)
    assert long.count() == 24 * wide.count()
    latest = feed.postings_latest(spark, odd)
    assert latest.count() == catalog.read_table(spark, odd, "revenue_postings").select("posting_id").distinct().count()


def test_allocation_check_reconciles(spark, odd):
    rows = forecasts.allocation_check(spark, odd).collect()
    goals = {(r["region"], r["bu"]): r["rev_2018_to_be_allocated"]
             for r in catalog.read_table(spark, odd, "revenue_goals").collect()}
    seen = {(r["region"], r["bu"]) for r in rows}
    assert set(goals) <= seen and len(seen) == len(rows)
    for r in rows:
        if r["status"] == "allocated":
            assert r["allocated"] == pytest.approx(r["goal"], rel=1e-9) and abs(r["gap"]) <= 1e-6 * abs(r["goal"])
        elif r["status"] == "no_series":
            assert r["series"] == 0 and r["allocated"] == 0.0
        else:
            assert r["allocated"] == 0.0


def test_region_error_adds_series_errors_and_picks_one_method(spark, odd):
    region = evaluation.backtest_region_error(spark, odd).collect()
    rmse = evaluation.backtest_series_rmse(spark, odd)
    sums = {(r["region"], r["method"]): r["t"] for r in rmse.groupBy("region", "method").agg(F.sum("rmse").alias("t")).collect()}
    for r in region:
        assert (r["total_error"] is None and sums[(r["region"], r["method"])] is None) or \
            r["total_error"] == pytest.approx(sums[(r["region"], r["method"])])
    best = {}
    for r in region:
        best.setdefault(r["region"], []).append(r["best"])
    assert all(sorted(v) == [False, True] for v in best.values())


def test_horizon_errors_add_up_to_series_errors(spark, odd):
    months = evaluation.backtest_horizon_error(spark, odd).collect()
    assert sorted({r["months_ahead"] for r in months}) == [1, 2, 3]
    per_method = {}
    for r in months:
        if r["series"]:
            per_method[r["method"]] = per_method.get(r["method"], 0.0) + r["series"] * r["rmse"] ** 2
    rmse = evaluation.backtest_series_rmse(spark, odd)
    series = {r["method"]: r["s"] for r in rmse.groupBy("method").agg(F.sum(3 * F.col("rmse") ** 2).alias("s")).collect()}
    assert per_method.keys() == series.keys()
    for method, total in series.items():
        assert per_method[method] == pytest.approx(total, rel=1e-9)


def test_feed_plan_meets_goals_and_is_floored(spark, odd):
    adjusted = feed.forecast_from_postings(spark, odd)
    assert adjusted.count() == feed.history_wide_from_postings(spark, odd).count()
    assert adjusted.where(" OR ".join(f"{m} < 0 OR {m} IS NULL" for m in MONTHS)).count() == 0
    totals = adjusted.groupBy("region", "bu").agg(F.sum(sum(F.col(m) for m in MONTHS)).alias("allocated"))
    goals = catalog.read_table(spark, odd, "revenue_goals").where(F.col("rev_2018_to_be_allocated").isNotNull())
    rows = [r for r in totals.join(goals, ["region", "bu"]).collect() if r["allocated"] > 0]
    assert rows
    for r in rows:
        assert r["allocated"] == pytest.approx(r["rev_2018_to_be_allocated"], rel=1e-9)


def test_preview_returns_ten_stored_rows(spark, odd):
    preview = checks.sql_preview(spark, odd)
    history = catalog.read_table(spark, odd, "account_history")
    assert preview.columns == history.columns
    assert preview.count() == min(10, history.count())
    assert preview.exceptAll(history).count() == 0
