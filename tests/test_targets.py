"""Published targets, the mid-year replan, scenarios, tuned weights and the laws they keep."""

import math
import os
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from revcast import catalog
from revcast.catalog import GOALS_SCHEMA, SERIES_KEYS
from revcast.operators import kernels
from revcast.plans import evaluation, inputs, planning, targets
from tests.helpers import history_rows

DIMS = {"dim_product": ([(1, "P"), (2, "Q"), (5, "P")], "product_id bigint, product_name string"),
        "dim_bu": ([(1, "B"), (2, "C")], "bu_id bigint, bu_name string"),
        "dim_region": ([(1, "R"), (2, "S")], "region_id bigint, region_name string"),
        "dim_bu_region": ([(7, 1, 1), (8, 2, 1)], "bu_region_id bigint, bu_id bigint, region_id bigint")}


@pytest.fixture()
def dims(spark):
    return {name: spark.createDataFrame(*table) for name, table in DIMS.items()}


def test_published_targets_add_up_and_replace_an_earlier_plan(spark, dims, scratch_dir):
    steady = lambda x: [x] * 24
    history = history_rows(spark, [
        (" r", "b", 1, "p ", steady(10.0)), ("R", "B", 1, "Q", steady(30.0)), ("R", "B", 2, "P", steady(60.0)),
        ("S", "C", 3, "P", steady(5.0)), ("R", "nowhere", 4, "P", steady(5.0))])
    goals = spark.createDataFrame([("R", "B", 1200.0), ("S", "C", 240.0)], GOALS_SCHEMA)
    table = f"{scratch_dir}/targets"
    earlier = spark.createDataFrame([(9, 9, 9, 1.0, date(2018, 1, 1)), (9, 9, 9, 1.0, date(2017, 1, 1))], targets.TARGET_SCHEMA)
    earlier.write.partitionBy("month").parquet(table)
    for run in ("first", "second"):
        rows = targets.publish(spark, history, goals, dims, f"{scratch_dir}/{run}", table).collect()
        year = [r for r in rows if r.month.year == 2018]
        assert len(year) == 36 and [r.master_account_id for r in rows if r.month.year == 2017] == [9]
        totals = defaultdict(float)
        for r in year:
            totals[r.master_account_id, r.product_id, r.bu_region_id] += r.target
        assert totals == pytest.approx({(1, 1, 7): 120.0, (1, 2, 7): 360.0, (2, 1, 7): 720.0})
        without_id = spark.read.parquet(f"{scratch_dir}/{run}/without_id").collect()
        assert [(r.region, r.outcome, round(sum(r[4:16]), 6)) for r in without_id] == [("S", "bu_region", 240.0)]
        assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/{run}/history_aside").collect()] == ["bu"]


def test_midyear_targets_and_bookings_make_up_the_goal(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = targets.midyear_replan(spark, tables).collect()
    assert len(rows) == inputs.history_series(spark, tables).frame.count()
    panel = inputs.history_series(spark, tables).slice_months(0, 18)
    series = {tuple(r[k] for k in SERIES_KEYS): np.array([r[c] for c in panel.month_cols], float) for r in panel.frame.collect()}
    clean = lambda x: float(np.nan_to_num(x).sum())
    forecasts, groups = {}, defaultdict(lambda: [0.0, 0.0, 0.0])
    history = inputs.history_rows(spark, tables)[0].collect()
    for r in history:  # sums over the rows themselves, where a missing cell hides no other row's
        values = np.array(r[4:], float)
        groups[r.region, r.bu][0] += 1.2 * clean(values[:12]) - clean(values[12:18])
    lin = kernels.holt_linear_map(18, 0.3, 0.1)
    for key, y in series.items():
        fit = [max(0.0, lin["level"] @ y + h * (lin["trend"] @ y)) for h in range(1, 7)]
        forecasts[key] = fit if not np.isnan(y).any() and y.any() else [0.0] * 6
        groups[key[:2]][1] += sum(forecasts[key])
    for r in rows:
        key = tuple(r[k] for k in SERIES_KEYS)
        left, total, _ = groups[key[:2]]
        wanted = [f * max(left, 0.0) / total if total else 0.0 for f in forecasts[key]]
        assert list(r[5:]) == pytest.approx(wanted, rel=1e-6, abs=1e-4)


def test_scenarios_equal_the_planning_runs(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = {r.master_account_id: r for r in targets.scenario_comparison(spark, tables).collect()}
    runs = {"holt": planning.forecast_allocate_holt, "holt_unclamped": planning.forecast_allocate_holt_unclamped,
            "hw": planning.forecast_allocate_hw, "hw_unclamped": planning.forecast_allocate_hw_unclamped}
    for name, run in runs.items():
        totals = defaultdict(float)
        for r in run(spark, tables).collect():
            totals[r.master_account_id] += sum(r[len(SERIES_KEYS):])
        assert {k: r[name] for k, r in rows.items()} == pytest.approx(totals, rel=1e-6, abs=1e-4)
    for r in rows.values():
        spread = max(r[1:5]) - min(r[1:5])
        assert r.spread == pytest.approx(spread if spread >= 0.01 else 0.0)


def test_tuned_weights_agree_with_the_backtest(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = evaluation.tune_holt_weights(spark, tables).collect()
    assert len(rows) == 3 * 81 and {r.cutoff for r in rows} == {date(2017, m, 1) for m in (3, 6, 9)}
    known = next(r for r in evaluation.backtest_total_error(spark, tables).collect() if r.method == "Holt-Linear")
    same = next(r for r in rows if (r.cutoff, float(r.alpha), float(r.beta)) == (date(2017, 9, 1), 0.3, 0.1))
    assert same.series == known.series and math.isclose(same.total_error, known.total_error, rel_tol=1e-9)
    for cutoff in {r.cutoff for r in rows}:
        mine = [r for r in rows if r.cutoff == cutoff]
        assert [r for r in mine if r.best] == [min(mine, key=lambda r: (r.total_error, r.alpha, r.beta))]
