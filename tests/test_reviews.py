"""Plan reviews, forecast ranges, CSV reports and the cleaned history, against independent SQL and small tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from revcast import catalog, session
from revcast.plans import checks, feed, forecasts, planning, reviews
from tests.helpers import history_rows, panel_of

KEYS = list(catalog.SERIES_KEYS)


def test_account_plan_adds_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = reviews.account_plan(spark, root)
    targets = planning.forecast_allocate_holt(spark, root)
    handed_out = targets.select(F.sum(sum(F.col(c) for c in targets.columns[4:]))).first()[0]
    total, series, accounts = plan.select(F.sum("target_2018"), F.sum("series"), F.count("*")).first()
    assert total == pytest.approx(handed_out) and series == targets.count()
    history = catalog.read_table(spark, root, "account_history")
    assert accounts == history.select("master_account_id").distinct().count()


def test_allocation_backtest_on_known_growth(spark, scratch_dir):
    # Both series grow by straight lines, so Holt foresees 2017 exactly; last year's shares don't.
    rows = [("R", "B", 1, "P", [100 + 10 * t for t in range(24)]), ("R", "B", 2, "P", [500] * 24),
            (None, "B", 3, "P", [None] * 12 + [5] * 12)]
    history_rows(spark, rows).write.parquet(catalog.table_path(scratch_dir, "account_history"))
    got = {r.region: r for r in reviews.allocation_backtest(spark, scratch_dir).collect()}
    assert got["R"].series == 2 and got["R"].plan_error == pytest.approx(0, abs=1e-6)
    assert got["R"].baseline_error > 100
    assert got[None].revenue_2017 == 60 and got[None].plan_error == 60 and got[None].baseline_error == 60


def test_plan_revision(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    late = reviews.plan_revision(spark, root, "2100-01-01 00:00:00Z")
    assert late.where("not old_target <=> new_target").count() == 0
    now = reviews.plan_revision(spark, root)
    assert now.where("new_target is null").count() == 0 and now.where("not old_target <=> new_target").count() > 0
    assert now.count() == feed.forecast_from_postings(spark, root).count()


def test_plan_revision_equals_two_plans(spark, scratch_dir, monkeypatch):
    # Made-up feed: a correction that moves a posting to another series, one of the amount, a late posting, missing names.
    day = lambda y, m: datetime(y, m, 9, tzinfo=timezone.utc)
    rows = [(100 * k + m, k, "R", "B", "P", date(2016 + m // 12, m % 12 + 1, 3), float(k * 50 + m), day(2017, 6))
            for k in (1, 2, 3) for m in range(24)]
    rows += [(100, 1, "R", "B", "moved", date(2016, 1, 3), 70.0, day(2018, 2)), (205, 2, "R", "B", "P", date(2016, 6, 3), 9.0, day(2018, 3)),
             (900, 4, "R", None, "late", date(2017, 12, 3), 5.0, day(2018, 4)), (100, 1, "R", "B", "P", date(2016, 1, 3), 50.0, day(2017, 6))]
    rows += [(1000 + m, 5, "R", "B", "gone", date(2017, m, 3), 40.0, day(2017, 6)) for m in range(1, 13)]
    rows += [(1000 + m, 5, "R", "B", None, date(2017, m, 3), 40.0, day(2018, 6)) for m in range(1, 13)]
    known = spark.createDataFrame(rows, catalog.POSTINGS_SCHEMA)
    goals = spark.createDataFrame([("R", "B", 1200.0)], catalog.GOALS_SCHEMA)
    known.write.parquet(f"{scratch_dir}/revenue_postings.parquet")
    goals.write.parquet(f"{scratch_dir}/revenue_goals.parquet")
    written, stored = [], session.stored
    monkeypatch.setattr(session, "stored", lambda frame, job: written.append(
        frame._jdf.queryExecution().executedPlan().toString()) or stored(frame, job))
    revised = reviews.plan_revision(spark, scratch_dir)
    assert sum(plan.count("Exchange hashpartitioning(posting_id") for plan in written) == 1  # the feed is shuffled once
    got = {tuple(r[k] for k in KEYS): (r.old_target, r.new_target) for r in revised.collect()}
    plans = []
    for part in (known.where("loaded_at < timestamp'2018-01-01 00:00:00Z'"), known):
        plan = feed.plan_from_postings(spark, part, goals, "revision-test")
        plans.append({tuple(r[k] for k in KEYS): sum(r[len(KEYS):]) for r in plan.collect()})
    assert set(got) == set(plans[0]) | set(plans[1]) and len(got) == 7
    for key, targets in got.items():
        assert targets == tuple(pytest.approx(p[key]) if key in p else None for p in plans)


def test_forecast_intervals(spark, data_dir):
    rows = [("R", "B", 1, "line", [10 + 2 * t for t in range(1, 25)]), ("R", "B", 1, "zero", [0] * 24),
            ("R", "B", 1, "gap", [None] + [1] * 23), ("R", "B", 1, "odd", [(7 * t) % 11 for t in range(24)])]
    from revcast.operators import holt
    got = {}
    for r in holt.forecast_intervals(panel_of(spark, rows)).orderBy("month").collect():
        got.setdefault(r["product"], []).append(r)
    assert [r.forecast for r in got["line"]] == pytest.approx([10 + 2 * t for t in range(25, 37)])
    assert all(r.stderr < 1e-9 for r in got["line"])
    assert all((r.forecast, r.lower, r.upper, r.stderr) == (0, 0, 0, 0) for r in got["zero"])
    assert all((r.forecast, r.lower, r.upper, r.stderr) == (None,) * 4 for r in got["gap"])
    errors = [r.stderr for r in got["odd"]]
    assert errors == sorted(errors) and errors[-1] / errors[0] == pytest.approx(1.906148, abs=1e-6)
    assert got["odd"][0].upper - got["odd"][0].lower == pytest.approx(2 * 1.959964 * errors[0])
    assert forecasts.forecast_intervals(spark, os.path.join(data_dir, "sf0.001")).where("stderr > 10").count() > 0


def test_csv_reports_keep_every_value(spark, scratch_dir):
    # Names made up to be hard on CSV.
    names = [None, "", " padded ", 'quo"te', "back\\slash", "com,ma", "two\nlines", "a\r\nb", "Größe", "\\", '"', "#x"]
    rows = [(n, "B", k, "P", [k + 0.1] * 24) for k, n in enumerate(names)]
    history_rows(spark, rows).write.parquet(catalog.table_path(scratch_dir, "account_history"))
    spark.createDataFrame([("", "B", 12.5)], catalog.GOALS_SCHEMA).write.parquet(
        catalog.table_path(scratch_dir, "revenue_goals"))
    got = planning.planning_csv_reports(spark, scratch_dir)
    plain = planning.forecast_report_holt(spark, scratch_dir).select(F.lit("forecast").alias("report"), "*").unionByName(
        planning.forecast_allocate_holt(spark, scratch_dir).select(F.lit("adjusted").alias("report"), "*"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))


def test_standardise_history(spark, scratch_dir):
    rows = [(" north", "Unit", 1, "BOX", [1] * 24), ("North", "unit ", 1, "Box", [1] * 24),  # equal once cleaned
            ("North", "Unit", 1, "Box", [None, math.nan] + [2] * 22), ("Nowhere", "Unit", 1, "Box", [9] * 24),
            ("North", "Unit", None, "Box", [9] * 24), ("North", None, 2, "Box", [9] * 24)]
    history_rows(spark, rows).write.parquet(catalog.table_path(scratch_dir, "account_history"))
    for table, values in (("dim_region", ["North"]), ("dim_bu", ["Unit"]), ("dim_product", ["box", "Box", "Box"]),
                          ("dim_bu_region", [])):
        data = [(k, v) for k, v in enumerate(values)]
        spark.createDataFrame(data, catalog.SCHEMAS[table]).write.parquet(catalog.table_path(scratch_dir, table))
    got = checks.standardise_history(spark, scratch_dir).collect()
    assert [tuple(r) for r in got] == [("North", "Unit", 1, "Box", 1.0, 1.0, *[3.0] * 22)]
