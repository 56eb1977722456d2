"""The goal growth check, on tables the test builds."""

from __future__ import annotations

import math

import pytest

from revcast import catalog
from revcast.catalog import GOALS_SCHEMA, HISTORY_SCHEMA
from revcast.plans import checks


def _row(region, bu, account, values):
    return (region, account, "Made-up Account", None, None, "P1", bu, *values)


def test_goal_against_last_twelve_months(spark, scratch_dir):
    year1 = [1000.0] * 12
    rows = [
        # Twelve months of 10, one NULL and one NaN month (each counts as 0), plus a repeat row.
        _row("R1", "B1", 1, year1 + [10.0] * 10 + [None, math.nan]),
        _row("R1", "B1", 1, year1 + [5.0] * 12),
        # History but no goal.
        _row("R2", "B1", 2, year1 + [1.0] * 12),
        # A zero run rate: growth is undefined.
        _row("R3", "B1", 3, year1 + [0.0] * 12),
    ]
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(catalog.table_path(scratch_dir, "account_history"))
    goals = [("R1", "B1", 260.0), ("R3", "B1", 50.0), ("R4", "B2", 70.0)]
    spark.createDataFrame(goals, GOALS_SCHEMA).write.parquet(catalog.table_path(scratch_dir, "revenue_goals"))
    got = {(r["region"], r["bu"]): r for r in checks.goal_growth_check(spark, scratch_dir).collect()}
    assert set(got) == {("R1", "B1"), ("R2", "B1"), ("R3", "B1"), ("R4", "B2")}
    assert got[("R1", "B1")]["last_year_revenue"] == pytest.approx(160.0)
    assert got[("R1", "B1")]["growth"] == pytest.approx(260.0 / 160.0 - 1)
    assert got[("R2", "B1")]["goal"] is None and got[("R2", "B1")]["growth"] is None
    assert got[("R3", "B1")]["last_year_revenue"] == 0.0 and got[("R3", "B1")]["growth"] is None
    assert got[("R4", "B2")]["last_year_revenue"] is None and got[("R4", "B2")]["goal"] == 70.0
