"""Round trips and independence from row order, on the odd tables and random data."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revcast import catalog
from revcast.functions.months import find_month_columns
from revcast.operators import allocation, holt
from revcast.operators.series import long_rows, merge_series

SERIES = ("region", "bu", "master_account_id", "product")


def test_unpivot_then_pivot_restores_rows(spark, data_dir):
    hist = catalog.read_table(spark, os.path.join(data_dir, "odd"), "account_history") \
        .withColumn("_row", F.monotonically_increasing_id())
    months = find_month_columns(hist.columns)
    attrs = [c for c in hist.columns if c not in {m.name for m in months}]
    long = long_rows(hist, attrs, [(m.month, f"`{m.name}`") for m in months], value_name="revenue")
    assert long.count() == 24 * hist.count()
    back = long.groupBy(*attrs).agg(*[F.first(F.when(F.col("month") == F.lit(m.month), F.col("revenue")),
                                              ignorenulls=True).alias(m.name) for m in months])
    cols = [c for c in hist.columns if c != "_row"]
    a, b = hist.select(*cols), back.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_forecasts_do_not_depend_on_row_order(spark, data_dir):
    hist = catalog.read_table(spark, os.path.join(data_dir, "odd"), "account_history")
    months = find_month_columns(hist.columns)
    shuffled = hist.orderBy(F.rand(7)).repartition(5)

    def forecasts(df):
        wide, _ = holt.holt_forecast_wide(merge_series(df, SERIES, months), 12)
        return {tuple(r[k] for k in SERIES): [r[f"f{h}"] for h in range(1, 13)] for r in wide.collect()}

    a, b = forecasts(hist), forecasts(shuffled)
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k][0] is None and b[k][0] is None) or a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-6)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(-50, 100), st.integers(-50, 100)), min_size=1, max_size=30),
       st.lists(st.floats(0, 1e6), min_size=5, max_size=5))
def test_allocation_laws(spark, rows, goal_values):
    # Whole-number forecasts keep every total exact, whatever the summation order.
    fc = spark.createDataFrame([(f"g{g}", "x", i, "p", float(a), float(b)) for i, (g, a, b) in enumerate(rows)],
                               "region string, bu string, master_account_id bigint, product string, f1 double, f2 double")
    goals = spark.createDataFrame([(f"g{i}", "x", v) for i, v in enumerate(goal_values)],
                                  "region string, bu string, rev_2018_to_be_allocated double")
    out = allocation.allocate(fc, goals, list(SERIES), ["f1", "f2"]).collect()
    assert len(out) == len(rows)
    by_group = {}
    for (g, a, b), r in zip(rows, sorted(out, key=lambda r: r["master_account_id"])):
        by_group.setdefault(g, []).append((a + b, r["f1"] + r["f2"]))
    for g, pairs in by_group.items():
        total = sum(s for s, _ in pairs)
        allocated = sum(t for _, t in pairs)
        if total != 0:
            assert allocated == pytest.approx(goal_values[g], rel=1e-6, abs=1e-6)
        else:
            assert allocated == 0
