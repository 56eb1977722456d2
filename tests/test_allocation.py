"""Goal allocation: every case of the allocation rule over a two-month horizon."""

import pytest
from pyspark.sql import functions as F

from revcast.functions import values as V
from revcast.operators import allocation

FORECASTS = [
    ("g1", "a", 10, 30), ("g1", "b", 20, 40), ("g1", "z", 0, 0),
    ("g2", "c", 30, -10), ("g2", "d", 20, 20),
    ("g3", "e", 5, -5), ("g3", "f", 10, 10),
    ("g4", "g", 5, 5), ("g4", "h", -5, -5),
    ("g5", "i", -1, -3),
    ("g6", "j", 1, 2),
]
GOALS = [("g1", 1000.0), ("g2", 700.0), ("g3", 100.0), ("g4", 100.0), ("g5", 100.0), ("g7", 500.0)]
CLAMP_OFF = {"a": (100, 300), "b": (200, 400), "z": (0, 0), "c": (350, -116.666667), "d": (233.333333, 233.333333),
             "e": (0, 0), "f": (50, 50), "g": (0, 0), "h": (0, 0), "i": (25, 75), "j": (0, 0)}
CLAMP_ON = {"a": (100, 300), "b": (200, 400), "z": (0, 0), "c": (300, 0), "d": (200, 200),
            "e": (20, 0), "f": (40, 40), "g": (50, 50), "h": (0, 0), "i": (0, 0), "j": (0, 0)}


def frames(spark):
    fc = spark.createDataFrame([(g, "x", i, s, float(a), float(b)) for i, (g, s, a, b) in enumerate(FORECASTS)],
                               "region string, bu string, master_account_id bigint, product string, f1 double, f2 double")
    goals = spark.createDataFrame([(g, "x", v) for g, v in GOALS],
                                  "region string, bu string, rev_2018_to_be_allocated double")
    return fc, goals


@pytest.mark.parametrize("clamp,expected", [(False, CLAMP_OFF), (True, CLAMP_ON)])
def test_allocation_cases(spark, clamp, expected):
    fc, goals = frames(spark)
    if clamp:
        fc = fc.select(*fc.columns[:4], *[V.clamp_at_zero(F.col(c)).alias(c) for c in ("f1", "f2")])
    out = allocation.allocate(fc, goals, ["region", "bu", "master_account_id", "product"], ["f1", "f2"]).collect()
    got = {r["product"]: (r["f1"], r["f2"]) for r in out}
    assert set(got) == set(expected)
    for product, (a, b) in expected.items():
        assert got[product] == pytest.approx((a, b), abs=1e-6)


def test_groups_sum_to_goal_where_total_nonzero(spark):
    fc, goals = frames(spark)
    out = allocation.allocate(fc, goals, ["region", "bu", "master_account_id", "product"], ["f1", "f2"])
    sums = {r["region"]: r["s"] for r in out.groupBy("region").agg(F.sum(F.col("f1") + F.col("f2")).alias("s")).collect()}
    for group, goal in [("g1", 1000.0), ("g2", 700.0), ("g3", 100.0), ("g5", 100.0)]:
        assert sums[group] == pytest.approx(goal)


def test_share_and_goal_lookup(spark):
    fc, goals = frames(spark)
    totals = fc.select("region", "bu", "master_account_id", "product", (F.col("f1") + F.col("f2")).alias("S"))
    shares = {r["product"]: r["share"] for r in allocation.group_share(totals, "S").collect()}
    assert shares["a"] == pytest.approx(40 / 100) and shares["g"] == 0.0
    with_goal = {r["product"]: r["goal"] for r in allocation.attach_goals(fc, goals).collect()}
    assert with_goal["j"] == 0.0 and with_goal["a"] == 1000.0 and len(with_goal) == len(FORECASTS)
