"""The history ingest: one fact row per resolved row and month, safe re-runs."""

from datetime import date

from pyspark.sql import functions as F

from revcast.plans import ingest
from tests.helpers import history_rows


def dims(spark):
    return {
        "dim_product": spark.createDataFrame([(1, "P"), (2, "Q"), (3, "Q")], "product_id bigint, product_name string"),
        "dim_bu": spark.createDataFrame([(10, "B")], "bu_id bigint, bu_name string"),
        "dim_region": spark.createDataFrame([(20, "R")], "region_id bigint, region_name string"),
        "dim_bu_region": spark.createDataFrame([(99, 10, 20)], "bu_region_id bigint, bu_id bigint, region_id bigint"),
    }


def test_ingest_rows_resolve_and_unpivot(spark):
    rows = [("R", "B", 1, "P", [1.0] * 24), ("R", "B", 1, "P", [1.0] * 24), ("R", "B", 2, "Q", [None] + [2.0] * 23),
            ("r", "B", 3, "P", [3.0] * 24), ("R", "B", None, "P", [4.0] * 24), (None, "B", 5, "P", [5.0] * 24)]
    fact = ingest.ingest_rows(history_rows(spark, rows), dims(spark)).collect()
    by_account = {}
    for r in fact:
        by_account.setdefault(r["master_account_id"], []).append(r)
    assert len(by_account[1]) == 48 and {r["product_id"] for r in by_account[2]} == {2, 3}
    assert len(by_account[2]) == 48 and sum(r["revenue"] is None for r in by_account[2]) == 2
    assert 3 not in by_account and 5 not in by_account and len(by_account[None]) == 24
    assert {r["date"] for r in fact} == {date(2016 + i // 12, i % 12 + 1, 1) for i in range(24)}


def test_replace_keeps_one_load_and_other_months(spark, scratch_dir):
    d = dims(spark)
    hist = history_rows(spark, [("R", "B", 1, "P", list(range(24))), ("R", "B", 2, "Q", [7.0] * 24)])
    path = f"{scratch_dir}/revenue"
    rows = ingest.ingest_rows(hist, d)
    ingest.write_fact(rows, path, "append")
    ingest.write_fact(rows.where(F.col("date") < F.lit(date(2016, 4, 1))), path, "append")
    ingest.write_fact(rows.where(F.col("date") == F.lit(date(2016, 1, 1))).withColumn("date", F.lit(date(2015, 12, 1))),
                      path, "append")
    ingest.ingest_history(spark, hist, d, path, mode="replace")
    ingest.ingest_history(spark, hist, d, path, mode="replace")
    fact = ingest.read_fact(spark, path)
    assert fact.where(F.col("date") == F.lit(date(2015, 12, 1))).count() == 3
    covered = fact.where(F.col("date") >= F.lit(date(2016, 1, 1)))
    assert covered.exceptAll(rows).count() == 0 and rows.exceptAll(covered).count() == 0


def test_monthly_totals_by_name(spark):
    fact = spark.createDataFrame([(1, 1, 99, 5.0, date(2016, 1, 1)), (2, 1, 99, float("nan"), date(2016, 1, 1)),
                                  (3, 1, 99, None, date(2016, 2, 1))],
                                 "master_account_id bigint, product_id bigint, bu_region_id bigint, revenue double, date date")
    out = {r["month"]: (r["region"], r["bu"], r["revenue"], r["fact_rows"])
           for r in ingest.monthly_totals_by_name(fact, dims(spark)).collect()}
    assert out == {date(2016, 1, 1): ("R", "B", 5.0, 2), date(2016, 2, 1): ("R", "B", 0.0, 1)}
