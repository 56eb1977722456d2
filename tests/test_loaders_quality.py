"""Loaders (schema checks, goal validation, CSV exports, reports) and quality checks."""

import math

import pytest

from revcast.catalog import HISTORY_SCHEMA
from revcast.operators import quality
from revcast.sources import reports
from revcast.sources.csv import read_goals_csv, read_history_csv
from revcast.sources.goals import load_goals
from revcast.sources.history import check_history_schema, load_history
from revcast.sources.jdbc import read_options
from tests.helpers import history_rows


def test_history_schema_check_finds_months_by_name(spark):
    df = spark.createDataFrame([(1.0, "r", 2, "p", "b", 3.0)],
                               "Rev_2016_2 double, Region string, Master_Account_Id bigint, Product string, BU string, rev_2016_01 double")
    out, months = load_history(df)
    assert out.columns == ["region", "bu", "master_account_id", "product", "rev_2016_01", "rev_2016_02"]
    assert out.collect()[0]["rev_2016_02"] == 1.0


@pytest.mark.parametrize("ddl,message", [
    ("region string, bu string, product string, rev_2016_01 double", "missing key column 'master_account_id'"),
    ("region string, bu string, master_account_id bigint, product string", "no month columns"),
    ("region string, bu string, master_account_id bigint, product string, rev_2016_01 string", "not numeric"),
])
def test_history_schema_mismatch_fails_before_reading(spark, ddl, message):
    df = spark.createDataFrame([], ddl)
    with pytest.raises(ValueError, match=message):
        check_history_schema(df)


def test_goals_validation(spark):
    ok = load_goals(spark.createDataFrame([("a", "x", "100"), ("a", "y", None)], "region string, bu string, rev_2018_to_be_allocated string"))
    assert sorted(r["rev_2018_to_be_allocated"] or -1 for r in ok.collect()) == [-1, 100.0]
    repeated = load_goals(spark.createDataFrame([("a", "x", 1.0), ("a", "x", 2.0)], "region string, bu string, rev_2018_to_be_allocated double"))
    with pytest.raises(Exception, match="repeated goal key"):
        repeated.collect()
    bad = load_goals(spark.createDataFrame([("a", "x", "12k")], "region string, bu string, rev_2018_to_be_allocated string"))
    with pytest.raises(Exception, match="not a number"):
        bad.collect()


def test_history_csv_export_reads_back_exactly(spark, scratch_dir):
    # Made-up export: byte-order mark, CRLF, quoted numbers, padded and
    # non-ASCII names, an embedded quote, NULL as an empty field, NaN, -0.0.
    header = ",".join(f'"{c}"' for c in HISTORY_SCHEMA.names)
    months1 = ",".join(['"1.5"', '"-0.0"', '"NaN"', ""] + ['"0.1"'] * 20)
    months2 = ",".join(['"1.0E7"'] * 24)
    lines = [header,
             '" North ","100000000001","Zürich ""AG""  ",,"Small","Prod A","BU 1",' + months1,
             '"South","100000000002","Ünïcode","Retail","Large","Prod B",,' + months2]
    path = f"{scratch_dir}/history.csv"
    with open(path, "wb") as f:
        f.write(b"\xef\xbb\xbf" + "\r\n".join(lines).encode("utf-8"))
    rows = sorted(read_history_csv(spark, path).collect(), key=lambda r: r["master_account_id"])
    assert rows[0]["region"] == " North " and rows[0]["account_name"] == 'Zürich "AG"  '
    assert rows[0]["industry"] is None and rows[1]["bu"] is None
    assert rows[0]["rev_2016_01"] == 1.5 and math.copysign(1, rows[0]["rev_2016_02"]) == -1
    assert math.isnan(rows[0]["rev_2016_03"]) and rows[0]["rev_2016_04"] is None
    assert rows[1]["rev_2017_12"] == 1e7


def test_goals_csv_with_quoted_whole_numbers(spark, scratch_dir):
    path = f"{scratch_dir}/goals.csv"
    with open(path, "wb") as f:
        f.write(b'\xef\xbb\xbf"region","bu","rev_2018_to_be_allocated"\r\n"Uplands","Lamps","15000000"\r\n"Harbour","Ropes",')
    rows = read_goals_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("Uplands", "Lamps", 15000000.0), ("Harbour", "Ropes", None)]


def test_report_round_trip_keeps_doubles(spark, scratch_dir):
    df = spark.createDataFrame([(" a", 1, 0.1 + 0.2, -1e-300), (None, 2, 1 / 3, 123456789.123456789)],
                               "region string, id bigint, x double, y double")
    reports.write_report(df, f"{scratch_dir}/r", sort_keys=["region"])
    back = reports.read_report(spark, f"{scratch_dir}/r", df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_jdbc_read_options_need_all_range_settings():
    opts = read_options("jdbc:x", "t", partition_column="id", lower=1, upper=9, num_partitions=3)
    assert opts["numPartitions"] == "3" and opts["partitionColumn"] == "id"
    with pytest.raises(ValueError):
        read_options("jdbc:x", "t", partition_column="id")


def test_validation_counts_match_brute_force(spark):
    zeros = [0.0] * 24
    rows = [("R", "B", 1, "P", [1.0] * 24), ("R", "B", 1, "P", [1.0] * 24), ("R", "B", 1, "P", [2.0] * 24),
            ("R", "B", 2, "P", zeros), (None, "B", 3, "P", [None, float("nan"), -1.0] + [1.0] * 21),
            ("R", "Bx", 4, "Q", zeros)]
    hist = history_rows(spark, rows)
    dims = {
        "dim_product": spark.createDataFrame([(1, "P")], "product_id bigint, product_name string"),
        "dim_bu": spark.createDataFrame([(1, "B")], "bu_id bigint, bu_name string"),
        "dim_region": spark.createDataFrame([(1, "R")], "region_id bigint, region_name string"),
        "dim_bu_region": spark.createDataFrame([(7, 1, 1)], "bu_region_id bigint, bu_id bigint, region_id bigint"),
    }
    from revcast.functions.months import find_month_columns
    months = find_month_columns(hist.columns)
    out = {r["check"]: r["count"] for r in quality.history_validation(hist, ("region", "bu", "master_account_id", "product"), months, dims).collect()}
    assert out == {"null_key": 1, "null_cell": 1, "nan_cell": 1, "negative_cell": 1, "repeat_row": 1,
                   "repeated_key": 3, "unmatched_product": 1, "unmatched_bu_region": 2, "all_zero_series": 2}
    rep = quality.repeated_series_keys(hist, ("region", "bu", "master_account_id", "product")).collect()
    assert [(r["master_account_id"], r["rows"], r["distinct_rows"]) for r in rep] == [(1, 3, 2)]
