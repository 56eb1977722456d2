"""Names matched with and without their case, one look at every row, and the plans that this needs."""

import os
from datetime import date, datetime

import pytest

from revcast import catalog
from revcast.catalog import HISTORY_SCHEMA, POSTINGS_SCHEMA
from revcast.operators import dimensions
from revcast.plans import feed_store, inputs
from revcast.sources import files
from revcast.sources.csv import read_history_csv
from revcast.sources.history import read_history
from tests.helpers import history_rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_names_match_exactly_or_whatever_their_case(spark, data_dir):
    dims = catalog.dimensions(spark, os.path.join(data_dir, "sf0.01"))
    product, (bu, region) = dims["dim_product"].first()[1], dimensions.bridge_names(dims).first()[1:]
    rows = [(1, product, bu, region), (2, product.upper(), bu.lower(), region.upper()), (3, f" {product}", bu, region),
            (4, product, None, region), (5, None, bu, "nowhere")]
    df = spark.createDataFrame(rows, "id int, product string, bu string, region string")
    for ignore_case, loaded in ((False, {1}), (True, {1, 2})):
        assert {r.id for r in dimensions.resolve(df, dims, ignore_case=ignore_case).collect()} == loaded
        found = {r.id: r.outcome for r in dimensions.with_outcome(df, dims, ignore_case=ignore_case).collect()}
        assert {k for k, outcome in found.items() if outcome == "loaded"} == loaded
        assert (found[3], found[4], found[5]) == ("product", "bu_region", "both")


@pytest.mark.parametrize("ignore_case", [False, True])
def test_looking_names_up_does_not_shuffle_the_feed(spark, data_dir, ignore_case):
    root = os.path.join(data_dir, "sf0.01")
    feed = catalog.read_table(spark, root, "revenue_postings")
    found = dimensions.unresolved(feed, catalog.dimensions(spark, root), ignore_case=ignore_case)
    # All exchanges are among the small tables, and those stand behind a broadcast.
    text = plan(found)
    assert "SortMergeJoin" not in text and text.count("BroadcastHashJoin") == 2


def test_a_merge_reads_its_batch_once(spark, data_dir, scratch_dir):
    dims = catalog.dimensions(spark, os.path.join(data_dir, "sf0.001"))
    product, (bu, region) = dims["dim_product"].first()[1], dimensions.bridge_names(dims).first()[1:]
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(i, 7, region, bu, product if i % 3 else "unknown", date(2016, 1, 5), 1.0, datetime(2017, 12, 1)) for i in range(30)]
    batch = spark.createDataFrame(rows, POSTINGS_SCHEMA).mapInPandas(passed, POSTINGS_SCHEMA)
    store = feed_store.PostingStore(spark, scratch_dir, [feed_store.monthly_fact_table(dims)], dims=dims)
    store.merge(batch, 1)
    assert read.value == 30
    assert store.quarantined().count() == 10 and store.postings().count() == 30
    assert [r.revenue for r in store.table("monthly_fact").collect()] == [20.0] * len(store.table("monthly_fact").collect())
    assert files.folder_names(spark, f"{scratch_dir}/_batches") == []


def test_replacing_partitions_computes_the_rows_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    table = f"{scratch_dir}/table"
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "x int, part string")
    old.write.partitionBy("part").parquet(table)
    new = spark.createDataFrame([(9, "a"), (8, "a")], "x int, part string").mapInPandas(passed, "x int, part string")
    files.replace_partitions(new, table, ("part",), [("a",), ("b",), (None,), ("missing",)])
    assert read.value == 2
    assert sorted(r.x for r in spark.read.schema("x int, part string").parquet(table).collect()) == [4, 8, 9]
    files.replace_partitions(new.limit(0), table, ("part",), [("a",)])
    assert [r.x for r in spark.read.schema("x int, part string").parquet(table).collect()] == [4]


@pytest.mark.parametrize("change, message", [
    ("cast(master_account_id as string) master_account_id", "master_account_id.* has type string, not bigint"),
    ("cast(rev_2016_05 as decimal(12,2)) rev_2016_05", "rev_2016_05.* has type decimal.*, not double"),
    ("cast(industry as int) industry", "industry.* has type int, not string")])
def test_a_history_of_other_types_fails(spark, scratch_dir, change, message):
    history = history_rows(spark, [("R", "B", 1, "P", [1.0] * 24)])
    name = change.split()[-1]
    history.selectExpr(*[change if c == name else c for c in history.columns]).write.parquet(f"{scratch_dir}/account_history.parquet")
    with pytest.raises(ValueError, match=message):
        inputs.history_series(spark, scratch_dir)


def test_declared_schema_follows_the_months_found(spark, scratch_dir):
    rows = history_rows(spark, [("R", "B", 1, "P", [1.0] * 24)]).withColumnRenamed("rev_2017_12", "rev_2018_1")
    rows.selectExpr("*", "1 AS note").write.parquet(f"{scratch_dir}/h")
    assert read_history(spark, f"{scratch_dir}/h").columns == rows.columns


def test_csv_export_keeps_empty_text_and_line_breaks(spark, scratch_dir):
    # Made-up names that hold what CSV files easily lose.
    names = ["", None, "two\r\nlines", 'a "quoted" name', " padded ", "NaN"]
    history = history_rows(spark, [("R", "B", i, "P", [1.0, None, float("nan")] + [0.0] * 21) for i in range(len(names))])
    named = spark.createDataFrame(list(enumerate(names)), "master_account_id long, account_name string")
    history = history.drop("account_name").join(named, "master_account_id").select(*HISTORY_SCHEMA.names)
    history.write.options(header=True, lineSep="\r\n", escape='"', ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False).csv(f"{scratch_dir}/csv")
    back = {r.master_account_id: r.account_name for r in read_history_csv(spark, f"{scratch_dir}/csv").collect()}
    assert back == dict(enumerate(names))
