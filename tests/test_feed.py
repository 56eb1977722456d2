"""The posting feed: valid versions, late rows, the upsert store and the stream."""

import os
from datetime import date, datetime, timezone

import pandas as pd

from revcast.catalog import POSTINGS_SCHEMA
from revcast.operators import postings
from revcast.plans import feed_store
from revcast.sources.feed import stream_postings
from revcast.streaming import feed_stream

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


# Made-up feed rows: re-deliveries, a correction arriving later, an older
# version arriving after a newer one, NULL revenue and names, a late posting.
FEED = [
    (1, 10, "R1", "B1", "P1", date(2016, 1, 5), 100.0, ts(2016, 1, 6)),
    (1, 10, "R1", "B1", "P1", date(2016, 1, 5), 100.0, ts(2016, 1, 6)),
    (2, 10, "R1", "B1", "P1", date(2016, 1, 20), 50.0, ts(2016, 1, 21)),
    (2, 10, "R1", "B1", "P1", date(2016, 1, 20), 55.0, ts(2016, 3, 1)),
    (3, 11, "R1", "B1", "P2", date(2016, 2, 2), None, ts(2016, 2, 3)),
    (4, 11, None, "B1", "P2", date(2016, 2, 9), 7.0, ts(2016, 2, 10)),
    (5, 12, "R1", "B1", "PX", date(2016, 2, 9), 9.0, ts(2016, 2, 10)),
    (6, 12, "R1", "B1", "P1", date(2016, 1, 31), 20.0, ts(2017, 2, 1, 12)),
    (7, 13, "R1", "B1", "P1", date(2016, 2, 1), 30.0, ts(2016, 5, 1)),
    (7, 13, "R1", "B1", "P1", date(2016, 2, 1), 31.0, ts(2016, 4, 1)),
]


def feed_df(spark, rows=FEED):
    return spark.createDataFrame(rows, POSTINGS_SCHEMA)


def dims(spark):
    return {
        "dim_product": spark.createDataFrame([(501, "P1"), (502, "P2"), (503, "P2")], "product_id bigint, product_name string"),
        "dim_bu": spark.createDataFrame([(1, "B1")], "bu_id bigint, bu_name string"),
        "dim_region": spark.createDataFrame([(9, "R1")], "region_id bigint, region_name string"),
        "dim_bu_region": spark.createDataFrame([(77, 1, 9)], "bu_region_id bigint, bu_id bigint, region_id bigint"),
    }


def brute_latest(rows=FEED):
    best = {}
    for r in rows:
        if r[0] not in best or r[7] > best[r[0]][7]:
            best[r[0]] = r
    return best


def brute_monthly_fact(rows=FEED):
    products = {"P1": [501], "P2": [502, 503]}
    out = {}
    for r in brute_latest(rows).values():
        if r[2] != "R1" or r[3] != "B1" or r[4] not in products:
            continue
        for pid in products[r[4]]:
            key = (r[1], pid, 77, r[5].replace(day=1))
            cur = out.get(key, "none")
            if r[6] is None:
                out[key] = None if cur in ("none", None) else cur
            else:
                out[key] = r[6] if cur in ("none", None) else cur + r[6]
    return out


def test_latest_versions_independent_of_order(spark):
    a = postings.latest_versions(feed_df(spark)).collect()
    b = postings.latest_versions(feed_df(spark, list(reversed(FEED))).repartition(3)).collect()
    assert sorted(a) == sorted(b)
    got = {r["posting_id"]: r["revenue"] for r in a}
    assert got == {k: v[6] for k, v in brute_latest().items()}


def test_late_postings(spark):
    rows = postings.late_postings(feed_df(spark), 30).collect()
    out = {(r["posting_id"], r["loaded_at"], r["days_late"]) for r in rows}
    expect = set()
    for r in set(FEED):
        d = r[5]
        month_end = datetime(d.year + d.month // 12, d.month % 12 + 1, 1, tzinfo=UTC)
        days = int((r[7] - month_end).total_seconds() // 86400)
        if days >= 30:
            expect.add((r[0], r[7].replace(tzinfo=None), days))
    assert out == expect and len(rows) == len(expect)


def test_monthly_series_zero_fill(spark):
    latest = postings.with_month(postings.latest_versions(feed_df(spark)))
    months = [date(2016, 1, 1), date(2016, 2, 1), date(2016, 3, 1)]
    wide = {(r["region"], r["master_account_id"], r["product"]): r for r in postings.series_wide(latest, months).collect()}
    assert wide[("R1", 10, "P1")]["rev_2016_01"] == 155.0 and wide[("R1", 10, "P1")]["rev_2016_03"] == 0.0
    assert wide[("R1", 11, "P2")]["rev_2016_02"] == 0.0
    assert len(postings.series_long(postings.series_wide(latest, months), months).collect()) == 3 * len(wide)


def store_tables(store):
    fact = {(r["master_account_id"], r["product_id"], r["bu_region_id"], r["month"]): r["revenue"]
            for r in store.table("monthly_fact").collect()}
    return fact, sorted(store.postings().collect())


def test_store_merges_in_any_order_and_again(spark, scratch_dir):
    d = dims(spark)
    whole = feed_store.PostingStore(spark, f"{scratch_dir}/whole", [feed_store.monthly_fact_table(d)])
    whole.merge(feed_df(spark))
    expected = brute_monthly_fact()
    assert store_tables(whole)[0] == expected
    parts = feed_store.PostingStore(spark, f"{scratch_dir}/parts", [feed_store.monthly_fact_table(d)])
    late_first = sorted(FEED, key=lambda r: r[7], reverse=True)
    for chunk in (late_first[:4], late_first[4:7], late_first[7:]):
        parts.merge(feed_df(spark, chunk))
    parts.merge(feed_df(spark))
    parts.merge(feed_df(spark, FEED[:3]), batch_id=5)
    parts.merge(feed_df(spark, FEED[:3]), batch_id=5)
    assert store_tables(parts) == store_tables(whole)


def test_stream_restart_counts_each_posting_once(spark, scratch_dir):
    src = f"{scratch_dir}/landing"
    os.makedirs(src)
    chunks = [FEED[:4], FEED[4:8], FEED[8:]]
    for i, chunk in enumerate(chunks[:2]):
        pd.DataFrame(chunk, columns=POSTINGS_SCHEMA.names).to_parquet(f"{src}/feed-{i}.parquet", index=False, coerce_timestamps="us")
    store = feed_store.PostingStore(spark, f"{scratch_dir}/store", [feed_store.group_month_table()])
    ck = f"{scratch_dir}/checkpoint"
    feed_stream.run_until_caught_up(stream_postings(spark, src, "feed-*.parquet", max_files_per_trigger=1), store, ck)
    pd.DataFrame(chunks[2], columns=POSTINGS_SCHEMA.names).to_parquet(f"{src}/feed-2.parquet", index=False, coerce_timestamps="us")
    feed_stream.run_until_caught_up(stream_postings(spark, src, "feed-*.parquet", max_files_per_trigger=1), store, ck)
    got = {(r["region"], r["bu"], r["month"]): (r["revenue"], r["postings"]) for r in store.table("group_month").collect()}
    latest = brute_latest()
    expect = {}
    for r in latest.values():
        key = (r[2], r[3], r[5].replace(day=1))
        rev, n = expect.get(key, (0.0, 0))
        expect[key] = (rev + (r[6] or 0.0), n + 1)
    assert got == expect


def test_corrections_against_brute_force(spark):
    out = {(r["region"], r["bu"], r["month"]): r for r in postings.corrections(feed_df(spark)).collect()}
    first, last = {}, {}
    for r in FEED:
        if r[0] not in first or r[7] < first[r[0]][7]:
            first[r[0]] = r
        if r[0] not in last or r[7] > last[r[0]][7]:
            last[r[0]] = r
    expect = {}
    for pid, r in last.items():
        key = (r[2], r[3], r[5].replace(day=1))
        revs = {x[6] for x in FEED if x[0] == pid}
        n, c, f, l = expect.get(key, (0, 0, 0.0, 0.0))
        expect[key] = (n + 1, c + (len(revs) > 1), f + (first[pid][6] or 0.0), l + (r[6] or 0.0))
    assert out.keys() == expect.keys()
    for k, (n, c, f, l) in expect.items():
        got = out[k]
        assert (got["postings"], got["corrected"], got["first_revenue"], got["latest_revenue"]) == (n, c, f, l)
        assert got["restated"] == l - f


def test_rows_are_not_sorted_before_they_are_dealt_out(spark):
    plan = postings.latest_versions(feed_df(spark))._jdf.queryExecution().executedPlan().toString()
    after, exchange, before = plan.partition("Exchange")
    assert "Aggregate" in after and exchange and "Aggregate" not in before and "Sort" not in before


def test_series_cells_are_not_combined_before_they_are_dealt_out(spark):
    cells = feed_store.series_cells_table().aggregate(postings.with_month(feed_df(spark)))
    after, exchange, before = cells._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    assert "Aggregate" in after and exchange and "Aggregate" not in before
