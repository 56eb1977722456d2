"""Stopped merges, moved postings, emptied months, folder feeds, filters and exact fits."""

import os
from datetime import date, datetime

import numpy as np
import pytest

from revcast import catalog
from revcast.catalog import POSTINGS_SCHEMA
from revcast.operators import backtest, diagnostics, kernels
from revcast.plans import evaluation, feed, feed_store, ingest, inputs
from revcast.sources import files
from revcast.sources.feed import stream_table
from revcast.streaming import feed_stream


def posting(number, day, revenue, loaded):
    return (number, 7, "R1", "U1", "P1", day, revenue, datetime(2017, 12, loaded))


FIRST = [posting(1, date(2016, 1, 5), 10.0, 1), posting(2, date(2016, 3, 5), 5.0, 1)]
MOVED = [posting(1, date(2016, 2, 5), 10.0, 2), posting(2, date(2016, 3, 5), 6.0, 2)]
AFTER = {(date(2016, 2, 1), 10.0, 1), (date(2016, 3, 1), 6.0, 1)}


def months(store):
    return {(r["month"], r["revenue"], r["postings"]) for r in store.table("group_month").collect()}


def test_corrected_month_leaves_the_old_one(spark, scratch_dir):
    store = feed_store.PostingStore(spark, scratch_dir, [feed_store.group_month_table()])
    store.merge(spark.createDataFrame(FIRST, POSTINGS_SCHEMA))
    store.merge(spark.createDataFrame(MOVED, POSTINGS_SCHEMA))
    assert months(store) == AFTER
    assert sorted(r["revenue"] for r in store.postings().collect()) == [6.0, 10.0]


def test_merge_stopped_while_replacing_partitions_is_finished(spark, scratch_dir, monkeypatch):
    store = feed_store.PostingStore(spark, scratch_dir, [feed_store.group_month_table()])
    store.merge(spark.createDataFrame(FIRST, POSTINGS_SCHEMA))

    def stop(rows, path, by, covered):
        # What a stop between deleting a partition and moving the new one in leaves behind.
        files.remove_own(spark, f"{path}/month=2016-03-01")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(files, "replace_partitions", stop)
        with pytest.raises(RuntimeError):
            store.merge(spark.createDataFrame(MOVED, POSTINGS_SCHEMA), 3)
    store.merge(spark.createDataFrame(MOVED, POSTINGS_SCHEMA), 3)
    assert months(store) == AFTER
    assert sorted(r["revenue"] for r in store.postings().collect()) == [6.0, 10.0]


def test_reload_without_rows_empties_its_months(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    history, dims = catalog.read_raw(spark, root, "account_history"), catalog.dimensions(spark, root)
    ingest.ingest_history(spark, history, dims, f"{scratch_dir}/fact", mode="replace")
    assert ingest.read_fact(spark, f"{scratch_dir}/fact").count() > 0
    ingest.ingest_history(spark, history.where("false"), dims, f"{scratch_dir}/fact", mode="replace")
    assert ingest.read_fact(spark, f"{scratch_dir}/fact").count() == 0


def test_stream_reads_a_feed_stored_as_a_folder(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    catalog.read_table(spark, source, "revenue_postings").repartition(3).write.parquet(
        f"{scratch_dir}/revenue_postings.parquet")
    store = feed_store.PostingStore(spark, f"{scratch_dir}/store")
    feed_stream.run_until_caught_up(
        stream_table(spark, catalog.table_path(scratch_dir, "revenue_postings"), max_files_per_trigger=2), store,
        f"{scratch_dir}/checkpoint")
    assert sorted(store.postings().select("posting_id", "loaded_at").collect()) == sorted(
        feed.postings_latest(spark, source).select("posting_id", "loaded_at").collect())


def test_results_can_be_filtered(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    errors = evaluation.backtest_series_rmse(spark, root)
    assert errors.where("rmse > 10").count() == sum(r["rmse"] is not None and r["rmse"] > 10 for r in errors.collect())
    taus = evaluation.adf_lag0(spark, root)
    assert taus.where("tau < -3").count() == sum(r["tau"] is not None and r["tau"] < -3 for r in taus.collect())
    panel = inputs.history_series(spark, root)
    assert backtest.align_actuals(backtest.run_backtest(panel)).where("predicted > 0 and actual > 0").count() > 0
    assert diagnostics.adf_test(panel).where("tau < -3").count() >= 0


def test_exact_fits_tie_at_every_scale():
    single = np.zeros((1, 24))
    single[0, 9] = 1.0
    line = 100.3 + 1.7 * np.arange(24.0)[None, :]
    for scale in (1e-3, 1.0, 1e7):
        assert kernels.grid_fit(np.full((1, 24), 5.3 * scale), 12, kernels.smoothing_grid(), 3)["alpha"][0] == 0.1
        assert np.isnan(kernels.adf_test(line * scale, max_lag=0)["tau"][0])
    assert len({int(kernels.adf_test(single * s)["lags"][0]) for s in (1e-3, 1.0, 77.7, 1e7)}) == 1
