"""A history stored bucketed by (region, account) merges without a shuffle."""

import os

from revcast import catalog
from revcast.catalog import BACKTEST_KEYS, SERIES_KEYS
from revcast.operators import series as S
from revcast.plans import inputs
from revcast.sources.history import save_history_table


def test_bucketed_history_merges_without_exchange(spark, data_dir, scratch_dir):
    raw = catalog.read_raw(spark, os.path.join(data_dir, "sf0.01"), "account_history")
    save_history_table(raw, "history_bucketed_test", 8, path=f"{scratch_dir}/history")
    for keys in (SERIES_KEYS, BACKTEST_KEYS):
        panel = inputs.history_series_from_table(spark, "history_bucketed_test", keys)
        plan = panel.frame._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
    direct = S.series_arrays(inputs.history_series(spark, os.path.join(data_dir, "sf0.01")))
    bucketed = S.series_arrays(inputs.history_series_from_table(spark, "history_bucketed_test"))
    assert direct.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(direct).count() == 0
