"""Shared inputs of the planning queries: the checked history as series and the goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from revcast import catalog
from revcast.catalog import SERIES_KEYS
from revcast.operators.series import SeriesPanel, merge_series
from revcast.sources.goals import load_goals
from revcast.sources.history import load_history, read_history


def history_rows(spark: SparkSession, root: str, keys=SERIES_KEYS):
    """Keys and month columns of the stored history, read with its declared schema."""
    return load_history(read_history(spark, catalog.table_path(root, "account_history"), keys), keys)


def history_series(spark: SparkSession, root: str, keys=SERIES_KEYS,
                   extra_aggs: list[Column] = ()) -> SeriesPanel:
    """The history merged into one row per series (repeated keys summed)."""
    hist, months = history_rows(spark, root, keys)
    return merge_series(hist, keys, months, extra_aggs=list(extra_aggs))


def history_series_from_table(spark: SparkSession, table: str, keys=SERIES_KEYS,
                              extra_aggs: list[Column] = ()) -> SeriesPanel:
    """Series from a history stored with ``save_history_table`` (no shuffle to merge keys)."""
    hist, months = load_history(spark.table(table), keys)
    return merge_series(hist, keys, months, extra_aggs=list(extra_aggs))


def goals(spark: SparkSession, root: str) -> DataFrame:
    """The validated goal table."""
    return load_goals(catalog.read_raw(spark, root, "revenue_goals"))
