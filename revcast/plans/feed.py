"""Queries over the revenue posting feed: versions, series, lookups, reports,
the upsert into the monthly fact table, and planning from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revcast import catalog, session
from revcast.catalog import HISTORY_MONTHS, SERIES_KEYS
from revcast.functions.months import MonthColumn, month_label
from revcast.operators import dimensions, postings
from revcast.operators.series import SeriesPanel
from revcast.plans import feed_store, inputs, planning
from revcast.sources.feed import read_postings, stream_table
from revcast.streaming import feed_stream


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return read_postings(spark, catalog.table_path(root, "revenue_postings"))


def postings_latest(spark: SparkSession, root: str) -> DataFrame:
    """The valid version of each posting: greatest ``loaded_at`` per ``posting_id``."""
    return postings.latest_versions(_postings(spark, root))


def feed_series_wide(spark: SparkSession, root: str, months=HISTORY_MONTHS) -> DataFrame:
    return postings.series_wide(postings.with_month(postings_latest(spark, root)), list(months))


def monthly_series_from_postings(spark: SparkSession, root: str) -> DataFrame:
    """Complete monthly series per account and product from the feed (24 rows per series)."""
    return postings.series_long(feed_series_wide(spark, root), list(HISTORY_MONTHS))


def history_wide_from_postings(spark: SparkSession, root: str) -> DataFrame:
    """The feed's monthly series in the wide history layout."""
    return feed_series_wide(spark, root)


def late_postings(spark: SparkSession, root: str, min_days: int = 30) -> DataFrame:
    """Feed rows that arrived ``min_days`` or more after their month closed."""
    return postings.late_postings(_postings(spark, root), min_days)


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct paying accounts per region, business unit and month."""
    return postings.approx_distinct_accounts(_postings(spark, root))


def approx_posting_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile posting amount per business unit."""
    return postings.posting_quantiles(
        postings.latest_versions(_postings(spark, root).select("posting_id", "loaded_at", "bu", "revenue")))


def resolve_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its product and bridge ids (unmatched rows drop)."""
    resolved = dimensions.resolve(_postings(spark, root), catalog.dimensions(spark, root))
    return resolved.select("posting_id", "master_account_id", "product_id", "bu_region_id",
                           "posting_date", "revenue", "loaded_at")


def unresolved_postings(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows whose names do not resolve, written to the quarantine table beside the fact load."""
    store = feed_store.PostingStore(spark, session.work_dir(spark, "feed_load"),
                                    dims=catalog.dimensions(spark, root))
    return store.quarantine(_postings(spark, root))


def postings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into the monthly fact table keyed by account, product, bridge and month."""
    dims = catalog.dimensions(spark, root)
    store = feed_store.PostingStore(spark, session.work_dir(spark, "postings_upsert"),
                                    [feed_store.monthly_fact_table(dims)], dims=dims)
    store.merge(_postings(spark, root))
    return store.table("monthly_fact")


def plan_from_postings(spark: SparkSession, rows: DataFrame, goals: DataFrame, job: str) -> DataFrame:
    """The goal-adjusted plan from feed rows: monthly series, Holt forecasts floored at 0, goals allocated."""
    months = [MonthColumn(month_label(m), m) for m in HISTORY_MONTHS]
    wide = postings.series_wide(postings.with_month(postings.latest_versions(rows)), list(HISTORY_MONTHS))
    return planning.forecast_revenue(spark, SeriesPanel(wide, SERIES_KEYS, tuple(months)), goals,
                                     session.work_dir(spark, job), method="Holt-Linear", clamp=True)[1]


def forecast_from_postings(spark: SparkSession, root: str) -> DataFrame:
    """Plan from the feed: monthly series, Holt forecasts floored at 0, goals allocated."""
    return plan_from_postings(spark, _postings(spark, root), inputs.goals(spark, root), "forecast_from_postings")


# -- streams -------------------------------------------------------------------

def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, catalog.table_path(root, "revenue_postings"))


def stream_dedupe_postings(spark: SparkSession, root: str) -> DataFrame:
    """The feed stream deduplicated into a table of each posting's latest version."""
    store = feed_stream.stream_store(spark, _feed_stream(spark, root), session.work_dir(spark, "stream_dedupe"))
    return store.postings()


def stream_group_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running monthly revenue and posting count per region and business unit from the stream."""
    store = feed_stream.stream_store(spark, _feed_stream(spark, root), session.work_dir(spark, "stream_group_month"),
                                     [feed_store.group_month_table()])
    return store.table("group_month")


def stream_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """The per-account, per-product monthly series table kept current from the stream."""
    store = feed_stream.stream_store(spark, _feed_stream(spark, root), session.work_dir(spark, "stream_series"),
                                     [feed_store.series_cells_table()])
    # A series has one cell a month, so combining cells before the shuffle would only fill the tasks' memory.
    wide = postings.series_wide(store.table("series_cells").repartition(*SERIES_KEYS), list(HISTORY_MONTHS))
    return postings.series_long(wide, list(HISTORY_MONTHS))


def postings_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The monthly fact table kept current from the feed stream."""
    dims = catalog.dimensions(spark, root)
    store = feed_stream.stream_store(spark, _feed_stream(spark, root), session.work_dir(spark, "stream_upsert"),
                                     [feed_store.monthly_fact_table(dims)], dims=dims)
    return store.table("monthly_fact")


def posting_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Per region, business unit and month: how much corrections restated the revenue."""
    return postings.corrections(_postings(spark, root))
