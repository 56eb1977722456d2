"""The revenue posting feed: versions, monthly cells and series, reporting.

A posting may arrive several times: exact re-deliveries (identical rows) and
corrections (same ``posting_id``, later ``loaded_at``). The valid version is
the one with the greatest ``loaded_at``. Keeping it is an aggregation by
``posting_id``, so the result does not depend on the order rows are read in.
The rows are dealt out by ``posting_id`` first: few postings arrive twice, and
combining before the shuffle would sort all rows that a task reads in memory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.catalog import SERIES_KEYS
from revcast.functions import values as V
from revcast.functions.months import month_label, month_start
from revcast.operators.series import long_rows


def latest_versions(postings: DataFrame, id_col: str = "posting_id", order_col: str = "loaded_at") -> DataFrame:
    """One row per ``id_col``: the row with the greatest ``order_col``, columns unchanged."""
    others = [c for c in postings.columns if c != id_col]
    latest = postings.repartition(id_col).groupBy(id_col).agg(F.max_by(F.struct(*others), order_col).alias("_v"))
    return latest.select(id_col, *[F.col(f"_v.{c}").alias(c) for c in others])


def known_and_latest(postings: DataFrame, known: Column, id_col: str = "posting_id",
                     order_col: str = "loaded_at") -> DataFrame:
    """The latest version of each posting among the rows where ``known`` holds, and among all rows.

    Both come from one shuffle of the rows. ``is_known`` and ``is_latest`` tell
    which of the two a row is; a version that is both comes once.
    """
    others = F.struct(*[c for c in postings.columns if c != id_col])
    versions = postings.repartition(id_col).groupBy(id_col).agg(
        F.max_by(others, F.when(known, F.col(order_col))).alias("k"), F.max_by(others, order_col).alias("l"))
    rows = versions.selectExpr(id_col, f"""inline(CASE
        WHEN k.{order_col} = l.{order_col} THEN array(struct(l AS v, true AS is_known, true AS is_latest))
        WHEN k IS NULL THEN array(struct(l AS v, false AS is_known, true AS is_latest))
        ELSE array(struct(k AS v, true AS is_known, false AS is_latest), struct(l AS v, false AS is_known, true AS is_latest))
        END)""")
    return rows.select(id_col, "v.*", "is_known", "is_latest")


def with_month(postings: DataFrame, date_col: str = "posting_date", name: str = "month") -> DataFrame:
    return postings.withColumn(name, month_start(F.col(date_col)))


def month_sums(months: list[date], month_col: str = "month", value_col: str = "revenue", prefix: str = "") -> list[Column]:
    """One sum of ``value_col`` per month (0 where empty), named ``rev_YYYY_MM`` after ``prefix``."""
    q = V.sql_ident
    return [F.expr(f"coalesce(sum(CASE WHEN {q(month_col)} = DATE'{m.isoformat()}' THEN {q(value_col)} END), 0.0D)")
            .alias(prefix + month_label(m)) for m in months]


def series_wide(cells: DataFrame, months: list[date], keys=SERIES_KEYS, month_col: str = "month",
                value_col: str = "revenue", extra_aggs: list[Column] = ()) -> DataFrame:
    """One row per series: keys and one ``rev_YYYY_MM`` column per month (0 where empty).

    ``cells`` may hold postings (with a month column) or pre-summed cells;
    the sums are partial-aggregated before the shuffle on the keys, unless the
    cells are already dealt out by them. ``extra_aggs`` come after the months.
    """
    return cells.groupBy(*keys).agg(*month_sums(months, month_col, value_col), *extra_aggs)


def series_long(wide: DataFrame, months: list[date], keys=SERIES_KEYS) -> DataFrame:
    """Wide monthly series to ``(keys, month, revenue)`` rows, one per month."""
    return long_rows(wide, list(keys), [(m, V.sql_ident(month_label(m))) for m in months], value_name="revenue")


def late_postings(postings: DataFrame, min_days: int = 30) -> DataFrame:
    """Distinct rows that arrived ``min_days`` or more after their month closed.

    ``days_late`` counts whole days (rounded down) from 00:00 UTC on the
    first day of the following month to ``loaded_at``. The filter runs
    before the de-duplication, so only late rows are shuffled.
    """
    month_end = F.add_months(F.trunc("posting_date", "MM"), 1)
    micros = F.unix_micros("loaded_at") - F.unix_date(month_end).cast("bigint") * F.lit(86_400_000_000)
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    late = postings.select("posting_id", "posting_date", "loaded_at", days.alias("days_late")) \
        .where(F.col("days_late") >= min_days)
    return late.dropDuplicates(["posting_id", "loaded_at"])


def approx_distinct_accounts(postings: DataFrame, group_keys=("region", "bu"), log_size: int = 14) -> DataFrame:
    """Estimated distinct accounts per group and month, from one sketch of ``2^log_size`` cells per group."""
    return (postings.groupBy(*group_keys, month_start(F.col("posting_date")).alias("month"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("master_account_id", log_size)), F.lit(0))
                 .cast("bigint").alias("accounts")))


def posting_quantiles(latest: DataFrame, by: str = "bu", quantiles=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Per group: count of non-NULL revenue and its approximate quantiles."""
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = latest.groupBy(by).agg(F.count("revenue").alias("n"),
                                 F.percentile_approx("revenue", list(quantiles), accuracy).alias("_q"))
    return agg.select(by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def corrections(postings: DataFrame, group_keys=("region", "bu")) -> DataFrame:
    """How much later versions restated each group's monthly revenue.

    Per posting: the first and the latest version by ``loaded_at`` (exact
    re-deliveries are the same version). Per group of the latest version and
    its month: postings, corrected postings (more than one distinct
    revenue), first-version and latest-version revenue (NULLs as 0) and the
    change. Both steps aggregate with map-side combine.
    """
    per_posting = postings.groupBy("posting_id").agg(
        F.min_by(F.col("revenue"), "loaded_at").alias("_first"),
        F.max_by(F.struct(*group_keys, "posting_date", "revenue"), "loaded_at").alias("_last"),
        # More than one distinct revenue (NULL counts as a value): min and max
        # differ, or NULL and non-NULL versions are mixed.
        ((F.min("revenue") != F.max("revenue"))
         | ((F.count("revenue") > 0) & (F.count("revenue") < F.count(F.lit(1))))).alias("_corrected"))
    flat = per_posting.select(*[F.col(f"_last.{k}").alias(k) for k in group_keys],
                              month_start(F.col("_last.posting_date")).alias("month"),
                              V.zero_if_missing("_first").alias("_first"),
                              V.zero_if_missing("_last.revenue").alias("_latest"), "_corrected")
    out = flat.groupBy(*group_keys, "month").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.when(F.col("_corrected"), 1).otherwise(0)).cast("bigint").alias("corrected"),
        F.sum("_first").alias("first_revenue"), F.sum("_latest").alias("latest_revenue"))
    return out.withColumn("restated", F.col("latest_revenue") - F.col("first_revenue"))


def completeness(postings: DataFrame) -> DataFrame:
    """Each month's revenue as known at the end of every month in which some of it was loaded.

    Months and load months are in UTC; NULL and NaN revenue counts as 0. A
    posting adds its revenue in the month it is loaded and takes it back in the
    month a later version is. Those changes are summed per month and load month
    with map-side combine, and only these few sums are added up in order.
    """
    loaded = F.expr("trunc(date_from_unix_date(cast(unix_micros(loaded_at) div 86400000000 AS int)), 'MM')")
    known = (postings.select("posting_id", "loaded_at", month_start(F.col("posting_date")).alias("month"),
                             V.zero_if_missing("revenue").alias("revenue"), loaded.alias("load_month"))
             .groupBy("posting_id", "load_month")
             .agg(F.max_by(F.struct("month", "revenue"), "loaded_at").alias("v"), F.collect_set("month").alias("months")))
    replaced = F.lead("load_month").over(Window.partitionBy("posting_id").orderBy("load_month"))
    changes = known.withColumn("replaced", replaced).selectExpr("""inline(concat(
        array(named_struct('month', v.month, 'load_month', load_month, 'change', v.revenue, 'seen', true),
              named_struct('month', v.month, 'load_month', replaced, 'change', -v.revenue, 'seen', false)),
        transform(months, m -> named_struct('month', m, 'load_month', load_month, 'change', 0.0D, 'seen', true))))""")
    sums = (changes.where("load_month IS NOT NULL").groupBy("month", "load_month")
            .agg(F.sum("change").alias("change"), F.max("seen").alias("seen")))
    month = Window.partitionBy("month")
    so_far = month.orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final = F.col("final_revenue")
    return (sums.withColumn("known_revenue", F.sum("change").over(so_far))
            .withColumn("final_revenue", F.sum("change").over(month)).where("seen")
            .select("month", "load_month", F.months_between("load_month", "month").cast("int").alias("months_after"),
                    "known_revenue", "final_revenue",
                    F.when(F.abs(final) > 0.005, F.col("known_revenue") / final).alias("completeness")))
