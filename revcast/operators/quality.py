"""Data-quality reports over the wide history.

Repeated rows are found with a two-level aggregation: first by the whole row
(exact repeats collapse map-side), then by the series key over the distinct
rows. Neither level ever gathers a group's rows in one place, so a key held
by a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.functions import values as V
from revcast.functions.months import MonthColumn
from revcast.operators import dimensions
from revcast.operators.series import merge_series

ident = V.sql_ident


def _count_cells(cols: list[str], condition: str) -> F.Column:
    """Row-wise count of month cells meeting ``condition`` (``{c}`` is the cell)."""
    return F.expr(" + ".join(f"(CASE WHEN {condition.format(c=ident(c))} THEN 1 ELSE 0 END)" for c in cols)) \
        .cast("bigint")


def _cell_counts(cols: list[str]) -> dict[str, F.Column]:
    return {
        "negative_cells": _count_cells(cols, "{c} < 0.0D"),
        "null_cells": _count_cells(cols, "{c} IS NULL"),
        "nan_cells": _count_cells(cols, "isnan({c})"),
    }


def history_profile(history: DataFrame, keys, months: list[MonthColumn]) -> DataFrame:
    """Per series: rows merged, active months, negative/NULL/NaN cells, total and first active month."""
    cols = [m.name for m in months]
    counts = _cell_counts(cols)
    rowwise = history.select(*keys, *cols, *[c.alias(f"_{n}") for n, c in counts.items()],
                             F.expr(" + ".join(f"coalesce(nanvl({ident(c)}, 0.0D), 0.0D)" for c in cols))
                             .alias("_total"))
    extra = [F.sum(f"_{n}").alias(n) for n in counts] + [F.sum("_total").alias("total")]
    panel = merge_series(rowwise, keys, months, extra_aggs=extra)
    active = [f"({ident(c)} IS NOT NULL AND NOT isnan({ident(c)}) AND {ident(c)} != 0.0D)" for c in cols]
    active_months = F.expr(" + ".join(f"(CASE WHEN {a} THEN 1 ELSE 0 END)" for a in active)).cast("int")
    first = F.expr("CASE " + " ".join(f"WHEN {a} THEN DATE'{m.month.isoformat()}'" for a, m in zip(active, months))
                   + " END")
    return panel.frame.select(*keys, "source_rows", active_months.alias("active_months"),
                              *list(counts), "total", first.alias("first_active"))


def distinct_rows(history: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity ``_copies`` (NULL = NULL, NaN = NaN)."""
    return history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_series_keys(history: DataFrame, keys) -> DataFrame:
    """Keys held by two or more rows: ``rows`` and ``distinct_rows`` (1 = exact repeats only)."""
    per_key = distinct_rows(history).groupBy(*keys).agg(F.sum("_copies").alias("rows"),
                                                         F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") >= 2)


VALIDATION_CHECKS = ("null_key", "null_cell", "nan_cell", "negative_cell", "repeat_row", "repeated_key",
                     "unmatched_product", "unmatched_bu_region", "all_zero_series")


def _stack(df: DataFrame, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST({ident(c)} AS BIGINT)" for c in checks)
    return df.selectExpr(f"stack({len(checks)}, {pairs}) AS (check, count)")


def history_validation(history: DataFrame, keys, months: list[MonthColumn], dims: dict[str, DataFrame]) -> DataFrame:
    """One row per check with the number of rows (or cells, or series) it flags.

    Everything derives from one aggregation of the history into distinct rows
    with their multiplicity (one scan, exact repeats collapsed map-side) and
    one aggregation of those by series key.
    """
    cols = [m.name for m in months]
    copies = distinct_rows(history.select(*dict.fromkeys([*keys, *history.columns])))
    counts = _cell_counts(cols)
    flagged = dimensions.with_outcome(copies, dims)
    n = F.col("_copies")
    null_key = F.expr(" OR ".join(f"{ident(k)} IS NULL" for k in keys))
    rows = flagged.agg(
        F.sum(F.when(null_key, n).otherwise(0)).alias("null_key"),
        F.sum(counts["null_cells"] * n).alias("null_cell"),
        F.sum(counts["nan_cells"] * n).alias("nan_cell"),
        F.sum(counts["negative_cells"] * n).alias("negative_cell"),
        F.sum(F.when(F.size("product_ids") == 0, n).otherwise(0)).alias("unmatched_product"),
        F.sum(F.when(F.size("bu_region_ids") == 0, n).otherwise(0)).alias("unmatched_bu_region"),
        F.sum(n - 1).alias("repeat_row"),
    )
    # Per series: total rows, and whether every merged month is exactly 0
    # (no NULL or NaN cell and the multiplicity-weighted sum is 0).
    month_zero = [F.expr(f"count({ident(c)}) = count(1) AND NOT max(isnan({ident(c)})) "
                         f"AND sum({ident(c)} * _copies) = 0.0D") for c in cols]
    per_key = copies.groupBy(*keys).agg(F.sum("_copies").alias("_rows"),
                                        reduce(lambda a, b: a & b, month_zero).alias("_zero"))
    series = per_key.agg(F.sum(F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0)).alias("repeated_key"),
                         F.sum(F.when(F.col("_zero"), 1).otherwise(0)).alias("all_zero_series"))
    out = _stack(rows, ["null_key", "null_cell", "nan_cell", "negative_cell", "unmatched_product",
                        "unmatched_bu_region", "repeat_row"]).unionByName(
        _stack(series, ["repeated_key", "all_zero_series"]))
    return out.select("check", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def goal_coverage(series_keys: DataFrame, goals: DataFrame, group_keys=("region", "bu"),
                  amount: str = "rev_2018_to_be_allocated") -> DataFrame:
    """Per group seen in the series or the goals: series count, whether a goal exists, its amount."""
    counts = series_keys.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("series"))
    g = goals.select(*[F.col(k).alias(f"_g_{k}") for k in group_keys], F.col(amount).alias("_goal"),
                     F.lit(True).alias("_has"))
    cond = reduce(lambda a, b: a & b, [counts[k].eqNullSafe(g[f"_g_{k}"]) for k in group_keys])
    joined = counts.join(g, cond, "full_outer")
    return joined.select(*[F.when(F.col("_has").isNotNull(), F.col(f"_g_{k}")).otherwise(F.col(k)).alias(k)
                           for k in group_keys],
                         F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
                         F.coalesce("_has", F.lit(False)).alias("has_goal"),
                         F.col("_goal").cast("double").alias("goal"))
