"""Shared test helpers: build small tables and compare results."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import types as T

from revcast.catalog import HISTORY_SCHEMA
from revcast.functions.months import MonthColumn, month_label, month_range
from revcast.operators.series import merge_series

KEYS = ("region", "bu", "master_account_id", "product")


def history_rows(spark, rows):
    """A history table from (region, bu, account, product, [24 values]) tuples."""
    data = []
    for region, bu, acct, product, values in rows:
        data.append((region, acct, "Made-up Account", None, "Small", product, bu, *[
            None if v is None else float(v) for v in values]))
    return spark.createDataFrame(data, HISTORY_SCHEMA)


def panel_of(spark, rows, n=24, keys=KEYS):
    """A merged series panel over ``n`` months from 2016-01."""
    months = [MonthColumn(month_label(m), m) for m in month_range(date(2016, 1, 1), n)]
    schema = T.StructType([T.StructField("region", T.StringType()), T.StructField("bu", T.StringType()),
                           T.StructField("master_account_id", T.LongType()), T.StructField("product", T.StringType())]
                          + [T.StructField(m.name, T.DoubleType()) for m in months])
    data = [(r, b, a, p, *[None if v is None else float(v) for v in vals]) for r, b, a, p, vals in rows]
    df = spark.createDataFrame(data, schema)
    return merge_series(df, keys, months)


def close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def rows_by_key(rows, keys):
    return {tuple(r[k] for k in keys): r for r in rows}
