"""Declared schemas of the planning tables and how to read them from a folder.

A table folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Readers always pass the declared schema, so a file whose
types drift fails instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revcast.functions.months import month_label, month_range
from datetime import date

#: Series key of the forecast and allocation.
SERIES_KEYS = ("region", "bu", "master_account_id", "product")
#: Series key of the backtest, which leaves the business unit out.
BACKTEST_KEYS = ("region", "master_account_id", "product")
#: Key of the goal table: one goal per region and business unit.
GOAL_KEYS = ("region", "bu")
#: Goal amount column.
GOAL_COLUMN = "rev_2018_to_be_allocated"

#: The history's 24 months, 2016-01 to 2017-12.
HISTORY_MONTHS = month_range(date(2016, 1, 1), 24)
HISTORY_MONTH_COLUMNS = [month_label(m) for m in HISTORY_MONTHS]

HISTORY_ATTRIBUTES = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("master_account_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("account_size", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("bu", T.StringType()),
])

HISTORY_SCHEMA = T.StructType(
    HISTORY_ATTRIBUTES.fields + [T.StructField(c, T.DoubleType()) for c in HISTORY_MONTH_COLUMNS]
)

POSTINGS_SCHEMA = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("master_account_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("bu", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("posting_date", T.DateType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

GOALS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("bu", T.StringType()),
    T.StructField(GOAL_COLUMN, T.DoubleType()),
])

DIM_PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
])
DIM_BU_SCHEMA = T.StructType([
    T.StructField("bu_id", T.LongType()),
    T.StructField("bu_name", T.StringType()),
])
DIM_REGION_SCHEMA = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
])
DIM_BU_REGION_SCHEMA = T.StructType([
    T.StructField("bu_region_id", T.LongType()),
    T.StructField("bu_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
])

#: Monthly revenue fact table written by the history ingest.
FACT_SCHEMA = T.StructType([
    T.StructField("master_account_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("bu_region_id", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

SCHEMAS = {
    "account_history": HISTORY_SCHEMA,
    "revenue_postings": POSTINGS_SCHEMA,
    "revenue_goals": GOALS_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_bu": DIM_BU_SCHEMA,
    "dim_region": DIM_REGION_SCHEMA,
    "dim_bu_region": DIM_BU_REGION_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with the schema stored in the file, for schema checks."""
    return spark.read.parquet(table_path(root, name))


def dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in ("dim_product", "dim_bu", "dim_region", "dim_bu_region")}
