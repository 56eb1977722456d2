"""Load the wide revenue history as forecast input.

The history has one row per series row: key attributes, some descriptive
attributes and one ``rev_YYYY_MM`` column per month. The loader checks the
schema before any row is read, finds the month columns by name (not by
position), orders them by date and drops the descriptive attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revcast.catalog import HISTORY_ATTRIBUTES, SERIES_KEYS
from revcast.functions.months import MonthColumn, find_month_columns, month_label
from revcast.functions.values import sql_ident

_NUMERIC = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.DecimalType)


def check_history_schema(df: DataFrame, keys=SERIES_KEYS) -> tuple[dict[str, str], list[MonthColumn]]:
    """Hold a history's columns against their declaration; return the key name map and month columns.

    Column names match case-insensitively. Attributes have their declared type
    and months are doubles. Raises ``ValueError`` naming every problem: a
    missing key, an attribute of another type, no month columns, or a month
    column that is not double.
    """
    schema = df.schema
    by_lower = {f.name.lower(): f for f in schema.fields}
    problems = [f"missing key column {key!r}" for key in keys if key.lower() not in by_lower]
    for declared in HISTORY_ATTRIBUTES.fields:
        field = by_lower.get(declared.name)
        if field is not None and field.dataType != declared.dataType:
            kind = "key column" if declared.name in keys else "column"
            problems.append(f"{kind} {field.name!r} has type {field.dataType.simpleString()}, not "
                            f"{declared.dataType.simpleString()}")
    key_names = {key: by_lower[key.lower()].name for key in keys if key.lower() in by_lower}
    months = find_month_columns([f.name for f in schema.fields])
    if not months:
        problems.append("no month columns named rev_YYYY_MM")
    for m in months:
        kind = schema[m.name].dataType
        if not isinstance(kind, T.DoubleType):
            wanted = "double" if isinstance(kind, _NUMERIC) else "numeric"
            problems.append(f"month column {m.name!r} has type {kind.simpleString()}, not {wanted}")
    if problems:
        raise ValueError("history schema mismatch: " + "; ".join(problems))
    return key_names, months


def declared_schema(names: list[str]) -> T.StructType:
    """The declared types of a history with columns ``names``: its attributes, and every month it has as double."""
    months = {m.name for m in find_month_columns(names)}
    attributes = {f.name: f.dataType for f in HISTORY_ATTRIBUTES.fields}
    return T.StructType([T.StructField(n, T.DoubleType() if n in months else attributes[n.lower()])
                         for n in names if n in months or n.lower() in attributes])


def read_history(spark: SparkSession, path: str, keys=SERIES_KEYS) -> DataFrame:
    """The Parquet history at ``path``, read with its declared schema; other types fail before any row is read.

    Columns that aren't declared are left out.
    """
    stored = spark.read.parquet(path)
    check_history_schema(stored, keys)
    return spark.read.schema(declared_schema(stored.columns)).parquet(path)


def load_history(df: DataFrame, keys=SERIES_KEYS) -> tuple[DataFrame, list[MonthColumn]]:
    """Keys and month columns of a wide history, values unchanged.

    Returns the projected frame, with keys under their canonical lower-case
    names and months renamed ``rev_YYYY_MM``, plus the month
    columns in date order. Repeated rows are kept.
    """
    key_names, months = check_history_schema(df, keys)
    out_months = [MonthColumn(month_label(m.month), m.month) for m in months]
    q = sql_ident
    key_cols = [f"{q(key_names[k])} AS {q(k)}" for k in keys]
    month_cols = [f"{q(m.name)} AS {q(o.name)}" for m, o in zip(months, out_months)]
    return df.selectExpr(*key_cols, *month_cols), out_months


#: Bucketing columns of a stored history: contained in both the series key and
#: the backtest key, so grouping by either needs no shuffle.
BUCKET_KEYS = ("region", "master_account_id")


def save_history_table(df: DataFrame, table: str, buckets: int, path: str | None = None,
                       mode: str = "overwrite") -> None:
    """Store a history as a table bucketed (and sorted) by ``BUCKET_KEYS``.

    Every later merge of repeated keys, for the forecast or the backtest,
    then reads co-located buckets and skips its shuffle. ``path`` makes it an
    external table at a shared location. Choose ``buckets`` so a bucket holds
    a few hundred megabytes.
    """
    writer = df.write.mode(mode).bucketBy(buckets, *BUCKET_KEYS).sortBy(*BUCKET_KEYS)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
