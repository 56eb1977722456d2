"""Report writers: wide forecast files with the keys first, then the months.

Reports are written as a folder of part files (CSV with a header by
default, or Parquet), so every task writes its own share. A sorted report is
range-partitioned on the keys, which keeps part files in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: An empty field is NULL and a quoted empty field an empty string; that takes a NULL mark other than "".
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true",
                    "nullValue": "\x01null"}


def sort_report(df: DataFrame, keys) -> DataFrame:
    """Ascending by the keys, NULLs first, strings by code point."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def write_report(df: DataFrame, path: str, fmt: str = "csv", sort_keys=None,
                 mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write a report folder. ``single_file`` is for small reports only."""
    out = sort_report(df, sort_keys) if sort_keys else df
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a report written by ``write_report`` back with its schema."""
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(schema).parquet(path)
