"""CSV exports of the history and the goals, read with their declared schemas.

Exports from spreadsheets and databases come with a UTF-8 byte-order mark,
CRLF line ends, quoted numbers and no final newline; Spark's CSV reader
takes all four. Types always come from the declared schema, never from
inference, and a malformed line fails the read (``FAILFAST``). Quotes inside
quoted fields are doubled. Empty fields read as NULL, quoted empty ones as
empty text, and the text ``NaN`` as NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revcast.catalog import GOALS_SCHEMA, HISTORY_SCHEMA

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nanValue": "NaN",
    # Any mark but "" keeps quoted empty fields apart from empty ones.
    "nullValue": "\x01null",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read headed CSV files with ``schema``.

    ``multiline`` allows line breaks inside quoted fields, at the price of
    reading each file in one task; turn it off for very large files without any.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)


def read_history_csv(spark: SparkSession, path: str, schema: T.StructType = HISTORY_SCHEMA,
                     multiline: bool = True) -> DataFrame:
    """The wide history from its CSV export."""
    return read_csv(spark, path, schema, multiline)


def read_goals_csv(spark: SparkSession, path: str, schema: T.StructType = GOALS_SCHEMA) -> DataFrame:
    """The goal table from its CSV form (amounts may be quoted whole numbers)."""
    return read_csv(spark, path, schema)
