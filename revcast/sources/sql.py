"""Ad-hoc SQL over registered tables.

Tables are registered as temporary views under their names, and the text
runs through ``spark.sql`` with named parameters, so values are bound, not
pasted into the text. Errors raise; an empty result is an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_tables(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame] | None = None,
            args: dict | None = None) -> DataFrame:
    """Register ``tables`` and run ``text`` with named parameters ``args`` (``:name``)."""
    register_tables(tables or {})
    return spark.sql(text, args=args) if args else spark.sql(text)


#: The preview query: the first ten rows of an unordered select.
PREVIEW_SQL = "SELECT * FROM account_history LIMIT 10"
