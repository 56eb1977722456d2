"""Load the yearly goal table: one amount per region and business unit.

Validation is part of the plan rather than an extra driver-side job: a
repeated (region, bu) or an amount that is not a number raises while the
query runs, so the load fails instead of returning rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.catalog import GOAL_COLUMN, GOAL_KEYS


def _amount(df: DataFrame, column: str):
    field = df.schema[column]
    c = F.col(column)
    if isinstance(field.dataType, T.StringType):
        parsed = F.trim(c).try_cast("double")
        bad = c.isNotNull() & (F.trim(c) != "") & parsed.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit("goal amount is not a number: "), c))) \
                .otherwise(parsed)
    return c.cast("double")


def load_goals(df: DataFrame, amount: str = GOAL_COLUMN, keys=GOAL_KEYS) -> DataFrame:
    """Goals as ``(region, bu, amount double)``, one row per group.

    Nulls in the amount are kept. A group key that occurs twice fails the
    query. The check groups the (small) goal table by its key, which also
    guarantees the uniqueness that later left joins rely on.
    """
    typed = df.select(*[F.col(k) for k in keys], _amount(df, amount).alias(amount))
    checked = (
        typed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), F.first(amount, ignorenulls=False).alias(amount))
        .select(
            *keys,
            F.when(F.col("_rows") > 1,
                   F.raise_error(F.concat(F.lit("repeated goal key: "),
                                          F.concat_ws(" / ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL"))
                                                               for k in keys]))))
             .otherwise(F.col(amount)).cast("double").alias(amount),
        )
    )
    return checked
