"""Cleaning the raw wide history before planning.

Names take their dimension's spelling, repeated rows count once, gaps become 0
and rows of one series are added up. Rows that can't be used are set aside with
the reason. The history is joined with each small name table by itself, so it
is only shuffled to merge rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.catalog import SERIES_KEYS
from revcast.functions import values as V
from revcast.functions.months import MonthColumn

#: Key columns with a dimension: its table and name column.
NAMES = {"region": ("dim_region", "region_name"), "bu": ("dim_bu", "bu_name"), "product": ("dim_product", "product_name")}


def _plain(name: Column) -> Column:
    return F.lower(F.btrim(name))


def with_standard_names(history: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Adds ``_region``, ``_bu`` and ``_product``: the dimension's spelling, or NULL if none matches.

    Names match when they are equal without outer spaces and case. Of several
    spellings in the dimension the first by code point is taken.
    """
    out = history
    for column, (table, name) in NAMES.items():
        known = dims[table].groupBy(_plain(F.col(name)).alias(f"_k_{column}")).agg(F.min(name).alias(f"_{column}"))
        out = out.join(known, _plain(out[column]) == known[f"_k_{column}"], "left").drop(f"_k_{column}")
    return out


def standardise(history: DataFrame, months: list[MonthColumn], dims: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The cleaned history (series keys and months), and the rows set aside: unchanged, with ``reason``.

    ``reason`` lists the key columns that are NULL or match no name, joined by commas.
    """
    named = with_standard_names(history, dims)
    reason = F.concat_ws(",", *[F.when(F.col(f"_{c}").isNull(), c) for c in NAMES],
                         F.when(F.col("master_account_id").isNull(), "master_account_id"))
    named = named.withColumn("_reason", reason)
    aside = named.where("_reason != ''").select(*history.columns, F.col("_reason").alias("reason"))
    usable = named.where("_reason = ''").select(*[F.col(f"_{c}").alias(c) if c in NAMES else F.col(V.sql_ident(c))
                                                  for c in history.columns])
    clean = usable.distinct().groupBy(*SERIES_KEYS).agg(*[F.sum(V.zero_if_missing(m.name)).alias(m.name) for m in months])
    return clean, aside
