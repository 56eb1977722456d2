"""The account dimension: one row per account, with what most of its history rows say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("account_name", "industry", "account_size")


def account_dimension(history: DataFrame, postings: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """One row per ``master_account_id`` of either table: its ``attributes``, and whether its rows contradict each other.

    Each attribute is the value that most history rows of the account carry,
    exactly as written; of equally frequent ones the first by code point. It is
    NULL for accounts that only the feed knows. ``conflicting`` marks accounts
    with several values of an attribute. Values are counted with map-side
    combine, so an account with very many rows costs no more than another.
    """
    values = history.select("master_account_id", F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])))
    known = postings.select("master_account_id", F.lit(None).cast("string").alias("attribute"),
                            F.lit(None).cast("string").alias("value"))
    counts = values.unionAll(known).where("master_account_id IS NOT NULL") \
        .groupBy("master_account_id", "attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
    of = lambda a: (F.col("attribute") == a) & F.col("value").isNotNull()
    most = [F.min(F.when(of(a), F.struct(-F.col("rows"), "value")))["value"].alias(a) for a in attributes]
    conflicting = F.greatest(*[F.count(F.when(of(a), 1)) for a in attributes]) > 1
    return counts.groupBy("master_account_id").agg(*most, conflicting.alias("conflicting"))
