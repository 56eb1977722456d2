"""Name-to-id lookups against the product, business-unit and region dimensions.

Names match exactly, or with ``ignore_case`` whatever their case; spaces
always matter and NULL matches nothing. A row whose product or (business
unit, region) pair has no match is dropped; a name listed twice in a dimension
yields one row per id. The dimension tables are small; the planner broadcasts
them when their size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.session import stored

#: Outcomes of a row's lookups: both parts found, or what is missing.
LOADED, NO_PRODUCT, NO_BU_REGION, NEITHER = OUTCOMES = ("loaded", "product", "bu_region", "both")


def _name(column: Column, ignore_case: bool) -> Column:
    # A case-insensitive collation compares alike, but can't be hashed: every lookup would sort and shuffle the rows.
    return F.lower(column) if ignore_case else column


def bridge_names(dims: dict[str, DataFrame]) -> DataFrame:
    """``(bu_region_id, bu_name, region_name)``: the bridge with its names."""
    bridge = dims["dim_bu_region"]
    return (bridge.join(dims["dim_bu"], "bu_id", "inner")
            .join(dims["dim_region"], "region_id", "inner")
            .select("bu_region_id", "bu_name", "region_name"))


def resolve(df: DataFrame, dims: dict[str, DataFrame], product: str = "product", bu: str = "bu",
            region: str = "region", ignore_case: bool = False) -> DataFrame:
    """Adds ``product_id`` and ``bu_region_id``; unmatched rows drop (inner joins)."""
    same = lambda a, b: _name(a, ignore_case) == _name(b, ignore_case)
    products = dims["dim_product"].select(F.col("product_id"), F.col("product_name").alias("_pname"))
    # One join per small table, each of known size, so that none of them shuffles ``df``.
    units = dims["dim_bu"].select(F.col("bu_id").alias("_bu_id"), F.col("bu_name").alias("_bname"))
    regions = dims["dim_region"].select(F.col("region_id").alias("_region_id"), F.col("region_name").alias("_rname"))
    bridge = dims["dim_bu_region"].select("bu_region_id", F.col("bu_id").alias("_b"), F.col("region_id").alias("_r"))
    out = df.join(products, same(df[product], products["_pname"]), "inner")
    out = out.join(units, same(out[bu], units["_bname"]), "inner").join(regions, same(out[region], regions["_rname"]), "inner")
    out = out.join(bridge, (F.col("_bu_id") == F.col("_b")) & (F.col("_region_id") == F.col("_r")), "inner")
    return out.drop("_pname", "_bname", "_rname", "_bu_id", "_region_id", "_b", "_r")


def with_outcome(df: DataFrame, dims: dict[str, DataFrame], product: str = "product", bu: str = "bu",
                 region: str = "region", ignore_case: bool = False) -> DataFrame:
    """Every row once, with ``product_ids`` and ``bu_region_ids`` (all ids of its names, else empty) and ``outcome``.

    The outcome is one of ``OUTCOMES``. The names of the bridge are written
    before they are looked up, so the planner knows how few they are and does
    not shuffle ``df`` by business unit and region.
    """
    name = lambda column: _name(F.col(column), ignore_case)
    products = dims["dim_product"].where("product_name IS NOT NULL").groupBy(name("product_name").alias("_pname")) \
        .agg(F.collect_list("product_id").alias("product_ids"))
    pairs = stored(bridge_names(dims), "bridge-names").where("bu_name IS NOT NULL AND region_name IS NOT NULL") \
        .groupBy(name("bu_name").alias("_bname"), name("region_name").alias("_rname")) \
        .agg(F.collect_list("bu_region_id").alias("bu_region_ids"))
    out = df.join(products, name(product) == F.col("_pname"), "left")
    out = out.join(pairs, (name(bu) == F.col("_bname")) & (name(region) == F.col("_rname")), "left")
    has_product, has_pair = F.col("product_ids").isNotNull(), F.col("bu_region_ids").isNotNull()
    outcome = (F.when(has_product & has_pair, LOADED).when(has_pair, NO_PRODUCT).when(has_product, NO_BU_REGION)
               .otherwise(NEITHER))
    none = F.array().cast("array<bigint>")
    return out.select(*[df[c] for c in df.columns], F.coalesce("product_ids", none).alias("product_ids"),
                      F.coalesce("bu_region_ids", none).alias("bu_region_ids"), outcome.alias("outcome"))


def unresolved(df: DataFrame, dims: dict[str, DataFrame], product: str = "product", bu: str = "bu",
               region: str = "region", ignore_case: bool = False) -> DataFrame:
    """Rows that ``resolve`` drops, with ``reason``: 'product', 'bu_region' or 'both'."""
    found = with_outcome(df, dims, product, bu, region, ignore_case)
    return found.where(F.col("outcome") != LOADED).select(*df.columns, F.col("outcome").alias("reason"))
