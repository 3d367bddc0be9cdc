"""Suggested unit costs for purchase lines whose cost is missing.

A line's suggestion comes from the first level that has evidence:

1. ``same_asin``  - median cost of the seller's costed lines of the same key;
2. ``catalog``    - the cost on the key's first catalog row;
3. ``similar_name`` - median cost of the seller's costed lines whose product name,
   lower-cased with digits and punctuation removed, is the same (pack sizes and
   counts differ, the product does not).

Medians are ``percentile_approx`` aggregations, computed with partial aggregation per
group, so a key holding a third of the lines is summarised map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.operators.keys import redealt

ACCURACY = 10_000


def name_key(c: str = "product_name") -> Column:
    """Product name reduced to its words: lower case, letters only, single spaces; NULL when empty."""
    words = F.trim(F.regexp_replace(F.lower(F.col(c)), r"[^\p{L}]+", " "))
    return F.when(words != "", words)


def cost_model(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Median costs of costed lines per (tenant, key) and per (tenant, name key)."""
    costed = training.filter(F.col("cost").isNotNull())
    by_key = (
        costed.filter(F.col("asin_key").isNotNull())
        .groupBy("tenant", "asin_key")
        .agg(F.percentile_approx("cost", 0.5, ACCURACY).alias("_key_cost"), F.count(F.lit(1)).alias("_key_n"))
    )
    by_name = (
        costed.withColumn("_name", name_key())
        .filter(F.col("_name").isNotNull())
        .groupBy("tenant", "_name")
        .agg(F.percentile_approx("cost", 0.5, ACCURACY).alias("_name_cost"), F.count(F.lit(1)).alias("_name_n"))
    )
    return by_key, by_name


def suggest_costs(targets: DataFrame, training: DataFrame, catalog_first: DataFrame) -> DataFrame:
    """Suggested cost, its basis and the number of lines behind it, for each target line.

    ``targets`` and ``training`` are staged buy-sheet lines; ``catalog_first`` is
    :func:`catalog_first_rows`. Columns: tenant, row_ord, asin_key, suggested_cost,
    basis, support.
    """
    by_key, by_name = cost_model(training)
    catalog = catalog_first.select("tenant", "asin_key", "catalog_cost").where("catalog_cost is not null")
    bought = F.col("_key_cost").isNotNull()
    # One table of all that is known of a key, so that the lines are joined to it once.
    known = by_key.join(catalog, ["tenant", "asin_key"], "full").select(
        "tenant", "asin_key",
        F.coalesce("_key_cost", "catalog_cost").alias("_cost"),
        F.when(bought, "same_asin").otherwise("catalog").alias("_basis"),
        F.when(bought, F.col("_key_n")).otherwise(1).alias("_support"),
    )
    t = (
        targets.withColumn("_name", name_key())
        .join(redealt(known, "_cost"), ["tenant", "asin_key"], "left")
        .join(redealt(by_name, "_name_cost"), ["tenant", "_name"], "left")
    )
    return t.select(
        "tenant", "row_ord", "asin_key",
        F.coalesce("_cost", "_name_cost").alias("suggested_cost"),
        F.coalesce("_basis", F.when(F.col("_name_cost").isNotNull(), "similar_name")).alias("basis"),
        F.coalesce("_support", "_name_n", F.lit(0)).cast("bigint").alias("support"),
    )
