"""Seller-level analytics over the whole purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.operators.keys import with_buckets


def purchase_summary(staged: DataFrame) -> DataFrame:
    """Per seller: lines, distinct keys, units, spend (cost x units where both known), date range."""
    return staged.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("asin_key").alias("products"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum(F.col("cost") * F.col("units")).alias("spend"),
        F.min("purchase_day").alias("first_day"),
        F.max("purchase_day").alias("last_day"),
    )


def top_keys_by_units(staged: DataFrame, n: int = 10) -> DataFrame:
    """Per seller the ``n`` keys with the most units (unreadable units count 0), ties by key.

    Keys are aggregated first; the ranking window then carries a row limit, which
    Spark applies per partition before the shuffle (WindowGroupLimit).
    """
    per_key = (
        staged.filter(F.col("asin_key").isNotNull())
        .groupBy("tenant", "asin_key")
        .agg(F.sum(F.coalesce("units", F.lit(0))).cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    w = Window.partitionBy("tenant").orderBy(F.col("units").desc(), F.col("asin_key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("tenant", "rank", "asin_key", "units", "lines")


def cost_history(staged: DataFrame) -> DataFrame:
    """Per (seller, key): purchases, costed lines, cost range, first / last cost and changes.

    ``changes`` counts costed lines whose cost differs from the previous costed line of
    the key. Each line is compared with its predecessor inside a range-partitioned
    sort of (tenant, key, row_ord), so a hot key is split across tasks; the first line
    of each partition is then compared with the last line of the previous partition
    through a table of one row per (partition, key).
    """
    keyed = staged.filter(F.col("asin_key").isNotNull()).select("tenant", "asin_key", "row_ord", "cost")
    costed_order = F.when(F.col("cost").isNotNull(), F.col("row_ord"))
    stats = keyed.groupBy("tenant", "asin_key").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("cost").alias("costed"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.min_by("cost", costed_order).alias("first_cost"),
        F.max_by("cost", costed_order).alias("last_cost"),
    )
    changes = count_changes(keyed.filter(F.col("cost").isNotNull()), ["tenant", "asin_key"], "row_ord", "cost")
    return stats.join(changes, ["tenant", "asin_key"], "left").select(
        "tenant", "asin_key", "purchases", F.col("costed").cast("bigint").alias("costed"),
        "min_cost", "max_cost", "first_cost", "last_cost",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
    )


def count_changes(
    df: DataFrame, group: list[str], order: str, value: str, rows_per_bucket: int = 1_000_000
) -> DataFrame:
    """Per group, how many rows hold a value different from the previous row's (in ``order``).

    Rows are cut into the deterministic buckets of :func:`with_buckets` by the first column
    of ``group`` alone, so a hot group is split across tasks and the table of buckets has a
    row for each seller, not for each product. Inside a bucket, ``lag`` compares neighbours; each
    bucket's first row is compared with the previous bucket's last row through a table
    of one row per (group, bucket).
    """
    bucketed = with_buckets(df, group[:1], order, rows_per_bucket=rows_per_bucket)
    w = Window.partitionBy(*group, "_b").orderBy(order)
    local = bucketed.withColumn("_prev", F.lag(value).over(w))
    inner = local.groupBy(*group).agg(
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value))).alias("_inner")
    )
    edges = bucketed.groupBy(*group, "_b").agg(
        F.min_by(value, order).alias("_head"), F.max_by(value, order).alias("_tail")
    )
    seq = Window.partitionBy(*group).orderBy("_b")
    crossings = (
        edges.withColumn("_before", F.lag("_tail").over(seq))
        .filter(F.col("_before").isNotNull())
        .groupBy(*group)
        .agg(F.count_if(F.col("_before") != F.col("_head")).alias("_cross"))
    )
    return inner.join(crossings, group, "left").select(
        *group, (F.col("_inner") + F.coalesce("_cross", F.lit(0))).alias("changes")
    )


def late_lines(staged: DataFrame) -> DataFrame:
    """Lines that landed after the shared daily mark had already passed their date.

    A daily run on landing day d holds the latest purchase date among lines that
    landed on earlier days. That mark is computed on a table with one row per landing
    day (bounded by the calendar, so it is broadcast) and joined back.
    """
    dated = staged.filter(F.col("purchase_day").isNotNull()).withColumn("_land", F.to_date("landed_at"))
    per_day = dated.groupBy("_land").agg(F.max("purchase_day").alias("_day_max"))
    days = Window.orderBy("_land").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("_land", F.max("_day_max").over(days).alias("passed_by"))
    joined = dated.join(marks, "_land")
    return joined.filter(F.col("passed_by") > F.col("purchase_day")).select(
        "tenant", "row_ord", "purchase_day", "landed_at", "passed_by",
        F.datediff("_land", "purchase_day").cast("int").alias("days_late"),
    )


def approx_products(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per seller: exact line count and a HyperLogLog++ estimate of distinct keys."""
    return staged.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("asin_key", rsd).cast("bigint").alias("products")
    )


def approx_cost_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per seller with costs: exact count and approximate median / 90th percentile unit cost."""
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return (
        staged.filter(F.col("cost").isNotNull())
        .groupBy("tenant")
        .agg(F.count(F.lit(1)).alias("costed"), q.alias("_q"))
        .select("tenant", "costed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def catalog_coverage(catalog: DataFrame, staged: DataFrame) -> DataFrame:
    """Per catalog seller: rows, keys, rows missing a cost and how many of those the buy sheet could fill."""
    fillable = (
        staged.filter(F.col("asin_key").isNotNull() & F.col("cost").isNotNull())
        .select("tenant", "asin_key")
        .distinct()
        .withColumn("_fillable", F.lit(True))
    )
    joined = catalog.join(fillable, ["tenant", "asin_key"], "left")
    agg = joined.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("asin_key").alias("keys"),
        F.count_if(F.col("cost").isNull()).alias("missing_rows"),
        F.count_if(F.col("cost").isNull() & F.col("_fillable").isNotNull()).alias("fillable_rows"),
    )
    return agg.withColumn("coverage", (F.col("rows") - F.col("missing_rows")) / F.col("rows"))


def duplicate_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Catalog keys held in two or more rows: row and SKU counts, first SKU, cost disagreement."""
    keyed = catalog.filter(F.col("asin_key").isNotNull())
    return (
        keyed.groupBy("tenant", "asin_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("sku").alias("skus"),
            F.min(F.struct("row_ord", "sku")).alias("_first"),
            F.count_distinct("cost").alias("distinct_costs"),
            F.bool_or(F.col("cost").isNull()).alias("has_null_cost"),
        )
        .filter(F.col("rows") >= 2)
        .select(
            "tenant", "asin_key", "rows", "skus", F.col("_first.sku").alias("first_sku"),
            "distinct_costs", "has_null_cost",
        )
    )
