"""What purchases should earn, with restocks priced by what their product last sold for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.functions import parse_money
from sellerflow.functions.text import strip_ws
from sellerflow.operators.keys import with_buckets


def expected_profit(staged: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Units, spend, sales and profit for each seller and month of purchase.

    A line without a price of its own, such as a restock, takes that of the nearest earlier line
    of its product. Sellers' sheets are cut into ranges of lines, so a product that is bought all
    the time is split. Within a range a window finds the price. Lines before the range's first
    price are only summed by month, since they share one price: the last of an earlier range.
    """
    units = strip_ws("amount_purchased")
    lines = staged.where("asin_key is not null").select(
        "tenant", "asin_key", "row_ord", "cost",
        F.trunc("purchase_day", "month").alias("month"),
        parse_money("sale_price").alias("_own"),
        F.when(units.rlike("^[0-9]+$"), units.try_cast("bigint")).alias("units"),
    )
    near = Window.partitionBy("tenant", "_b", "asin_key").orderBy("row_ord")
    priced = with_buckets(lines, ["tenant"], "row_ord", rows_per_bucket=rows_per_bucket).withColumn(
        "price", F.last("_own", ignorenulls=True).over(near)
    )
    used = F.col("month").isNotNull() & F.col("cost").isNotNull() & F.col("units").isNotNull()
    open_ = F.col("price").isNull()
    total = lambda value, when: F.coalesce(F.sum(F.when(when, value)), F.lit(0))
    cost, sales = F.col("cost") * F.col("units"), F.col("price") * F.col("units")
    sums = priced.groupBy("tenant", "asin_key", "_b", "month").agg(
        F.max(F.when(F.col("_own").isNotNull(), F.struct("row_ord", "_own"))).alias("_last"),
        F.count(F.when(used, 1)).alias("_used"),
        total(F.col("units"), used).alias("units"),
        total(cost, used).alias("spend"),
        total(sales, used & ~open_).alias("sales"),
        total(cost, used & ~open_).alias("_sold_cost"),
        F.count(F.when(used & open_, 1)).alias("_open"),
        total(F.col("units"), used & open_).alias("_open_units"),
        total(cost, used & open_).alias("_open_cost"),
    )
    earlier = Window.partitionBy("tenant", "asin_key").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    found = sums.withColumn("_before", F.max("_last").over(earlier)["_own"]).where("_used > 0")
    known = F.col("_before").isNotNull()
    return (
        found.withColumn("sales", F.col("sales") + F.coalesce(F.col("_before") * F.col("_open_units"), F.lit(0.0)))
        .withColumn("_sold_cost", F.col("_sold_cost") + F.when(known, F.col("_open_cost")).otherwise(0.0))
        .groupBy("tenant", "month")
        .agg(
            F.sum("units").alias("units"), F.sum("spend").alias("spend"), F.sum("sales").alias("sales"),
            (F.sum("sales") - F.sum("_sold_cost")).alias("profit"),
            F.sum(F.when(known, 0).otherwise(F.col("_open"))).alias("unpriced"),
        )
    )
