"""Cost backfill: fill missing repricer costs from the seller's buy sheet.

A repricer row whose cost does not read as a plain number takes the cost of the first
buy-sheet line (lowest row_ord, any date, restocks included) with the same product
key. When that first line has no readable cost, later lines are not tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import is_missing, strip_ws
from sellerflow.functions.numbers import PLAIN_NUMBER
from sellerflow.operators.keys import ordinal_within, redealt
from sellerflow.operators.staging import first_purchases

REQUIRED_EXPORT_COLUMNS = ("asin", "cost")


class MissingExportColumns(ValueError):
    """Raised before any job when a repricer export lacks its asin or cost column."""


class UnreadableBuySheetCost(ValueError):
    """Raised by the strict backfill on the first buy-sheet cost it cannot read."""


def require_columns(df: DataFrame, names=REQUIRED_EXPORT_COLUMNS) -> DataFrame:
    """Reject a frame lacking any of ``names`` (case-sensitive) before any work."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingExportColumns(f"export lacks required column(s): {', '.join(missing)}")
    return df


def backfill_costs(repricer: DataFrame, purchases: DataFrame) -> DataFrame:
    """Attach to each staged repricer row the buy-sheet value that fills it.

    Adds source_row_ord (the first matching line, only for rows that need a cost),
    source_cost, new_cost and filled. The row count never changes: the first line per
    key is one row per key, found by a partial aggregation.
    """
    first = first_purchases(purchases).select(
        "tenant", "asin_key", F.col("row_ord").alias("_src_ord"), F.col("cost").alias("_src_cost")
    )
    needs = F.col("cost_value").isNull()
    return (
        repricer.join(redealt(first, "_src_ord"), ["tenant", "asin_key"], "left")
        .withColumn("source_row_ord", F.when(needs, F.col("_src_ord")))
        .withColumn("source_cost", F.when(needs, F.col("_src_cost")))
        .withColumn("new_cost", F.coalesce("cost_value", "source_cost"))
        .withColumn("filled", needs & F.col("source_cost").isNotNull())
        .drop("_src_ord", "_src_cost")
    )


def backfill_audit(backfilled: DataFrame) -> DataFrame:
    """One row per filled cost: 0-based position in the seller's export, key, old text, new value."""
    positioned = ordinal_within(backfilled, ["tenant"], "row_ord", "idx")
    return positioned.filter("filled").select(
        "tenant", "idx", "row_ord", F.col("asin_key").alias("asin"),
        F.col("cost").alias("old_cost"), F.col("new_cost"),
    )


def backfill_summary(backfilled: DataFrame) -> DataFrame:
    """Per seller: rows, rows missing a cost before and after, and rows filled (0 included)."""
    agg = backfilled.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("cost_value").isNull()).alias("missing_before"),
        F.count_if(F.col("filled")).alias("filled"),
    )
    return agg.select(
        "tenant", "rows", "missing_before", "filled", (F.col("missing_before") - F.col("filled")).alias("missing_after")
    )


def bad_buy_costs(raw_purchases: DataFrame) -> DataFrame:
    """Buy-sheet lines whose cogs is present but does not read as money (e.g. 'tbd')."""
    cleaned = strip_ws(F.translate(F.col("cogs"), "$,", ""))
    return raw_purchases.filter(~is_missing("cogs") & ~F.coalesce(cleaned.rlike(PLAIN_NUMBER), F.lit(False)))


def require_readable_costs(raw_purchases: DataFrame) -> None:
    """The strict backfill's guard: raise on the first (lowest row_ord) unreadable buy-sheet cost."""
    first = bad_buy_costs(raw_purchases).groupBy().agg(F.min(F.struct("row_ord", "tenant", "cogs")).alias("b"))
    row = first.first()
    if row is not None and row["b"] is not None:
        b = row["b"]
        raise UnreadableBuySheetCost(f"seller {b['tenant']}: line {b['row_ord']} has cost {b['cogs']!r}")


def strict_check(raw_purchases: DataFrame, repricer: DataFrame) -> DataFrame:
    """Per repricer seller: whether the strict backfill would stop, where first, and how often."""
    bad = bad_buy_costs(raw_purchases).groupBy("tenant").agg(
        F.min("row_ord").alias("first_bad_row_ord"), F.count(F.lit(1)).alias("bad_costs")
    )
    sellers = repricer.select("tenant").distinct()
    return sellers.join(bad, "tenant", "left").select(
        "tenant",
        F.col("first_bad_row_ord").isNull().alias("ok"),
        "first_bad_row_ord",
        F.coalesce("bad_costs", F.lit(0)).cast("bigint").alias("bad_costs"),
    )
