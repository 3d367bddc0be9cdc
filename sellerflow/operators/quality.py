"""Buy-sheet quality: rejected lines, per-seller scores, missing-value profiles, double entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import MISSING_TOKENS, is_missing, mentions_replen, strip_ws
from sellerflow.functions.numbers import PLAIN_NUMBER
from sellerflow.operators.keys import redealt
from sellerflow.sources.tables import SHEET_TEXT_COLUMNS

REJECT_REASONS = ("bad_date", "blank_key", "bad_cost", "bad_price")


def _money_text_ok(c: str) -> Column:
    cleaned = strip_ws(F.translate(F.col(c), "$,", ""))
    return F.coalesce(cleaned.rlike(PLAIN_NUMBER), F.lit(False))


def reject_conditions(staged: DataFrame) -> dict[str, tuple[Column, str]]:
    """Reason -> (condition, raw column) over a staged buy sheet."""
    return {
        "bad_date": (F.col("purchase_ts").isNull(), "purchase_date"),
        "blank_key": (F.col("asin_key").isNull(), "asin"),
        "bad_cost": (~is_missing("cogs") & ~_money_text_ok("cogs"), "cogs"),
        "bad_price": (
            ~is_missing("sale_price") & ~_money_text_ok("sale_price") & ~mentions_replen("sale_price"),
            "sale_price",
        ),
    }


def rejects(staged: DataFrame) -> DataFrame:
    """One row per (line, reason) that applies, with the offending raw cell.

    All four tests run in one pass: each line yields an array of the reasons that hold,
    which is exploded - no union of four scans.
    """
    conds = reject_conditions(staged)
    tagged = F.array(
        *[
            F.when(cond, F.struct(F.lit(reason).alias("reason"), F.col(raw).alias("raw_value")))
            for reason, (cond, raw) in conds.items()
        ]
    )
    hits = F.filter(tagged, lambda x: x.isNotNull())
    return staged.select("tenant", "row_ord", F.explode(hits).alias("_r")).select(
        "tenant", "row_ord", "_r.reason", "_r.raw_value"
    )


def sheet_quality(staged: DataFrame) -> DataFrame:
    """Per seller: rows and counts of unreadable dates, blank / padded keys, junk costs and prices, restocks."""
    conds = reject_conditions(staged)
    return staged.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(conds["bad_date"][0]).alias("bad_dates"),
        F.count_if(conds["blank_key"][0]).alias("blank_keys"),
        F.count_if(F.col("asin") != strip_ws("asin")).alias("padded_keys"),
        F.count_if(conds["bad_cost"][0]).alias("bad_costs"),
        F.count_if(conds["bad_price"][0]).alias("bad_prices"),
        F.count_if(mentions_replen("sale_price")).alias("replen"),
    )


def missing_value_profile(raw: DataFrame, columns=SHEET_TEXT_COLUMNS) -> DataFrame:
    """Per seller and column: NULL cells, missing-token cells and otherwise blank cells.

    One aggregation pass computes every count; the small per-seller result is then
    turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col.isin(*MISSING_TOKENS)).alias(f"{c}__token"),
            F.count_if(col.isNotNull() & ~col.isin(*MISSING_TOKENS) & (strip_ws(col) == "")).alias(f"{c}__blank"),
        ]
    wide = raw.groupBy("tenant").agg(*aggs)
    long = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_cells"),
                    F.col(f"{c}__token").alias("token_cells"),
                    F.col(f"{c}__blank").alias("blank_cells"),
                )
                for c in columns
            ]
        )
    )
    return wide.select("tenant", "rows", long.alias("_c")).select(
        "tenant", "_c.column_name", "rows", "_c.null_cells", "_c.token_cells", "_c.blank_cells"
    )


def duplicate_lines(raw: DataFrame, columns=SHEET_TEXT_COLUMNS) -> DataFrame:
    """Lines whose seller has an earlier line with identical content (NULL equals NULL).

    Content is fingerprinted with SHA-256 of its JSON array (which tells NULL from the
    text 'null'); copies are counted per fingerprint with a partial aggregation, so a
    group of copies holding a third of the sheet is combined map-side. Only groups of
    two or more rows are joined back.
    """
    fp = F.sha2(F.to_json(F.array(*[F.col(c) for c in columns])), 256)
    keyed = raw.select("tenant", "row_ord", fp.alias("_fp"))
    groups = (
        keyed.groupBy("tenant", "_fp")
        .agg(F.min("row_ord").alias("first_row_ord"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        keyed.join(redealt(groups, "first_row_ord"), ["tenant", "_fp"])
        .filter(F.col("row_ord") > F.col("first_row_ord"))
        .select("tenant", "row_ord", "first_row_ord", "copies")
    )
