"""Order-aware helpers that stay balanced when one key or seller holds a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """The row with the lowest ``order`` per key, its NULL values included.

    Written as ``min(order)`` and ``min_by(column, order)`` so Spark aggregates
    partially before the shuffle: a hot key costs one buffer per map task, not one
    task holding all of its rows. With numeric columns the buffers are fixed-width and
    Spark hash-aggregates. ``order`` must be unique within a key.
    """
    return df.groupBy(*keys).agg(
        F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in columns]
    )


def redealt(per_key: DataFrame, column: str) -> DataFrame:
    """A table of one row per key, dealt out by ``column`` instead of its key.

    Joined as it comes from its aggregation, such a table ties the join to the
    aggregation's partitions, and all lines of a hot key stay in one task. Dealt out by
    another column it is shuffled for the join like the lines are, so adaptive execution
    may split the hot key. ``column`` should have many values.
    """
    return per_key.repartition(F.col(column))


def with_buckets(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    bucket_key: Column | None = None,
    rows_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Add ``_b``: a bucket number that never decreases along ``order`` within each group.

    Each group is cut into about rows / ``rows_per_bucket`` equal-width ranges of
    ``bucket_key`` (a number that never decreases along ``order``; ``order`` itself by
    default), taken from one exact aggregate per group. That table has one row per
    group (callers group by seller), so it is broadcast without a counting pass. A hot
    group is thereby split across many buckets, and every step is a pure function of
    the data, so retries agree.
    """
    key = (F.col(order) if bucket_key is None else bucket_key).cast("long")
    keyed = df.withColumn("_bk", key)
    stats = keyed.groupBy(*group).agg(
        F.min("_bk").alias("_lo"), F.max("_bk").alias("_hi"), F.count(F.lit(1)).alias("_rows")
    )
    buckets = F.ceil(F.col("_rows") / F.lit(rows_per_bucket))
    stats = stats.select(*group, "_lo", (((F.col("_hi") - F.col("_lo")) / buckets).cast("long") + 1).alias("_w"))
    return (
        keyed.join(F.broadcast(stats), list(group))
        .withColumn("_b", F.floor((F.col("_bk") - F.col("_lo")) / F.col("_w")).cast("long"))
        .drop("_bk", "_lo", "_w")
    )


def ordinal_within(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    name: str = "ordinal",
    bucket_key: Column | None = None,
    rows_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Add the 0-based position of each row within its group in ``order`` order.

    A window over the group would put a whole seller into one task. Instead rows are
    numbered inside the buckets of :func:`with_buckets`, and a table of bucket sizes
    (at most groups + rows / ``rows_per_bucket`` rows, so broadcast) supplies each
    bucket's offset. ``order`` must be unique within the group.
    """
    bucketed = with_buckets(df, group, order, bucket_key, rows_per_bucket)
    local = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_b").orderBy(order)) - 1
    )
    sizes = bucketed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        local.join(F.broadcast(offsets), [*group, "_b"])
        .withColumn(name, (F.col("_before") + F.col("_r")).cast("bigint"))
        .drop("_b", "_r", "_before")
    )
