"""Mixing the documents of several sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, over again if its target exceeds what it
has. A document's virtual finish time is the number of its source's words up to its end, divided
by the source's target, so that all sources reach their targets at time 1. The mix is what all
queues hold in the order of finish times, cut off at the total budget.

Running totals within a source and over the whole mix are taken in two levels, about as many
ranges as there are rows in each. No task therefore sees more than the square root of all rows
and its own range, also where one source holds most documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.llm.batches import save

SPACES = " \t\n\x0b\x0c\r"


def word_count(text: str) -> Column:
    """Number of stretches without ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, SPACES, "")), F.lit(0)).cast("bigint")


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = save(
        sorted_rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "mixing"
    )
    parts = stored.groupBy("_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row for each partition of the sort.
    return stored.join(F.broadcast(starts), "_part").select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"))


def total_before(rows: DataFrame, value: str, group: Sequence[str], part: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows of their group.

    ``part`` numbers ranges of ``order``: only the rows of a range are sorted together.
    """
    keys = [*group, part]
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    starts = parts.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(starts, keys).withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside")


def cycled_weights(docs: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``source`` and ``weight`` of every source: the given weights in turn, by code point, null last."""
    placed = in_order(docs.select("source").distinct(), F.asc_nulls_last("source"))
    return placed.select("source", F.get(F.lit(list(weights)), (F.col("place") % len(weights)).cast("int")).alias("weight"))


def targets(sources: DataFrame, budget: int, most: int) -> Column:
    """Each source's share of ``budget`` by ``weight``, at most ``most`` times its ``source_size``.

    What a source cannot take is shared by weight among those that can. Each round sums up one
    stored row a source and adds the sources that reach their limit; mostly a few rounds do.
    """
    limit, level, full = F.col("source_size") * most, 0.0, -1
    while True:
        over = limit <= F.col("weight") * level
        row = sources.agg(
            F.count_if(over).alias("full"),
            F.coalesce(F.sum(F.when(over, limit)), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0)).alias("open"),
        ).head()
        if row["full"] == full or not row["open"]:
            share = F.col("weight") * level if row["open"] else limit
            return F.when(F.col("weight") > 0, F.least(limit, share)).otherwise(0).cast("double")
        full, level = row["full"], (budget - row["given"]) / row["open"]


def mix(docs: DataFrame, weights: DataFrame, budget: int | None = None, most: int = 3) -> DataFrame:
    """How many words of each document a mix of ``budget`` words takes (by default as many as there are).

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has a positive ``weight`` for
    each ``source``, and a source without one is left out of the mix. Returned for every row of
    ``docs``: ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (its source's words in
    the mix), ``taken`` (repeats counted, at most ``most`` times its size) and ``position`` (the
    words before it in the mix where it first occurs, null if it does not).

    Each source takes its target to the word: the document in which that ends is cut there. Null
    texts count as empty and a null source is one of its own. Repeated rows are documents of
    their own. The same documents give the same mix however they are stored.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.monotonically_increasing_id().alias("row"))
    sized = save(sized, "mixing")
    own = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    given = weights.groupBy("source").agg(F.max("weight").alias("weight")).withColumnRenamed("source", "_source")
    numbered = own.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = in_order(numbered.fillna(0, ["weight"]), F.asc_nulls_last("source")).withColumnRenamed("place", "queue")
    totals = sources.agg(F.sum("source_size").alias("words"), F.sum("rows").alias("rows")).head()
    budget = totals["words"] or 0 if budget is None else budget
    sources = save(sources.withColumn("target", targets(sources, budget, most)), "mixing").withColumnRenamed("source", "_source")
    known = sized.join(sources, F.col("source").eqNullSafe(F.col("_source")))

    shuffled = F.xxhash64("doc_id")
    ranges = F.ceil(F.sqrt("rows"))
    queued = known.where("size > 0 and target > 0").select(
        "row", "doc_id", "size", "source_size", "target", "queue", shuffled.alias("shuffled"),
        F.floor((shuffled / 2.0**64 + 0.5) * ranges).alias("part"),
    )
    queued = total_before(queued, "size", ["queue"], "part", ["shuffled", "doc_id", "size"], "before")
    rounds = F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1)
    start = F.col("round") * F.col("source_size") + F.col("before")
    served = queued.withColumn("round", F.explode(rounds)).withColumn("start", start)
    served = served.withColumn("words", F.least("size", F.ceil("target") - F.col("start"))).where("words > 0")
    served = served.select("row", "queue", "start", "words", ((F.col("start") + F.col("words")) / F.col("target")).alias("finish"))
    # Every stretch of virtual time serves the same number of words, so equal stretches make even ranges.
    stretch = F.floor(F.col("finish") * math.isqrt(totals["rows"] or 0))
    ordered = total_before(served.withColumn("part", stretch), "words", [], "part", ["finish", "queue", "start"], "position")
    mixed = ordered.where(F.col("position") < budget).groupBy("row").agg(
        F.sum(F.least("words", F.lit(budget) - F.col("position"))).alias("taken"), F.min("position").alias("position")
    )
    return known.join(mixed, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "position"
    )
