"""Exact nearest vectors by distributed histogram selection.

Every query is scored against every vector. A round counts each query's scores in a few hundred
equal ranges, sums the counts over all tasks, and narrows the query's range to the one that holds
its k-th highest score; a few rounds pin that score exactly. One last pass keeps what scores above
it and, of the vectors that tie with it, those with the smallest ids. Queries go through in groups
of a fixed size, small enough to send to every task, so no vector is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.llm.batches import save

QUERIES = 2_048  # about this many in a group
ROWS = 1_024  # vectors scored at a time
RANGES = 256


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """floor(steps * x) of each component x, as a double; null unless all components are finite."""
    doubles = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, doubles)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by query and vector."""
    largest = max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0))
    if largest**2 * max(1, queries.shape[1]) < 2**53:
        return (queries @ vectors.T).astype("i8")
    return queries.astype("i8") @ vectors.astype("i8").T


class QueryGroup:
    """Some of the queries, with the range of scores that still holds each one's k-th highest."""

    def __init__(self, ids: list[int], vectors: list[list[float]], k: int, longest: float):
        self.ids, self.k = np.array(ids, "i8"), k
        widths = np.array([len(v) for v in vectors])
        self.by_width = {}
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            self.by_width[int(width)] = at, np.array([vectors[i] for i in at], "f8").reshape(len(at), width)
        bound = np.array([np.linalg.norm(v) for v in vectors]) * longest
        self.high = np.ceil(np.minimum(bound, 2.0**61)).astype("i8")
        self.low = -self.high
        self.above = np.zeros(len(ids), "i8")  # scores known to lie over the range

    @property
    def step(self) -> np.ndarray:
        return (self.high - self.low) // RANGES + 1

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(places of queries, ids of vectors, scores), where a query's own id scores below all."""
        for batch in batches:
            widths = pc.list_value_length(batch.column("vector"))
            for width, (at, queries) in self.by_width.items():
                rows = batch.filter(pc.equal(widths, width))
                for start in range(0, rows.num_rows, ROWS):
                    part = rows.slice(start, ROWS)
                    ids = part.column("vec_id").to_numpy()
                    found = products(queries, part.column("vector").flatten().to_numpy().reshape(len(ids), width))
                    found[self.ids[at][:, None] == ids] = np.iinfo("i8").min
                    yield at, ids, found

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's scores by query and range, from the highest range down to its own k-th score.

        No k-th score of all tasks together lies below that of one task, so lower ranges don't matter.
        """
        counts = np.zeros((len(self.ids), RANGES), "i8")
        low, high, step = self.low[:, None], self.high[:, None], self.step[:, None]
        for at, _, found in self.scores(batches):
            query, vector = np.nonzero((found >= low[at]) & (found <= high[at]))
            place = (found[query, vector] - self.low[at][query]) // self.step[at][query]
            counts += np.bincount(at[query] * RANGES + place, minlength=counts.size).reshape(counts.shape)
        higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (higher < self.k))
        yield pa.RecordBatch.from_pydict({"query": query, "place": place, "n": counts[query, place]})

    def narrow(self, vectors: DataFrame) -> None:
        """One round: move each range to the part that holds the k-th highest score."""
        counts = vectors.mapInArrow(self.count, "query bigint, place bigint, n bigint").groupBy("query", "place").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("place"))
        ranked = counts.withColumn("to_here", F.sum("n").over(down))
        missing = F.lit(self.k) - F.element_at(F.lit(self.above.tolist()), (F.col("query") + 1).cast("int"))
        holding = ranked.where((F.col("to_here") >= missing) & (F.col("to_here") - F.col("n") < missing))
        rows = holding.select("query", "place", (F.col("to_here") - F.col("n")).alias("over")).collect()  # one a query at most
        step, found = self.step, np.zeros(len(self.ids), bool)
        for query, place, over in rows:
            found[query] = True
            self.low[query] += place * step[query]
            self.high[query] = min(self.high[query], self.low[query] + step[query] - 1)
            self.above[query] += over
        # Fewer than k candidates in all: everything is kept.
        self.low[~found] = self.high[~found] = np.iinfo("i8").min + 1
        self.above[~found] = 0

    def keep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What scores above the k-th score, and as many ties with it as could be needed."""
        for at, ids, found in self.scores(batches):
            kth = self.low[at][:, None]
            query, vector = np.nonzero(found > kth)
            ties, tied = np.nonzero(found == kth)
            order = np.lexsort((ids[tied], ties))
            ties, tied = ties[order], tied[order]
            nth = np.arange(len(ties)) - np.searchsorted(ties, ties)
            few = nth < self.k - self.above[at][ties]
            query, vector = np.concatenate([query, ties[few]]), np.concatenate([vector, tied[few]])
            yield pa.RecordBatch.from_pydict(
                {"query": at[query], "query_id": self.ids[at][query], "vec_id": ids[vector], "score": found[query, vector]}
            )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as doubles; rows where
    either is null take no part. A query is not compared with rows of its own id. Ties go to the
    smaller vec_id; a query with fewer than ``k`` candidates returns them all, and vectors of
    another length than its own are none. A candidate that is repeated counts as often as it
    occurs; a repeated query is answered once.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    searched = save(vectors.where(usable).select(F.col("vec_id").cast("bigint"), "vector"), "topk")
    asked = queries.where(usable).select(F.col("vec_id").cast("bigint"), "vector").distinct()
    groups = asked.count() // QUERIES + 1
    asked = save(asked.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups))), "topk")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = searched.agg(F.sqrt(F.max(square))).head()[0] or 0.0
    ranked = None
    for part in range(groups):
        rows = asked.where(F.col("part") == part).collect()  # a group: its size does not grow
        if not rows:
            continue
        group = QueryGroup([r["vec_id"] for r in rows], [r["vector"] for r in rows], k, longest)
        while (group.high > group.low).any():
            group.narrow(searched)
        kept = searched.mapInArrow(group.keep, "query bigint, query_id bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        best = save(kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "topk")
        ranked = best if ranked is None else ranked.union(best)
    if ranked is None:
        ranked = asked.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return ranked.select("query_id", "rank", "vec_id", "score")
