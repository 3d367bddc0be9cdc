"""Ranked lexical search that scores every different bag of words once.

Only an item's terms matter to its ranking, so each document is reduced to how often it holds the
terms of the searched items, and to its length class m. Documents alike in both are one class:
Spark hashes these bags and compares them whole. The items are scored against one document of a
class, and the best classes are expanded into their documents by ascending doc_id.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.llm.batches import map_column, save

ITEMS = 20_000  # about this many items are searched in one go
SCORES = 2_000_000  # scores held at a time
# Terms are stretches of ASCII letters and digits and all other characters; A to Z in lower case.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


class Items:
    """Searched items with the places of their terms in a common vocabulary."""

    def __init__(self, rows: list[tuple[int, str]]):
        held: dict[int, set[bytes]] = {}
        for item, text in rows:
            held.setdefault(item, set()).update(terms(text or ""))
        self.ids = pa.array(held.keys(), pa.int64())
        self.vocabulary = {term: i for i, term in enumerate(sorted(set().union(*held.values())))}
        pairs = sorted((self.vocabulary[term], item) for item, found in enumerate(held.values()) for term in found)
        term, self.holders = np.array(pairs, int).reshape(-1, 2).T
        self.ends = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))

    def scores(self, values: np.ndarray, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Sums of ``values`` by row and item over the terms that the item has."""
        times = np.diff(self.ends)[term]
        at = np.repeat(self.ends[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        cell = np.repeat(row, times) * len(self.ids) + self.holders[at]
        return np.bincount(cell, np.repeat(values, times), rows * len(self.ids)).reshape(rows, -1).astype("i8")


class Best:
    """The ``k`` best (score, first document, class) of every item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, "i8")
        self.found = np.empty((4, 0), "i8")  # item, score, first, class

    def add(self, scores: np.ndarray, first: np.ndarray, number: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        found = np.hstack([self.found, [item, scores[row, item], first[row], number[row]]])
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.k]
        last = found[:, rank == self.k - 1]
        self.least[last[0]] = last[1]


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and ``bag`` (ids and counts of terms in ``vocabulary``) of each document."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)  # of at most ITEMS items

    def compute(texts: list[str]):
        known, sizes, found = sent.value, [], []
        for text in texts:
            counts = Counter(terms(text))
            sizes.append(counts.total())
            pairs = sorted((known[term], counts[term]) for term in counts.keys() & known.keys())
            found.append(array("I", chain.from_iterable(pairs)).tobytes())
        return sizes, found

    return map_column(docs, "text", compute, "n bigint, bag binary")


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of every entry of a column of bags."""
    values = column.to_pylist()
    term, count = np.frombuffer(b"".join(values), "u4").astype("i8").reshape(-1, 2).T
    return np.repeat(np.arange(len(values)), [len(v) // 8 for v in values]), term, count


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Scores are sums
    over an item's different terms, in whole numbers: a term weighs more the fewer documents hold
    it, its count in a document saturates, and long documents need more of it. Documents without
    a term of the item are not returned, so an item without terms has no rows.

    Null texts have no terms. Rows of ``items`` that share an ``item_id`` are one item. Repeated
    rows of ``docs`` are documents of their own, and equal scores go by ascending doc_id, null last.
    """
    groups = items.count() // ITEMS + 1
    asked = save(items.select("item_id", "text", F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("part")), "search")
    found = None
    for part in range(groups):
        rows = [(r["item_id"], r["text"]) for r in asked.where(F.col("part") == part).collect()]  # about ITEMS
        best = search_items(docs, Items(rows), k)
        found = best if found is None else found.union(best)
    return found


def search_items(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """:func:`search` for items that fit one machine."""
    counted = save(bags(docs, items.vocabulary), "search")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).head()
    length = F.lit(10) + F.expr(f"(90 * n * {total['docs']}) div {max(1, total['terms'])}")
    held = counted.where(F.length("bag") > 0).select("doc_id", length.alias("m"), "bag").withColumn("hash", F.xxhash64("m", "bag"))
    last = F.lit(np.iinfo("i8").max)
    classes = held.groupBy("hash", "m", "bag").agg(F.coalesce(F.min("doc_id"), last).alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = save(classes.withColumn("number", F.monotonically_increasing_id()), "search")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many of a task's documents hold each term."""
        total = np.zeros(len(items.vocabulary), "i8")
        for batch in batches:
            row, term, _ = unpacked(batch.column(0))
            np.add.at(total, term, batch.column(1).to_numpy()[row])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": seen, "n": total[seen]})

    holding = [0] * len(items.vocabulary)
    counts = classes.select("bag", "copies").mapInArrow(holders, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    for term, n in counts.collect():  # as many as the items have terms
        holding[term] = n
    weights = np.array([int(1000 * log((2 * total["docs"] + 2) / (2 * n + 1))) for n in holding], "i8")
    at_once = max(1, SCORES // max(1, len(items.ids)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items.ids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                row, term, count = unpacked(part.column("bag"))
                m = part.column("m").to_numpy()[row]
                values = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m))
                best.add(items.scores(values, row, term, part.num_rows), part.column("first").to_numpy(), part.column("number").to_numpy())
        item, scores, first, number = best.found
        yield pa.RecordBatch.from_pydict({"item": item, "item_id": items.ids.take(item), "score": scores, "first": first, "number": number})

    scored = classes.select("m", "bag", "first", "number").mapInArrow(
        score, "item bigint, item_id bigint, score bigint, first bigint, number bigint"
    )
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    ranked = save(scored.withColumn("rank", F.row_number().over(by_class)).where(F.col("rank") <= k).drop("rank", "first"), "search")
    # The documents of at most k classes an item, and no more than k of each.
    chosen = save(classes.join(ranked.select("number").distinct(), "number").select("number", "hash", "m", "bag"), "search")
    members = held.join(F.broadcast(chosen.select("hash").distinct()), "hash", "left_semi").join(chosen, ["hash", "m", "bag"])
    in_class = Window.partitionBy("number").orderBy(F.asc_nulls_last("doc_id"))
    members = members.select("number", "doc_id").withColumn("place", F.row_number().over(in_class)).where(F.col("place") <= k)
    by_document = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = ranked.join(members, "number").withColumn("rank", F.row_number().over(by_document)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
