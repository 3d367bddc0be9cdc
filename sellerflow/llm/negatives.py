"""Hard negatives of anchor vectors, found exactly with a tree of multiway hyperplane splits.

One more component makes all vectors equally long; an anchor has zero there. High inner products
are then short distances, and a window of scores is an annulus around the anchor. Each node of the
tree deals vectors to the nearest of a few split points and keeps, for every split point, the range
of its distances to each sibling's vectors. By the triangle inequality a sibling whose range
cannot meet the annulus is passed over. In the leaves that remain every score is computed.

The tree is fitted on a bounded sample, the ranges are measured on all vectors. The sample's own
scores narrow each window before the search: nothing below the k-th highest there can be among the
k highest of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.llm.batches import save, some_rows
from sellerflow.llm.topk import products

SAMPLE = 8_192  # vectors the tree is fitted on
SPLITS = 8  # split points of a node
LEAF = 8_192  # vectors a leaf should hold, and most of them compared in one group
ANCHORS = 1_024  # about this many anchors compared in one group
ROWS = 1_024  # vectors handled at a time elsewhere
LOWEST, HIGHEST = np.iinfo("i8").min, np.iinfo("i8").max


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes, values = pc.list_value_length(column).to_numpy(zero_copy_only=False), column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = values
    return filled


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS))


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, columns) of each row's ``k`` highest allowed scores, the first of equal ones."""
    masked = np.where(allowed, scores, LOWEST)
    if masked.shape[1] > k:
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    few = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[few], column[few]


class SplitTree:
    """Split points by node, and for every two of a node's children the range of distances between them."""

    def __init__(self, sample: np.ndarray, longest: float, leaf: float):
        self.longest, self.leaves = longest, 0
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []  # numbers of nodes, or -1 - number of a leaf
        self.grow(self.lifted(sample), leaf)
        self.ranges = np.empty((2, len(self.points), SPLITS, SPLITS))  # nearest and farthest by node, split point, child

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the component that makes all as long as the longest."""
        rest = self.longest**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.hstack([vectors, np.sqrt(np.maximum(rest, 0))[:, None]])

    @staticmethod
    def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
        squares = np.einsum("ij,ij->i", vectors, vectors)[:, None] + np.einsum("ij,ij->i", points, points)
        return np.sqrt(np.maximum(squares - 2 * vectors @ points.T, 0))

    def grow(self, sample: np.ndarray, leaf: float) -> int:
        if len(sample) > max(leaf, SPLITS):
            # Points far from one another, of a few candidates so that outliers are rarely taken.
            some = sample[: 3 * SPLITS]
            chosen = [0]
            while len(chosen) < SPLITS:
                chosen.append(int(self.distances(some, some[chosen]).min(axis=1).argmax()))
            points = some[chosen]
            nearest = self.distances(sample, points).argmin(axis=1)
            if np.ptp(nearest):
                node = len(self.points)
                self.points.append(points)
                self.children.append([])
                self.children[node] = [self.grow(sample[nearest == i], leaf) for i in range(SPLITS)]
                return node
        self.leaves += 1
        return -self.leaves

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(node, places of vectors, their distances to its split points, nearest one) down to the leaves.

        A leaf comes as (-1 - number, places, empty, empty).
        """
        none = np.empty(0)
        open_ = [(0 if self.points else -1, np.arange(len(vectors)))]
        while open_:
            node, at = open_.pop()
            if node < 0 or not len(at):
                yield min(node, -1), at, none, none
                continue
            far = self.distances(vectors[at], self.points[node])
            nearest = far.argmin(axis=1)
            yield node, at, far, nearest
            open_ += [(child, at[nearest == i]) for i, child in enumerate(self.children[node])]

    def measured(self, vectors: np.ndarray, ranges: np.ndarray) -> None:
        """Widen ``ranges`` to hold the vectors' distances."""
        for node, _, far, nearest in self.descend(vectors):
            for child in np.unique(nearest).astype(int):
                part = far[nearest == child]
                ranges[0, node, :, child] = np.minimum(ranges[0, node, :, child], part.min(axis=0))
                ranges[1, node, :, child] = np.maximum(ranges[1, node, :, child], part.max(axis=0))

    def leaves_for(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places of anchors, leaves) where vectors with scores from ``low`` to ``high`` may be."""
        square = np.einsum("ij,ij->i", anchors, anchors) + self.longest**2
        slack = 1e-5 * self.longest  # more than distances can be off by rounding
        inner = np.sqrt(np.maximum(square - 2.0 * high, 0)) - slack
        outer = np.sqrt(np.maximum(square - 2.0 * low, 0)) + slack
        anchors = np.hstack([anchors, np.zeros((len(anchors), 1))])
        none = np.empty(0, "i8")
        found, open_ = [(none, none)], [(0 if self.points else -1, np.arange(len(anchors)))]
        while open_:
            node, at = open_.pop()
            if node < 0:
                found.append((at, np.full(len(at), -1 - node)))
                continue
            far = self.distances(anchors[at], self.points[node])[:, :, None]
            nearest, farthest = self.ranges[:, node]
            near_enough = (far - farthest <= outer[at, None, None]) & (nearest - far <= outer[at, None, None])
            may_hold = (near_enough & (far + farthest >= inner[at, None, None])).all(axis=1)
            open_ += [(child, at[may_hold[:, i]]) for i, child in enumerate(self.children[node])]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class Index:
    """Labelled vectors dealt to the leaves of a :class:`SplitTree`."""

    def __init__(self, vectors: DataFrame):
        """``vectors`` is a stored table of ``vec_id``, ``label`` and ``vector`` without nulls."""
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width"), F.sqrt(F.max(square)).alias("longest")).head()
        self.width = width = size["width"] or 0
        sample = some_rows(vectors, "vec_id", SAMPLE, size["n"]).toArrow()
        self.sample = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), matrix(sample["vector"], width)
        leaf = LEAF * sample.num_rows / max(size["n"], 1)
        self.tree = tree = SplitTree(self.sample[2], size["longest"] or 0.0, leaf)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranges = np.stack([np.full(tree.ranges.shape[1:], np.inf), np.full(tree.ranges.shape[1:], -np.inf)])
            for batch in sliced(batches):
                tree.measured(tree.lifted(matrix(batch.column(0), width)), ranges)
            place = np.flatnonzero(ranges[0] <= ranges[1])
            yield pa.RecordBatch.from_pydict({"place": place, "low": ranges[0].flat[place], "high": ranges[1].flat[place]})

        tree.ranges[0], tree.ranges[1] = np.inf, -np.inf
        found = vectors.select("vector").mapInArrow(measure, "place bigint, low double, high double")
        for place, low, high in found.groupBy("place").agg(F.min("low"), F.max("high")).collect():  # bounded by the tree
            tree.ranges[0].flat[place], tree.ranges[1].flat[place] = low, high

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches):
                leaf = np.empty(batch.num_rows, "i4")
                for node, at, _, _ in tree.descend(tree.lifted(matrix(batch.column("vector"), width))):
                    if node < 0:
                        leaf[at] = -1 - node
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

        schema = "vec_id bigint, label bigint, vector array<double>, leaf int"
        self.vectors = save(vectors.select("vec_id", "label", "vector").mapInArrow(deal, schema), "negatives")

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` highest scores in every window of each anchor, as stored rows.

        ``anchors`` has ``anchor`` (a number of its own), ``vec_id``, ``label``, ``vector`` and
        ``windows``, an array of (window, low, high) with both limits included. Only vectors of
        the anchor's label, or only of others, count, and none of its own vec_id. Returned are
        ``anchor``, ``window``, ``rank``, ``vec_id`` and ``score``.
        """
        tree, width = self.tree, self.width
        sent = anchors.sparkSession.sparkContext.broadcast(self.sample)  # of SAMPLE vectors

        def windows_of(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
            """The row of every window, and its number and limits."""
            lists = table.column("windows")
            lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            return row, [x.to_numpy() for x in lists.flatten().flatten()]

        def best(table, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
            """(places of windows, places of vectors, scores) of the k highest in each window."""
            row, (_, low, high) = windows_of(table)
            scores = products(matrix(table.column("vector"), width), vectors)
            own, label = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
            counts = ((label[:, None] == labels) == same_label) & (own[:, None] != ids)
            for start in range(0, len(row), 128):
                at = row[start : start + 128]
                found, limits = scores[at], slice(start, start + 128)
                window, vector = highest(found, counts[at] & (found >= low[limits, None]) & (found <= high[limits, None]), k)
                yield start + window, vector, found[window, vector]

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Every anchor once for each leaf to search, its windows narrowed by the sample."""
            for batch in (b.slice(s, 256) for b in batches for s in range(0, b.num_rows, 256)):
                row, (number, low, high) = windows_of(batch)
                low = low.copy()
                for window, _, scores in best(batch, *sent.value):
                    full = np.flatnonzero(np.bincount(window, minlength=len(row)) == k)
                    low[full] = np.maximum(low[full], scores[np.searchsorted(window, full, "right") - 1])
                lowest, top = np.full(batch.num_rows, HIGHEST), np.full(batch.num_rows, LOWEST)
                np.minimum.at(lowest, row, low)
                np.maximum.at(top, row, high)
                at, leaf = tree.leaves_for(matrix(batch.column("vector"), width), lowest, top)
                limits = pa.StructArray.from_arrays([pa.array(number), pa.array(low), pa.array(high)], ["window", "low", "high"])
                ends = batch.column("windows").offsets.to_numpy()
                narrowed = pa.ListArray.from_arrays(ends - ends[0], limits)
                names = ["anchor", "vec_id", "label", "vector"]
                columns = [column.take(pa.array(at)) for column in (*map(batch.column, names), narrowed)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(leaf.astype("i4"))], [*names, "windows", "leaf"])

        fields = "anchor bigint, vec_id bigint, label bigint, vector array<double>, windows array<struct<window: int, low: bigint, high: bigint>>"
        asked = save(anchors.select("anchor", "vec_id", "label", "vector", "windows").mapInArrow(visits, f"{fields}, leaf int"), "negatives")
        # Large leaves are searched in blocks, for some anchors at a time. A row for each leaf, bounded by the tree.
        blocks = self.vectors.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / LEAF).alias("blocks"))
        parts = asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / ANCHORS).alias("parts"))
        leaves = F.broadcast(save(blocks.join(parts, "leaf"), "negatives"))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
        dealt = lambda column, n: F.pmod(F.xxhash64(column), F.col(n)).cast("int")
        stored = self.vectors.join(leaves, "leaf").withColumns({"block": dealt("vec_id", "blocks"), "part": every("parts")})
        asking = asked.join(leaves, "leaf").withColumns({"block": every("blocks"), "part": dealt("anchor", "parts")})

        def compare(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
            vectors = vectors.sort_by("vec_id")
            ids = vectors["vec_id"].to_numpy()
            found = {"anchor": [], "window": [], "vec_id": [], "score": []}
            if len(ids):
                values = vectors["label"].to_numpy(), matrix(vectors["vector"], width)
                for start in range(0, anchors.num_rows, 128):
                    some = anchors.slice(start, 128)
                    row, (number, _, _) = windows_of(some)
                    own = some["anchor"].to_numpy()
                    for window, vector, scores in best(some, ids, *values):
                        for name, column in zip(found, (own[row[window]], number[window], ids[vector], scores)):
                            found[name].append(column)
            types = {"anchor": "i8", "window": "i4", "vec_id": "i8", "score": "i8"}
            return pa.table({name: np.concatenate([np.empty(0, t), *found[name]]).astype(t) for name, t in types.items()})

        groups = (rows.drop("blocks", "parts").groupBy("leaf", "block", "part") for rows in (stored, asking))
        scored = next(groups).cogroup(next(groups)).applyInArrow(compare, "anchor bigint, window int, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
        return save(scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "negatives")


def window(number: Column, low: Column, high: Column) -> Column:
    return F.struct(number.cast("int").alias("window"), low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Vectors of other labels that score nearly as high with an anchor as its best positives do.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of whole numbers as doubles;
    rows where one of them is null take no part, nor does an anchor's own vec_id. A score is the
    inner product with the anchor; equal scores go by ascending vec_id. An anchor's positives
    are the ``positives`` highest-scoring vectors of its label. For each, up to ``negatives``
    highest-scoring vectors of other labels are returned whose score is from ``least`` to ``most``
    percent of the positive's; there are none for a positive with a score below 0.

    Repeated rows of ``vectors`` count as often as they occur, a repeated anchor once. Shorter
    vectors count as filled up with zeros.
    """
    usable = "vec_id is not null and label is not null and vector is not null"
    row = [F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector"]
    index = Index(save(vectors.where(usable).select(*row), "negatives"))
    asked = anchors.where(usable).select(*row).distinct().withColumn("anchor", F.monotonically_increasing_id())
    asked = save(asked, "negatives")
    everything = asked.withColumn("windows", F.array(window(F.lit(0), F.lit(LOWEST + 1), F.lit(HIGHEST))))
    alike = index.search(everything, positives, same_label=True).select(
        "anchor", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    low, high = F.expr(f"({least} * positive_score + 99) div 100"), F.expr(f"({most} * positive_score) div 100")
    each = F.collect_list(window(F.col("window"), low, high))  # one for each positive
    windows = alike.where("positive_score >= 0").groupBy("anchor").agg(each.alias("windows"))
    unlike = index.search(asked.join(windows, "anchor"), negatives, same_label=False)
    named = unlike.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(alike, ["anchor", "window"])
    return named.join(asked.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
