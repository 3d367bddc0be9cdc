"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.llm.batches import save


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node with a link; ``component`` is a node of its component.

    Each round every node joins its neighbour that comes first in a scrambled order, and the
    links are redrawn between the joined nodes. The order being scrambled, chains shrink by a
    fraction each round and stars vanish in two. The first neighbour is a minimum that Spark
    aggregates before the shuffle, so a node with very many links is no burden. Each round's
    tables are stored, which cuts the lineage.
    """
    first = lambda x: F.struct(F.xxhash64(x).alias("order"), F.col(x).alias("node"))
    links = save(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    started = False
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = save(
            both.groupBy("a")
            .agg(F.min(first("b")).alias("next"))
            .select(F.col("a").alias("node"), F.least(first("a"), "next")["node"].alias("parent")),
            "links",
        )
        if started:
            labels = (
                labels.join(parents.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("parent", "component").alias("component"))
            )
        else:
            labels, started = parents.withColumnRenamed("parent", "component"), True
        labels = save(labels, "links")
        ends = links
        for end in ("a", "b"):
            ends = ends.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end)
        links = save(
            ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
        )
    return labels


def spanning_links(near: Iterable[tuple[int, np.ndarray]], columns: int) -> list[tuple[int, int]]:
    """(row, column) links that connect what the matrix slices of ``near`` connect.

    ``near`` yields (first row, boolean matrix of the next rows by all columns). At most
    one link for each row and column comes back, however many pairs are near.
    """
    label = np.arange(columns)
    links = []
    for start, block in near:
        for at in np.flatnonzero(block.any(axis=1)):
            roots = np.unique(label[block[at]])
            links.append((start + int(at), int(roots[0])))
            for other in roots[1:]:
                links.append((start + int(at), int(other)))
                label[label == other] = roots[0]
    return links
