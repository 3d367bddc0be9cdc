"""Near-duplicate vectors by spherical-cap filters with structured random product codes.

A filter is a direction; a vector passes it if their inner product is high, that is, if the
vector lies in a cap around the direction. Close vectors share a cap with high probability.
The directions form a product code: each is one random code word for every block of
components, so a vector's passed filters are listed by combining its best code words, without
trying all directions. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.llm.batches import save
from sellerflow.llm.components import connected_components, spanning_links

SHARE = 512  # vectors that should share a filter
NEAR_BEST = 0.85  # a vector also passes filters with this share of its highest inner product
BLOCK = 1_024  # most vectors of a filter compared in one group; fuller filters make more groups


class ProductCode:
    """Filters for vectors of ``width`` components, as many as ``count`` vectors need.

    ``similarity`` is the cosine at which two vectors should meet with probability ``recall``.
    """

    def __init__(self, width: int, count: int, similarity: float, recall: float = 0.9995, blocks: int = 4, seed: int = 7):
        self.cuts = np.linspace(0, width, blocks + 1).astype(int)
        normal = NormalDist()
        caught, filters = 10.0, 1.0
        for _ in range(20):  # filters a vector passes and filters in all depend on each other
            filters = max(4.0**blocks, count * caught / SHARE)
            cap = normal.inv_cdf(1 - min(0.25, caught / filters))
            spread = (1 - similarity**2) ** 0.5
            inside = cap + 1 / (cap + 1)  # where a vector in the cap lies on average
            caught = -np.log(1 - recall) / normal.cdf((similarity * inside - cap) / spread)
        self.words = int(np.ceil(filters ** (1 / blocks)))
        # Sums of few code words vary more from vector to vector than the estimate allows for.
        self.threshold = normal.inv_cdf(1 - min(0.5, 2 * caught / self.words**blocks)) / width**0.5
        random = np.random.default_rng(seed)
        self.codes = []
        for a, b in zip(self.cuts, self.cuts[1:]):
            code = random.standard_normal((self.words, b - a))
            norms = np.linalg.norm(code, axis=1, keepdims=True)
            # Blocks weigh by their share of the components, so that a whole direction has length 1.
            self.codes.append(code / np.maximum(norms, 1e-12) * ((b - a) / width) ** 0.5)

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) of every filter that a unit vector passes, and of those close to its best one.

        Code words are added block by block; a start is followed only while the best words of the
        remaining blocks could still lift it over the threshold.
        """
        scores = [units[:, a:b] @ code.T for a, b, code in zip(self.cuts, self.cuts[1:], self.codes)]
        most = np.array([s.max(axis=1) for s in scores])
        threshold = np.minimum(self.threshold, NEAR_BEST * most.sum(axis=0))
        row, number, total = np.arange(len(units)), np.zeros(len(units), "i8"), np.zeros(len(units))
        for i, score in enumerate(scores):
            sums = total[:, None] + score[row]
            start, word = np.nonzero(sums + most[i + 1 :].sum(axis=0)[row][:, None] >= threshold[row][:, None])
            row, number, total = row[start], number[start] * self.words + word, sums[start, word]
        return row, number


def near_vectors(vectors: DataFrame, similarity: float = 0.95, recall: float = 0.9995) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Two rows are linked if the cosine of their ``embedding`` is at least ``similarity``;
    ``component_id`` is the smallest vec_id that links reach, the row's own included. Vectors
    that are null, zero, or hold a null or non-finite component link with nothing, nor do vectors
    of different lengths. Equal vectors are compared once and counted as often as they occur.
    """
    schema = "vec_id bigint, twin binary, width int, vector binary"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                vector = np.array([np.nan] if not values or None in values else values, "f8") + 0.0  # no negative zeros
                usable = np.isfinite(vector).all() and vector.any()
                data = vector.tobytes() if usable else None
                rows.append((vec_id, data and hashlib.blake2b(data, digest_size=16).digest(), len(vector), data))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.int64(), pa.binary(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["vec_id", "twin", "width", "vector"])

    rows = save(vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(digest, schema), "vectors")
    usable = rows.where("twin is not null")
    # One row for each different vector; ``node`` numbers them.
    different = usable.groupBy("twin", "width").agg(
        F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")
    )
    different = save(different.withColumn("node", F.monotonically_increasing_id()), "vectors")
    count = different.count()
    codes = {r["width"]: ProductCode(r["width"], count, similarity, recall) for r in different.select("width").distinct().collect()}

    def units(batch: pd.DataFrame) -> np.ndarray:
        found = np.frombuffer(b"".join(batch["vector"]), "f8").reshape(len(batch), -1)
        found = found / np.abs(found).max(axis=1, keepdims=True)
        return found / np.linalg.norm(found, axis=1, keepdims=True)

    def passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                for start in range(0, len(part), 1_024):
                    some = part.iloc[start : start + 1_024]
                    row, number = codes[width].passed(units(some))
                    yield pd.DataFrame({"width": width, "filter": number, "node": some["node"].to_numpy()[row]})

    filters = save(different.mapInPandas(passed, "width int, filter bigint, node bigint"), "vectors")
    sizes = filters.groupBy("width", "filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = save(sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n"), "vectors")
    each = filters.groupBy("node").agg(F.sort_array(F.collect_list("filter")).alias("filters"))  # a few for each vector
    # A filter's vectors are dealt into blocks, and every two blocks (or one with itself) make a group.
    member = different.join(each, "node").withColumn("filter", F.explode("filters")).join(sizes, ["width", "filter"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))
    groups = member.withColumn("own", own).select("*", F.inline(others)).drop("filter_", "smallest", "twin")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high, this = group["low"].iloc[0], group["high"].iloc[0], group["filter"].iloc[0]
        left, right = (group[group["own"] == block] for block in (low, high))
        a, b = units(left) if len(left) else np.empty((0, 1)), units(right) if len(right) else np.empty((0, 1))
        near = a @ b.T >= similarity if len(a) and len(b) else np.zeros((len(a), len(b)), bool)
        if low == high:
            np.fill_diagonal(near, False)
        if near.any():
            # Pairs that share an earlier filter are counted there.
            shared: dict[int, tuple[list[int], list[int]]] = {}
            for side, part in enumerate((left, right)):
                for at, numbers in enumerate(part["filters"]):
                    for number in numbers[numbers < this]:
                        shared.setdefault(number, ([], []))[side].append(at)
            for rows_, columns in shared.values():
                if rows_ and columns:
                    near[np.ix_(rows_, columns)] = False
        nodes, copies = (left["node"].to_numpy(), right["node"].to_numpy()), (left["copies"].to_numpy(), right["copies"].to_numpy())
        links = np.array(spanning_links([(0, near)], len(right)), int).reshape(-1, 2)
        found = [pd.DataFrame({"node": nodes[0], "n": near @ copies[1], "other": None})]
        if low != high:
            found.append(pd.DataFrame({"node": nodes[1], "n": near.T @ copies[0], "other": None}))
        counted = pd.concat(found)
        return pd.concat([counted[counted["n"] > 0], pd.DataFrame({"node": nodes[0][links[:, 0]], "n": 0, "other": nodes[1][links[:, 1]]})])

    keys = ["width", "filter", "low", "high"]
    found = save(groups.groupBy(*keys).applyInPandas(compare, "node bigint, n bigint, other bigint"), "vectors")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    reached = connected_components(found.where("other is not null").select("node", "other"), "node", "other")
    linked = different.select("node", "smallest").join(reached, "node")
    components = linked.join(linked.groupBy("component").agg(F.min("smallest").alias("component_id")), "component")
    known = different.select("twin", "node", "copies", "smallest").join(counts, "node", "left").join(components.select("node", "component_id"), "node", "left")
    known = save(
        known.select(
            "twin",
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "smallest").alias("component_id"),
        ),
        "vectors",
    )
    return rows.select("vec_id", "twin").join(known, "twin", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
