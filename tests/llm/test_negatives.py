"""Hard negatives against comparing every pair."""

import numpy as np
import pytest

from sellerflow.llm import negatives

SCHEMA = "vec_id bigint, label int, vector array<double>, leaf string, windows int"


def compared(rows, anchors, k, n):
    """Hard negatives from their definition."""
    rows = [(i, y, np.array(v)) for i, y, v, *_ in rows if None not in (i, y, v)]
    found = []
    for i, y, v in [r for r in rows if r[0] in anchors]:
        score = lambda w: int(v[: len(w)] @ w[: len(v)])
        scored = sorted((-score(w), j, z) for j, z, w in rows if j != i)
        for best, positive, _ in [s for s in scored if s[2] == y][:k]:
            close = [(s, j) for s, j, z in scored if z != y and 30 * -best <= 100 * -s <= 90 * -best]
            found += [(i, positive, rank, j, -best, -s) for rank, (s, j) in enumerate(close[:n], 1)]
    return sorted(found)


@pytest.mark.parametrize("leaf", [negatives.LEAF, 40])
def test_against_every_pair(spark, monkeypatch, leaf):
    monkeypatch.setattr(negatives, "LEAF", leaf)
    random = np.random.default_rng(5)
    centres = random.normal(0, 20, (6, 5))
    rows = [(i, int(random.integers(3)), np.floor(centres[i % 6] + random.normal(0, 5, 5)).tolist()) for i in range(500)]
    rows += [(i, 1, [9.0, 9.0, 9.0, 0.0, 0.0]) for i in range(600, 760)]  # many copies
    rows += [(800, 1, None), (801, None, [1.0] * 5), (None, 1, [1.0] * 5), (802, 9, [3.0] * 5), (803, 2, [40.0, 1.0]), (804, 0, [0.0] * 5)]
    table = spark.createDataFrame([(*r, "clash", 3) for r in rows], SCHEMA)
    anchors = [*range(0, 500, 45), 700, 800, 801, 802, 803, 804]
    found = negatives.hard_negatives(table, table.where(table["vec_id"].isin(anchors)), positives=3, negatives=4).collect()
    assert sorted(map(tuple, found)) == compared(rows, anchors, 3, 4)


def test_siblings_out_of_reach_are_passed_over():
    random = np.random.default_rng(6)
    vectors = np.vstack([random.normal(0, 1, (200, 4)) + 50 * axis for axis in np.vstack([np.eye(4), -np.eye(4)])])
    random.shuffle(vectors)
    tree = negatives.SplitTree(vectors, np.linalg.norm(vectors, axis=1).max(), 250)
    tree.ranges[0], tree.ranges[1] = np.inf, -np.inf
    tree.measured(tree.lifted(vectors), tree.ranges)
    scores = vectors[:50] @ vectors.T
    low = np.sort(scores, axis=1)[:, -20]
    at, leaves = tree.leaves_for(vectors[:50], low, scores.max(axis=1))
    assert len(at) < 0.5 * 50 * tree.leaves
    leaf_of = np.empty(len(vectors), int)
    for node, rows, _, _ in tree.descend(tree.lifted(vectors)):
        if node < 0:
            leaf_of[rows] = -1 - node
    searched = set(zip(at.tolist(), leaves.tolist()))
    assert all((a, leaf_of[v]) in searched for a, v in zip(*np.nonzero(scores >= low[:, None])))


def test_without_vectors_or_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "", 0)], SCHEMA)
    for vectors, anchors in ((table, table), (table.limit(0), table), (table, table.limit(0))):
        assert negatives.hard_negatives(vectors, anchors).count() == 0
