"""Near-duplicate and search operators against comparing every pair."""

import numpy as np

from sellerflow.llm import spherical, topk


def components(near):
    """The smallest member of each item's component."""
    label = np.arange(len(near))
    while True:
        lower = np.array([min(label[row].min(initial=len(near)), own) for row, own in zip(near, label)])
        if (lower == label).all():
            return label
        label = lower


def crowd(random, size):
    """Fingerprints of which half are spread out and half differ in few bits from one of two."""
    spread = random.integers(0, 2**64, size // 2, "u8")
    centres = random.integers(0, 2**64, 2, "u8")[random.integers(0, 2, size // 2)]
    flips = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (size // 2, 4)).astype("u8"), axis=1)
    return np.unique(np.concatenate([spread, centres ^ flips, spread[:50] ^ np.uint64(0b111)]))


def test_vector_groups(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((80, 32))
    vectors = [(c + random.standard_normal(32) * 0.12).tolist() for c in centres for _ in range(5)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 32, [float("nan")] * 32, [1.0, 2.0]]
    rows = sorted(spherical.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")).collect())
    valid = np.array(vectors[:402])
    units = valid / np.linalg.norm(valid, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    links = np.array([r["n_links"] for r in rows])
    assert (links[:402] <= near.sum(axis=1)).all() and links.sum() >= 0.98 * near.sum()
    assert (links[402:] == 0).all() and [r["component_id"] for r in rows[402:]] == list(range(402, 406))


def test_top_k_with_ties_and_few_candidates(spark):
    random = np.random.default_rng(4)
    values = random.integers(-2, 3, (300, 4)).astype(float).tolist()
    rows = [*enumerate(values), (300, None), (301, [1.0, 2.0]), (302, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = sorted(topk.top_k(table, table.where("vec_id % 50 = 0 or vec_id > 300")).collect())
    expected = []
    for query in [0, 50, 100, 150, 200, 250, 301, 302]:
        vector = dict(rows)[query]
        scored = [(-int(np.dot(vector, v)), i) for i, v in rows if v and i != query and len(v) == len(vector)]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:5], 1)]
    assert [tuple(r) for r in found] == expected
