"""Mixing sources to target weights."""

import re
from collections import defaultdict

import pytest

from sellerflow.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string, target int, row int"


def water_level(sizes, weights, most=3):
    """Targets by handing the excess of full sources on until none is above its limit."""
    total = sum(sizes.values())
    targets = {s: total * weights[s] / sum(weights.values()) for s in sizes}
    while any(targets[s] > most * sizes[s] + 1e-6 for s in sizes):
        excess = sum(max(0, targets[s] - most * sizes[s]) for s in sizes)
        targets = {s: min(t, most * sizes[s]) for s, t in targets.items()}
        open_ = [s for s in sizes if targets[s] < most * sizes[s]]
        for s in open_:
            targets[s] += excess * weights[s] / sum(weights[x] for x in open_)
    return targets


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one source with most rows, a tiny one, a null one, odd and repeated texts."""
    texts = [None, "", " \t\n", "one", "two words", "a\x0bb\x0cc\rd", "no break", "word " * 700]
    rows = [(i, texts[i % len(texts)], "big") for i in range(400)]
    rows += [(1000 + i, "x y z " * i, s) for i in range(30) for s in ("a", "é", None, "")]
    rows += [(2000, "tiny source", "tiny")] * 2 + [(2001, None, "silent")]
    return [(*r, "clash", 7, 7) for r in rows]


def test_every_source_takes_its_target(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix(docs, mixing.cycled_weights(docs, (1, 2, 3))).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r["doc_id"], r["size"]) for r in found) == sorted((i, words(t)) for i, t, *_ in rows)
    source_of = {(i, words(t)): s for i, t, s, *_ in rows if i < 1000 or i >= 2000}
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += words(text)
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = water_level(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert {(r["source_size"], round(r["target"], 3)) for r in found} == {(sizes[s], round(expected[s], 3)) for s in sizes}
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"] and (r["position"] is None) == (r["taken"] == 0)
        taken[r["target"]] += r["taken"]
        if source_of.get((r["doc_id"], r["size"])) == "tiny":
            assert r["taken"] == 3 * r["size"]
    assert sum(taken.values()) == sum(sizes.values())
    sharing = defaultdict(int)
    for r in {(r["source_size"], r["target"]) for r in found}:
        sharing[r[1]] += sum(1 for s in sizes if round(expected[s], 3) == round(r[1], 3) and sizes[s] == r[0])
    for target, total in taken.items():
        assert abs(total - target * sharing[target]) <= len(sizes) + sharing[target]


def test_same_mix_however_rows_are_stored(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 5.0), ("a", 1.0), ("a", 1.0), ("none such", 2.0)], "source string, weight double")
    once = mixing.mix(docs, weights, budget=5_000).collect()
    again = mixing.mix(docs.repartition(7, "text"), weights, budget=5_000).collect()
    assert sorted(once, key=str) == sorted(again, key=str)
    assert sum(r["taken"] for r in once) == 5_000
    assert {r["target"] for r in once if r["doc_id"] >= 2000} == {0.0}


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id bigint, text string, source string")
    for rows, count in ((docs, 2), (docs.limit(0), 0)):
        found = mixing.mix(rows, mixing.cycled_weights(rows, (1, 2, 3))).collect()
        assert len(found) == count and all(r["taken"] == 0 for r in found)
