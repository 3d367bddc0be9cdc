"""Ranked lexical search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from sellerflow.llm import lexical


def ranked(docs, items, k):
    """Every item's best documents, from the definition of the score."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    counted = [(i, Counter(words(t))) for i, t, *_ in docs]
    with_terms = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    rows = []
    for item in sorted({i for i, _ in items}):
        wanted = {w for i, t in items if i == item for w in words(t)}
        scores = []
        for doc, c in counted:
            m = 100 - 90 + ((90 * c.total() * with_terms) // length)
            weight = lambda t: math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_best_documents(spark):
    chance = random.Random(3)
    words = ["Alpha", "béta", "ÉTÉ", "gamma7", "x y", "das", "DAS", "und", "日本", "I'm", "e-mail", "a\x00b", "z\x85"]
    text = lambda n: chance.choice(" ,\n").join(chance.choices(words, k=n))
    docs = [(i, text(chance.randrange(1, 30))) for i in range(0, 900, 3)]
    docs += [(i, "alpha Béta und das") for i in range(1, 120, 3)]  # copies, more than are returned
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "alpha " * 5_000), (2004, "same"), (2004, "same")]
    items = [(i, text(chance.randrange(1, 6))) for i in range(12)] + [(12, "alpha beta"), (13, None), (14, "unknown"), (15, "same"), (15, "und")]
    table = spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id bigint, text string, n int, bag string")
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    for k in (3, 10):
        assert sorted(map(tuple, lexical.search(table.repartition(5), asked, k).collect())) == ranked(docs, items, k)


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "b c")], "item_id bigint, text string")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(lexical.search(docs, items).collect(), key=lambda r: r["rank"])] == [
        (None, 1, 1), (None, 2, None),
    ]
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
