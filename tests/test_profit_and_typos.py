"""Expected profit and misspelt product ids against going through the rows one by one."""

from collections import defaultdict

import pytest

from compare import norm
from table_folders import sf_dir
from sellerflow.functions import parse_money
from sellerflow.operators.profit import expected_profit
from sellerflow.operators.typos import near_keys
from sellerflow.plans.inputs import staged_buy_sheet


def profit_line_by_line(staged):
    last, months = {}, defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0])
    columns = "tenant", "row_ord", "asin_key", "purchase_day", "cost", "amount_purchased", parse_money("sale_price").alias("price")
    for r in sorted(staged.select(*columns).collect(), key=lambda r: r["row_ord"]):
        product = r["tenant"], r["asin_key"]
        if r["asin_key"] is None:
            continue
        if r["price"] is not None:
            last[product] = r["price"]
        units = (r["amount_purchased"] or "").strip()
        if r["purchase_day"] is None or r["cost"] is None or not (units.isascii() and units.isdigit()):
            continue
        units, price = int(units), last.get(product)
        month = months[r["tenant"], r["purchase_day"].replace(day=1)]
        month[0] += units
        month[1] += r["cost"] * units
        if price is None:
            month[4] += 1
        else:
            month[2] += price * units
            month[3] += (price - r["cost"]) * units
    return months


@pytest.mark.parametrize("rows_per_bucket", [7, 1_000_000])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_expected_profit(spark, name, rows_per_bucket):
    staged = staged_buy_sheet(spark, sf_dir(name))
    got = {(r[0], r[1]): list(r[2:]) for r in expected_profit(staged, rows_per_bucket).collect()}
    want = profit_line_by_line(staged)
    assert got.keys() == want.keys()
    for month, values in want.items():
        assert got[month] == pytest.approx(values, rel=1e-9, abs=1e-6), month


def one_edit(text):
    """All texts one edit away, over the characters that the test uses."""
    for i in range(len(text) + 1):
        for c in "ab1é😀":
            yield text[:i] + c + text[i:]
            yield text[:i] + c + text[i + 1 :]
        yield text[:i] + text[i + 1 :]
        if i + 1 < len(text):
            yield text[:i] + text[i + 1] + text[i] + text[i + 2 :]


def test_keys_at_each_kind_of_edit(spark):
    # Made-up product ids.
    known = ["ab1", "AB1", "a", "aabb", "é1😀", "b1a1b"]
    typed = sorted({t for k in known for t in one_edit(k.lower()) if t} | {"B1A", "aB1", "É1😀", "b1ab11", "1ba1", "x" * 3000})
    keys = spark.createDataFrame([("t", "s", k, 2) for k in typed], "tenant string, source string, asin_key string, lines bigint")
    catalog = spark.createDataFrame([("t", k) for k in [*known, *known, None]] + [("u", "a1")], "tenant string, catalog_key string")
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    want = set()
    for key in set(typed) - set(known):
        for other in known:
            a, b = lower(key), lower(other)
            if a == b or within_one(a, b):
                want.add(("t", "s", key, other, int(a != b), 2))
    got = [tuple(r) for r in near_keys(keys, catalog).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def within_one(x, y):
    """Whether what remains without the common beginning and end is one edit."""
    while x and y and x[0] == y[0]:
        x, y = x[1:], y[1:]
    while x and y and x[-1] == y[-1]:
        x, y = x[:-1], y[:-1]
    return len(x) <= 1 and len(y) <= 1 or len(x) == 2 and x == y[::-1]
