"""Files that sellers send and get back: sheets landed, exports, feeds and catalogs written, and runs that stop halfway."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from fixtures import template_headers, write_folder
from sellerflow.functions import number_text


def by_seller(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["row_ord"]):
        found[r["tenant"]].append(r)
    return found


def lines_of(df):
    """Each seller's lines by number, all other columns as values."""
    found = defaultdict(dict)
    for tenant, line, *rest in df.collect():
        assert line not in found[tenant]
        found[tenant][line] = rest
    return {t: [lines[i] for i in range(len(lines))] for t, lines in found.items()}


def test_numbers_as_text(spark):
    values = [0.0, 5.0, 12.35, 1e7, 1234567.1, 0.0001, 0.1 + 0.2, -3.5, None]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(number_text("x"))
    assert [r[0] for r in df.collect()] == ["0.0", "5.0", "12.35", "10000000.0", "1234567.1", "0.0001", "0.30000000000000004", "-3.5", None]


@pytest.fixture
def tables(tmp_path):
    """Made-up tables with one seller, one known product and a catalog column the job doesn't know."""
    line = {"tenant": "t1", "landed_at": dt.datetime(2025, 1, 3), "source_file": "x", "sale_price": "$9.00"}
    buy = [line | {"row_ord": i, "purchase_date": "2025-01-02", "asin": a, "cogs": c} for i, (a, c) in enumerate([("A1", "$2.00"), ("A2", "$3.00"), ("A2", None)])]
    catalog = [{"row_ord": 1, "tenant": "t1", "asin": "A1", "sku": "S1", "cost": None}]
    folder = write_folder(str(tmp_path / "in"), buy, catalog, [], [{"tenant": "t1", "sheet_ref": "s", "email": "e@example.net"}], [], template_headers())
    return folder
