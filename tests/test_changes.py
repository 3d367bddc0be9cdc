"""Lines that changed between two downloads of the sellers' sheets."""

import datetime as dt
from collections import Counter

import pytest
from sellerflow.plans import ingest
from sellerflow.sources.tables import BUY_SHEET_COLUMNS


def sheet(spark, lines):
    """Made-up sheets: (tenant, asin, cogs) in order, all else empty."""
    known = [{"tenant": t, "asin": a, "cogs": c, "row_ord": i, "landed_at": dt.datetime(2025, 1, 1)} for i, (t, a, c) in enumerate(lines)]
    return spark.createDataFrame([tuple(r.get(c) for c in BUY_SHEET_COLUMNS) for r in known], ", ".join(f"{c} {t}" for c, t in BUY_SHEET_COLUMNS.items()))


def test_downloads_from_files(spark, tmp_path):
    # Made-up sheets: t1 edits a line and types another twice, t2 loses its cost column.
    files = {
        "old/t1/all.csv": "ASIN,COGS,Name\nA,1,Cup\nB,2,\"Pan, red\"\n", "old/t2/all.csv": "ASIN,COGS\nX,1\n",
        "new/t1/all.csv": "Name,ASIN,COGS\n\"Pan, red\",B,2\nCup,A,1.5\n\"Pan, red\",B,2\n", "new/t2/all.csv": "ASIN\nX\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    out = str(tmp_path / "out")
    changes = ingest.sheet_changes(spark, str(tmp_path / "old"), str(tmp_path / "new"), out=out)
    found = Counter((r["tenant"], r["asin"], r["cogs"], r["change"], r["copies"]) for r in changes.collect())
    assert found == Counter([("t1", "A", "1", "removed", 1), ("t1", "A", "1.5", "added", 1), ("t1", "B", "2", "added", 1)])
    staged = ingest.read_staging(spark, f"{out}/staging").collect()
    assert sorted((r["row_ord"], r["asin_key"], r["cost"]) for r in staged) == [(2, "A", 1.5), (3, "B", 2.0)]
    assert [r["tenant"] for r in spark.read.parquet(f"{out}/rejected").collect()] == ["t2"]
