"""Cell-level functions on hand-picked odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerflow import functions as sf


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, want",
    [
        ("2025-01-05", dt.datetime(2025, 1, 5)),
        (" 2025-01-05\t", dt.datetime(2025, 1, 5)),
        ("2025-01-05 13:04:59", dt.datetime(2025, 1, 5, 13, 4, 59)),
        ("1/5/2025", dt.datetime(2025, 1, 5)),
        ("12/31/24", dt.datetime(2024, 12, 31)),
        ("2025-02-30", None),
        ("2/30/2025", None),
        ("2025-1-5", None),
        ("2025-01-05 25:00:00", None),
        ("TBD", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, want):
    assert one(spark, sf.parse_timestamp, text) == want


@pytest.mark.parametrize(
    "text, money, strict",
    [
        ("$1,050.00", 1050.0, None),
        ("  $5.00 ", 5.0, None),
        ("5.00", 5.0, 5.0),
        ("0", 0.0, 0.0),
        ("-2.5", -2.5, -2.5),
        (".5", 0.5, 0.5),
        ("tbd", None, None),
        ("NaN", None, None),
        ("inf", None, None),
        ("1e3", None, None),
        ("9" * 400, None, None),
        ("0" * 400 + "5", 5.0, 5.0),
        ("", None, None),
        (None, None, None),
    ],
)
def test_money_and_strict_numbers(spark, text, money, strict):
    assert one(spark, sf.parse_money, text) == money
    assert one(spark, sf.coerce_number, text) == strict


@pytest.mark.parametrize(
    "text, requested, listing",
    [
        ("$20.00", "23.0", "23.00"),
        ("$10.00", "11.5", "11.50"),
        ("$9.90", "11.38", "11.38"),
        ("$1,299.00", "1493.85", "1493.85"),
        ("Replen", "Replen", None),
        ("REPLEN soon", "Replen", None),
        ("replen", "Replen", None),
        ("see notes", "", None),
        ("NaN", "", None),
        (None, "", None),
    ],
)
def test_prices(spark, text, requested, listing):
    assert one(spark, sf.requested_list_price, text) == requested
    assert one(spark, sf.listing_price, text) == listing


def test_rounding_matches_python_on_every_cent_price(spark):
    cents = spark.range(1, 100_001).select((F.col("id") / 100).cast("string").alias("p"))
    got = {
        r["p"]: r["x"]
        for r in cents.select("p", sf.requested_list_price("p").alias("x")).collect()
    }
    for p, x in got.items():
        assert x == str(round(float(p) * 1.15, 2)), p


@pytest.mark.parametrize(
    "text, key",
    [(" B0ABC\t", "B0ABC"), ("b0abc", "b0abc"), ("　B0\n", "B0"), ("   ", None), ("", None), ("N/A", None), (None, None)],
)
def test_normalize_key(spark, text, key):
    assert one(spark, sf.normalize_key, text) == key


@pytest.mark.parametrize(
    "text, flag, units",
    [("2", "Yes", "2"), ("No", "Yes", "No"), ("0", "Yes", "0"), (" ", "No", " "), ("", "No", ""), (None, "No", "")],
)
def test_bundle_cells(spark, text, flag, units):
    assert one(spark, sf.bundle_flag, text) == flag
    assert one(spark, sf.units_in_bundle, text) == units


def test_money_text(spark):
    assert one(spark, sf.format_money, 1234.5, "double") == "$1234.50"
    assert one(spark, sf.format_signed, 1.5, "double") == "+1.50"
    assert one(spark, sf.format_signed, -0.75, "double") == "-0.75"
    assert one(spark, sf.format_signed, None, "double") == ""


def test_generated_sku_shape_and_stability(spark):
    df = spark.range(0, 5000).select(F.lit("t1").alias("t"), F.format_string("B%09d", "id").alias("k"))
    skus = [r["s"] for r in df.select(sf.generate_sku("t", "k").alias("s")).collect()]
    assert all(len(s) == 11 and s[4] == "-" and s[:4].isalpha() and s[:4].isupper() for s in skus)
    assert all(c.isdigit() or ("A" <= c <= "Z") for s in skus for c in s[5:])
    assert len(set(skus)) == len(skus)
    again = [r["s"] for r in df.repartition(7).select(sf.generate_sku("t", "k").alias("s")).orderBy("k").collect()]
    assert again == [r["s"] for r in df.select("k", sf.generate_sku("t", "k").alias("s")).orderBy("k").collect()]
    salted = df.select(sf.generate_sku("t", "k", "other").alias("s")).first()["s"]
    assert salted != skus[0]
