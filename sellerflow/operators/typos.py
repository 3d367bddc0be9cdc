"""Product ids that look like misspelt ids of the catalog."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spellings(text: Column) -> Column:
    """Hashes of the text and of all texts that lack one of its characters.

    Two texts that differ by one inserted, removed or replaced character, or by two swapped
    neighbours, have one of these in common.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(F.concat(F.left(text, i - 1), F.substr(text, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def swapped(a: Column, b: Column) -> Column:
    """Whether two neighbouring characters of ``a``, swapped, give ``b``."""
    at = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swap = lambda i: F.concat(F.left(a, i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))
    return (F.length(a) == F.length(b)) & F.exists(at, lambda i: swap(i) == b)


def near_keys(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """``keys`` that the seller's catalog lacks, with each catalog key at most one edit away.

    ``keys`` has tenant, source, asin_key and lines, each key once; ``catalog`` has tenant and
    catalog_key. Letter case doesn't count as an edit. Keys meet by hashes of their shortened
    spellings, which no more keys share than there are characters to insert, so the join compares
    only likely pairs, however many products a seller has.
    """
    known = catalog.where("catalog_key is not null").distinct()
    unknown = keys.join(known.withColumnRenamed("catalog_key", "asin_key"), ["tenant", "asin_key"], "left_anti")
    spelt = lambda rows, key: rows.withColumn("_spelling", F.explode(spellings(lower_ascii(F.col(key)))))
    pairs = spelt(unknown, "asin_key").join(spelt(known, "catalog_key"), ["tenant", "_spelling"]).drop("_spelling").distinct()
    a, b = lower_ascii(F.col("asin_key")), lower_ascii(F.col("catalog_key"))
    edits = F.when(a == b, 0).when((F.levenshtein(a, b, 1) == 1) | swapped(a, b), 1)
    return pairs.withColumn("edits", edits).where("edits is not null").select(
        "tenant", "source", "asin_key", "catalog_key", "edits", "lines"
    )
