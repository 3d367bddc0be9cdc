"""Bundle cells of the prep manifest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerflow.functions.text import blank_if_null, is_missing, strip_ws


def bundle_flag(c) -> Column:
    """'Yes' for any non-blank bundled cell, even 'No' or '0'; 'No' for blank or missing."""
    return F.when(~is_missing(c) & (strip_ws(c) != ""), F.lit("Yes")).otherwise(F.lit("No"))


def units_in_bundle(c) -> Column:
    """The raw bundled text (one space stays one space), '' when missing."""
    return blank_if_null(c)
