"""Purchase dates typed by hand in several formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerflow.functions.text import _col, strip_ws

# Accepted layouts after stripping: yyyy-MM-dd with an optional ' HH:mm:ss',
# M/d/yyyy, and M/d/yy read as year 2000+yy.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def parse_timestamp(c) -> Column:
    """TIMESTAMP_NTZ of a purchase date cell, midnight when it has no time.

    NULL for other layouts, impossible dates (2025-02-30), missing tokens and NULL.
    One pattern test per layout; the fields are then cut by position or by '/'.
    """
    s = strip_ws(_col(c))
    has_time = F.length(s) > 10
    second = _int(F.substring(s, 18, 2))  # Spark would carry a second 60 over to the next minute
    iso = F.try_make_timestamp_ntz(
        _int(F.substring(s, 1, 4)), _int(F.substring(s, 6, 2)), _int(F.substring(s, 9, 2)),
        F.when(has_time, _int(F.substring(s, 12, 2))).otherwise(F.lit(0)),
        F.when(has_time, _int(F.substring(s, 15, 2))).otherwise(F.lit(0)),
        F.when(has_time, F.when(second < 60, second)).otherwise(F.lit(0)),
    )
    parts = F.split(s, "/")
    year = _int(parts.getItem(2))
    us = F.try_make_timestamp_ntz(
        F.when(F.length(parts.getItem(2)) == 2, year + 2000).otherwise(year),
        _int(parts.getItem(0)), _int(parts.getItem(1)), F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(s.rlike(ISO_DATE), iso).when(s.rlike(US_DATE), us)


def parse_date(c) -> Column:
    """Calendar DATE of a purchase date cell, NULL when unreadable."""
    return F.to_date(parse_timestamp(c))


def format_date(ts) -> Column:
    """'yyyy-MM-dd' text of a timestamp or date, '' when NULL."""
    return F.coalesce(F.date_format(_col(ts), "yyyy-MM-dd"), F.lit(""))


def parse_mark(c) -> Column:
    """DATE of a stored watermark, which must be exactly 'yyyy-MM-dd'; NULL otherwise."""
    s = _col(c)
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.to_date(
            F.try_make_timestamp_ntz(
                F.substring(s, 1, 4).cast("int"), F.substring(s, 6, 2).cast("int"),
                F.substring(s, 9, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0),
            )
        ),
    )
