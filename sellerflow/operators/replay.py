"""Replay of the daily catalog sync over a whole landing history, without running it day by day.

The daily job on day d sees the lines landed up to d whose date is on or after the
shared mark, then moves the mark to the latest date it kept. Two facts make the
replay a handful of aggregations:

* The mark only rises, and after run d it equals max(start, latest date among all
  lines landed up to d). So a line is processed at all exactly when its date is on
  or after the mark held on its own landing day - otherwise every later run misses
  it as well.
* A key's catalog effect happens once: the first run that sees any of its lines
  appends it (when the catalog lacks it), and the first run that sees a line with a
  cost settles its cost. The lines a run sees for a key for the first time are
  exactly those that landed that day, so each effect is decided by the key's
  processed lines of one landing day.

The day table (one row per landing day) is bounded by the calendar, not the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.functions import generate_sku
from sellerflow.operators import catalog as cat
from sellerflow.operators.keys import ordinal_within
from sellerflow.operators.staging import catalog_first_rows


def run_days(staged: DataFrame) -> DataFrame:
    """``run_day``: every date from the first to the last landing day of any line."""
    landed = F.to_date("landed_at")
    ends = staged.agg(F.min(landed).alias("first"), F.max(landed).alias("last"))
    return ends.select(F.explode(F.sequence("first", "last")).alias("run_day"))


def last_runs(dated: DataFrame, days: DataFrame, start: dt.date) -> DataFrame:
    """(purchase_day, last_run): the last daily sync that still accepts lines of a purchase date.

    The mark rises from run to run, so a date is accepted up to the run before the first with a
    later mark. Marks and dates are sorted together, which finds that run for every date at
    once. All tables here have a row for each day, not for each line.
    """
    latest = dated.groupBy(F.col("landed_day").alias("run_day")).agg(F.max("purchase_day").alias("_latest"))
    earlier = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.greatest(F.lit(start), F.max("_latest").over(earlier))
    marks = days.join(latest, "run_day", "left").select(mark.alias("purchase_day"), "run_day")
    dates = dated.select("purchase_day", F.lit(None).cast("date").alias("run_day")).distinct()
    up_to = F.max("run_day").over(Window.orderBy("purchase_day"))
    return marks.unionByName(dates).withColumn("last_run", up_to).where("run_day is null").select("purchase_day", "last_run")


def sync_events(staged: DataFrame, catalog: DataFrame, days: DataFrame, start: dt.date) -> DataFrame:
    """Every purchase that each daily sync classifies, once for each run that sees it.

    ``staged`` holds the sync sellers' staged lines, ``catalog`` the staged starting catalog and
    ``days`` the runs. A purchase is labelled as in a single sync whose order is run, then
    row_ord: what a run leaves in the catalog is what later ones find there.
    """
    dated = staged.where("purchase_day is not null").withColumn("landed_day", F.to_date("landed_at"))
    seen = cat.sync_purchases(dated).join(last_runs(dated, days, start), "purchase_day").where("landed_day <= last_run")
    runs = seen.withColumn("run_day", F.explode(F.sequence("landed_day", "last_run")))
    purchases = runs.select("tenant", "row_ord", "asin_key", "cost", "run_day", F.struct("run_day", "row_ord").alias("_arrival"))
    events = cat.classify(purchases, catalog_first_rows(catalog), order="_arrival")
    return events.select("run_day", "tenant", "row_ord", F.col("asin_key").alias("asin"), "cost", "prior_cost", "action")


def prep_announcements(staged: DataFrame, first: dt.date, last: dt.date, start: dt.date) -> DataFrame:
    """How often daily prep runs from ``first`` to ``last`` announced each dated line, and when.

    The first run takes lines dated from ``start``, every later one those dated from the day
    before it. The runs that announce a line are therefore a stretch of days, known from its
    landing and purchase days alone.
    """
    landed, bought = F.to_date("landed_at"), F.col("purchase_day")
    in_first = (landed == F.lit(first)) & (bought >= F.lit(start))
    begin = F.greatest(landed, F.lit(first + dt.timedelta(days=1)))
    end = F.least(F.date_add(bought, 1), F.lit(last))
    later = F.greatest(F.datediff(end, begin) + 1, F.lit(0))
    return staged.where("purchase_day is not null").select(
        "tenant", "row_ord", "purchase_day",
        (later + in_first.cast("int")).cast("bigint").alias("manifests"),
        F.when(in_first, F.lit(first)).when(later > 0, begin).alias("first_run"),
        F.when(later > 0, end).when(in_first, F.lit(first)).alias("last_run"),
    )


def marks_by_landing_day(lines: DataFrame, start: dt.date) -> DataFrame:
    """(landed_day, mark): the shared mark a daily run holds when it starts on that landing day."""
    per_day = lines.groupBy("landed_day").agg(F.max("purchase_day").alias("_latest"))
    earlier = Window.orderBy("landed_day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        "landed_day", F.greatest(F.lit(start), F.coalesce(F.max("_latest").over(earlier), F.lit(start))).alias("mark")
    )


def processed_lines(staged: DataFrame, start: dt.date) -> DataFrame:
    """Dated lines the daily runs process at least once, with their landing day."""
    dated = staged.filter(F.col("purchase_day").isNotNull()).withColumn("landed_day", F.to_date("landed_at"))
    marks = marks_by_landing_day(dated, start)
    return dated.join(marks, "landed_day").filter(F.col("purchase_day") >= F.col("mark")).drop("mark")


def catalog_effects(staged: DataFrame, start: dt.date) -> DataFrame:
    """Per product the arrival (landed_day, row_ord) of its first purchase that a daily sync takes,
    and of the first with a cost, with that cost: all that the runs can change in the catalog."""
    events = cat.sync_purchases(processed_lines(staged, start))
    arrival = F.struct("landed_day", "row_ord")
    costed = F.when(F.col("cost").isNotNull(), arrival)
    return events.groupBy("tenant", "asin_key").agg(
        F.min(arrival).alias("_seq"), F.min_by("cost", costed).alias("_settled"), F.min(costed)["landed_day"].alias("_settled_on")
    )


def catalog_versions(staged: DataFrame, catalog: DataFrame, start: dt.date, salt: str = "") -> DataFrame:
    """Every state that each catalog row had through the daily syncs, as dated versions.

    A product's cost is settled once, so a row has its first version and at most one more, from
    the run that filled its cost. Columns: tenant, row_ord, version, asin, sku, cost, valid_from
    (null for rows as stored) and valid_to (null for the last version).
    """
    effects = catalog_effects(staged, start)
    lookup = catalog_first_rows(catalog).select("tenant", "asin_key", "catalog_cost", F.lit(True).alias("_known"))
    filled = lookup.where("catalog_cost is null").join(effects.where("_settled is not null"), ["tenant", "asin_key"])
    stored = catalog.join(filled.select("tenant", "asin_key", "_settled", "_settled_on"), ["tenant", "asin_key"], "left").select(
        "tenant", "row_ord", "asin", "sku", "cost", F.lit(None).cast("date").alias("valid_from"), "_settled", "_settled_on"
    )
    # A run that appends a row gives it the first cost of that same run, if there is one.
    at_once = F.col("_settled_on") == F.col("_seq.landed_day")
    new = appended_products(effects, catalog).select(
        "tenant", "row_ord", F.col("asin_key").alias("asin"), generate_sku("tenant", "asin_key", salt).alias("sku"),
        F.when(at_once, F.col("_settled")).alias("cost"), F.col("_seq.landed_day").alias("valid_from"), "_settled", "_settled_on",
    )
    changed = F.col("_settled").isNotNull() & ~F.col("cost").eqNullSafe(F.col("_settled"))
    version = lambda number, cost, since, until: F.struct(
        F.lit(number).alias("version"), cost.alias("cost"), since.alias("valid_from"), until.alias("valid_to")
    )
    never = F.lit(None).cast("date")
    first = version(1, F.col("cost"), F.col("valid_from"), F.when(changed, F.col("_settled_on")))
    second = version(2, F.col("_settled"), F.col("_settled_on"), never)
    versions = F.when(changed, F.array(first, second)).otherwise(F.array(first))
    rows = stored.unionByName(new).select("tenant", "row_ord", "asin", "sku", F.inline(versions))
    return rows.select("tenant", "row_ord", "version", "asin", "sku", "cost", "valid_from", "valid_to")


def appended_products(effects: DataFrame, catalog: DataFrame) -> DataFrame:
    """The products that the catalog lacks, with the ``row_ord`` under which the runs append them."""
    known = catalog.where("asin_key is not null").select("tenant", "asin_key").distinct()
    new_keys = effects.join(known, ["tenant", "asin_key"], "left_anti")
    day_number = F.datediff("_seq.landed_day", F.lit("1970-01-01").cast("date"))
    ranked = ordinal_within(new_keys, ["tenant"], "_seq", "_n", bucket_key=day_number)
    top = catalog.groupBy("tenant").agg(F.max("row_ord").alias("_max"))
    return ranked.join(top, "tenant", "left").withColumn("row_ord", F.coalesce("_max", F.lit(0)) + F.col("_n") + 1)


def replay_catalog(staged: DataFrame, catalog: DataFrame, start: dt.date, salt: str = "") -> DataFrame:
    """The catalog the daily sync would leave after replaying every landing day.

    ``staged`` holds the sync sellers' staged lines, ``catalog`` the staged starting
    catalog (all sellers). Columns: tenant, row_ord, asin, sku, cost, appended.
    """
    per_key = catalog_effects(staged, start)
    settled = per_key.filter(F.col("_settled").isNotNull()).select("tenant", "asin_key", "_settled")

    lookup = catalog_first_rows(catalog)
    fills = (
        lookup.filter(F.col("catalog_cost").isNull())
        .select("tenant", "asin_key")
        .join(settled, ["tenant", "asin_key"])
    )
    existing = catalog.join(fills, ["tenant", "asin_key"], "left").select(
        "tenant", "row_ord", "asin", "sku", F.coalesce("_settled", "cost").alias("cost"), F.lit(False).alias("appended")
    )

    appended = appended_products(per_key, catalog).select(
        "tenant",
        "row_ord",
        F.col("asin_key").alias("asin"),
        generate_sku("tenant", "asin_key", salt).alias("sku"),
        F.col("_settled").alias("cost"),
        F.lit(True).alias("appended"),
    )
    return existing.unionByName(appended)
