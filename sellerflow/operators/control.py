"""Seller registry and stored watermarks: who each job serves and where it starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions import parse_mark, strip_ws

# Start date of a pipeline that has never stored a watermark.
DEFAULT_MARK = dt.date(2000, 1, 1)
PIPELINES = ("prep", "sync")


class NoSyncTenants(RuntimeError):
    """Raised when no registry seller has a purchase sheet, so the catalog sync has nobody to serve."""


def _present(c: str) -> Column:
    t = strip_ws(F.col(c))
    return F.when(t != "", t)


def registry_view(registry: DataFrame) -> DataFrame:
    """One row per seller: tenant, prep_eligible, sync_eligible, report_to, recipient.

    sheet_ref and email count only when non-blank after trimming. Prep needs both,
    sync needs a sheet. recipient is the trimmed email (case kept) or NULL; report_to
    is that address for sync sellers only.
    """
    sheet = _present("sheet_ref")
    email = _present("email")
    sync_ok = sheet.isNotNull()
    return registry.select(
        "tenant",
        (sheet.isNotNull() & email.isNotNull()).alias("prep_eligible"),
        sync_ok.alias("sync_eligible"),
        F.when(sync_ok, email).alias("report_to"),
        email.alias("recipient"),
    )


def eligible_tenants(registry: DataFrame) -> DataFrame:
    """One row per (tenant, job) the seller qualifies for, with its recipient (NULL when none)."""
    view = registry_view(registry)
    prep = view.filter("prep_eligible").select("tenant", F.lit("prep").alias("job"), "recipient")
    sync = view.filter("sync_eligible").select("tenant", F.lit("sync").alias("job"), "recipient")
    return prep.unionByName(sync)


def require_sync_tenants(tenants: DataFrame) -> DataFrame:
    """Fail the sync up front when no seller qualifies; otherwise return ``tenants``."""
    if not tenants.take(1):
        raise NoSyncTenants("no registry seller has a purchase sheet; the catalog sync has nothing to do")
    return tenants


def sync_tenants(registry: DataFrame) -> DataFrame:
    """Sellers the catalog sync serves (tenant, report_to); raises when there are none."""
    view = registry_view(registry).filter("sync_eligible").select("tenant", "report_to")
    return require_sync_tenants(view)


def prep_tenants(registry: DataFrame) -> DataFrame:
    """Sellers the prep run serves (tenant, recipient)."""
    return registry_view(registry).filter("prep_eligible").select("tenant", "recipient")


def mark_rows(watermarks: DataFrame) -> DataFrame:
    """Stored marks as (pipeline, scope, mark DATE); unreadable dates become NULL."""
    return watermarks.select("mark_id", "pipeline", "scope", parse_mark("last_processed_date").alias("mark"))


def shared_mark(watermarks: DataFrame, pipeline: str, default: dt.date = DEFAULT_MARK) -> dt.date:
    """The mark shared by all sellers of a pipeline ('<pipeline>/*'), or ``default``.

    This reads one configuration row on the driver, so the date becomes a literal that
    the planner can fold into filters.
    """
    row = (
        mark_rows(watermarks)
        .filter(F.col("mark_id") == f"{pipeline}/*")
        .select("mark")
        .take(1)
    )
    return row[0]["mark"] if row and row[0]["mark"] is not None else default


def resolve_watermarks(registry: DataFrame, watermarks: DataFrame, per_tenant: bool = False) -> DataFrame:
    """One row per registry tenant and pipeline: shared_mark, own_mark and the mark used.

    shared_mark is the valid date of '<pipeline>/*', else 2000-01-01; own_mark the valid
    date of '<pipeline>/<tenant>', else NULL. With ``per_tenant`` the mark is own_mark
    when present; otherwise it is always the shared mark. The shared marks are single
    configuration values and enter the plan as literals; own marks join on tenant.
    """
    marks = mark_rows(watermarks)
    tenants = registry.select("tenant").distinct()
    branches = []
    for pipeline in PIPELINES:
        shared = F.lit(shared_mark(watermarks, pipeline))
        own = marks.filter(
            (F.col("pipeline") == pipeline) & (F.col("mark_id") == F.concat(F.lit(f"{pipeline}/"), F.col("scope")))
        ).select(F.col("scope").alias("tenant"), F.col("mark").alias("own_mark"))
        mark = F.coalesce("own_mark", shared) if per_tenant else shared
        branches.append(
            tenants.join(own, "tenant", "left").select(
                "tenant", F.lit(pipeline).alias("pipeline"), shared.alias("shared_mark"), "own_mark", mark.alias("mark")
            )
        )
    return branches[0].unionByName(branches[1])
