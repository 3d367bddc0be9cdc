"""What the daily runs did over the whole history, from the stored tables alone."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow import sinks, sources
from sellerflow.operators import catalog as cat
from sellerflow.operators import control, replay
from sellerflow.operators.prep import MANIFEST_COLUMNS, to_prep_manifest
from sellerflow.plans.inputs import mark_of, staged_buy_sheet, staged_catalog
from sellerflow.session import new_run_folder


def sync_history_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event of the daily catalog syncs, run by run: when and why a cost or product appeared."""
    staged = staged_buy_sheet(spark, folder)
    tenants = control.sync_tenants(sources.seller_registry(spark, folder))
    days = replay.run_days(staged)
    return replay.sync_events(cat.for_tenants(staged, tenants), staged_catalog(spark, folder), days, mark_of(spark, folder, "sync"))


def prep_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """How often the daily prep runs announced each purchase line: never, once or repeatedly."""
    staged = staged_buy_sheet(spark, folder)
    lines = cat.for_tenants(staged, control.prep_tenants(sources.seller_registry(spark, folder)))
    landed = F.to_date("landed_at")
    days = staged.agg(F.min(landed).alias("first"), F.max(landed).alias("last")).first()
    first = days["first"] or control.DEFAULT_MARK  # without any line there is nothing to announce
    return replay.prep_announcements(lines, first, days["last"] or first, control.DEFAULT_MARK)


def catalog_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every state of the catalog through the daily syncs, stored below ``out``, to trace a bad run.

    :func:`sellerflow.plans.runs.restore_run` sets the stores of real runs back.
    """
    out = out or new_run_folder(spark, "catalog_history")
    tenants = control.sync_tenants(sources.seller_registry(spark, folder))
    staged = cat.for_tenants(staged_buy_sheet(spark, folder), tenants)
    versions = replay.catalog_versions(staged, staged_catalog(spark, folder), mark_of(spark, folder, "sync"))
    versions.write.parquet(posixpath.join(out, "history"))
    return spark.read.schema(versions.schema).parquet(posixpath.join(out, "history"))


def prep_catch_up_run(spark: SparkSession, folder: str, out: str | None = None, announced: str | None = None) -> DataFrame:
    """A manifest of all purchases that no daily prep run announced: typed late, or without a readable date.

    Written below ``out``: ``manifest`` and a CSV for each seller in ``manifests``. ``announced``
    is a snapshot root that records the lines of earlier catch-ups; they are left out, and this
    run's are added, so that repeated runs announce nothing twice.
    """
    out = out or new_run_folder(spark, "prep_catch_up_run")
    announced = announced or posixpath.join(out, "announced")
    lines = cat.for_tenants(staged_buy_sheet(spark, folder), control.prep_tenants(sources.seller_registry(spark, folder)))
    daily = prep_history_replay(spark, folder).where("manifests > 0").select("tenant", "row_ord")
    missed = lines.join(daily, ["tenant", "row_ord"], "left_anti")
    before, version = sinks.read_snapshot(spark, announced), sinks.latest_version(spark, announced) or 0
    if before is not None:
        missed = missed.join(before, ["tenant", "row_ord"], "left_anti")
    manifest = to_prep_manifest(missed)
    manifest.write.parquet(posixpath.join(out, "manifest"))
    manifest = spark.read.schema(manifest.schema).parquet(posixpath.join(out, "manifest"))
    sinks.write_tenant_csv(manifest, posixpath.join(out, "manifests"), MANIFEST_COLUMNS, quote_all=True)
    changed_by = ("tenant", "row_ord") if before is not None else ()
    sinks.write_snapshot(manifest.select("tenant", "row_ord"), announced, version + 1, changed_by=changed_by)
    return manifest
