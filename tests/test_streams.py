"""The streaming jobs give the batch result whatever the micro-batch split, across a
restart, and when the last micro-batch is replayed after a lost commit."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from table_folders import sf_dir
from fixtures import write_table
from sellerflow import sources
from sellerflow.operators import catalog as cat
from sellerflow.operators import control
from sellerflow.operators.prep import to_prep_manifest
from sellerflow.operators.quality import rejects
from sellerflow.operators.staging import stage_buy_sheet
from sellerflow.streaming import daily, prep_stream, rejects_stream, staging_stream

PARTS = 5


def land_in_parts(folder, landing):
    """Copy the buy sheet into PARTS files cut by landing time (oldest first)."""
    table = pq.read_table(os.path.join(folder, "buy_sheet.parquet")).sort_by("landed_at")
    step = -(-table.num_rows // PARTS)
    files = []
    for i in range(PARTS):
        path = os.path.join(landing, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def staged_landing(tmp_path):
    """(landing folder with the first three parts, the two held back)."""
    landing = tmp_path / "landing"
    held = tmp_path / "held"
    landing.mkdir()
    held.mkdir()
    files = land_in_parts(sf_dir("sf0.001"), str(held))
    for f in files[:3]:
        os.rename(f, landing / os.path.basename(f))
    return str(landing), [f for f in files[3:]]


def land_rest(landing, rest):
    for f in rest:
        os.rename(f, os.path.join(landing, os.path.basename(f)))


def drop_last_commit(out):
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_prep_stream_is_exactly_once(spark, tmp_path):
    folder = sf_dir("sf0.001")
    registry, marks = sources.seller_registry(spark, folder), sources.watermarks(spark, folder)
    landing, rest = staged_landing(tmp_path)
    out = str(tmp_path / "out")
    prep_stream.start_prep_stream(spark, landing, registry, marks, out, max_files_per_trigger=1)
    land_rest(landing, rest)
    prep_stream.start_prep_stream(spark, landing, registry, marks, out, max_files_per_trigger=1)
    drop_last_commit(out)
    prep_stream.start_prep_stream(spark, landing, registry, marks, out, max_files_per_trigger=1)
    got = spark.read.parquet(os.path.join(out, "manifest")).drop("batch_id")
    start = control.shared_mark(marks, "prep")
    tenants = control.prep_tenants(registry)
    want = to_prep_manifest(cat.since(cat.for_tenants(stage_buy_sheet(sources.buy_sheet(spark, folder)), tenants), start))
    assert got.count() == want.count()
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    bad = spark.read.parquet(os.path.join(out, "bad_dates")).agg(F.sum("rows")).first()[0]
    assert bad == sources.buy_sheet(spark, folder).count()


def test_rejects_stream_matches_batch(spark, tmp_path):
    folder = sf_dir("sf0.001")
    landing, rest = staged_landing(tmp_path)
    out = str(tmp_path / "out")
    rejects_stream.start_rejects_stream(spark, landing, out, max_files_per_trigger=2)
    land_rest(landing, rest)
    drop_last_commit(out)
    rejects_stream.start_rejects_stream(spark, landing, out, max_files_per_trigger=2)
    got = spark.read.parquet(os.path.join(out, "rejects")).select("tenant", "row_ord", "reason", "raw_value")
    want = rejects(stage_buy_sheet(sources.buy_sheet(spark, folder)))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_daily_stream_counts_every_line_once(spark, tmp_path):
    folder = sf_dir("sf0.001")
    landing, rest = staged_landing(tmp_path)
    out = str(tmp_path / "out")
    daily.start_daily_stream(spark, landing, out, max_files_per_trigger=1)
    land_rest(landing, rest)
    daily.start_daily_stream(spark, landing, out, max_files_per_trigger=1)
    got = daily.current_daily_table(spark, out)
    want = daily.daily_counts(stage_buy_sheet(sources.buy_sheet(spark, folder)))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_incremental_staging_adds_each_line_once(spark, tmp_path):
    folder = sf_dir("sf0.001")
    landing, rest = staged_landing(tmp_path)
    table, checkpoint = staging_stream.staging_paths(str(tmp_path / "store"))
    staging_stream.update_staging(spark, landing, table, checkpoint, max_files_per_trigger=1)
    first = staging_stream.read_staging_table(spark, table).count()
    land_rest(landing, rest)
    staging_stream.update_staging(spark, landing, table, checkpoint, max_files_per_trigger=1)
    staging_stream.update_staging(spark, landing, table, checkpoint)
    got = staging_stream.read_staging_table(spark, table)
    want = stage_buy_sheet(sources.buy_sheet(spark, folder))
    assert 0 < first < got.count()
    cols = ["tenant", "row_ord", "purchase_ts", "asin_key", "cost", "is_replen"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols))
