"""SparkSession settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution (runtime broadcast of small
# aggregated sides, skew-join splitting, partition coalescing), a fixed session time
# zone so calendar dates never shift, and Arrow for the few pandas steps.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "sellerflow", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the job settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


class NoSharedFolder(RuntimeError):
    """Raised when a job must write but the session names no shared checkpoint folder."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's ``spark.checkpoint.dir`` setting.

    Jobs write their outputs, snapshots and streaming checkpoints below it. A session on
    a cluster must name one; only a ``local`` master without the setting gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.startswith("local"):
        # A single-machine session has no cluster folder; give it its own once.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sellerflow-"))
        return sc.getCheckpointDir()
    raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return posixpath.join(shared_folder(spark), "sellerflow", job, uuid.uuid4().hex)


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written below the shared folder and read back, so that steps that use them don't compute them again."""
    path = new_run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
