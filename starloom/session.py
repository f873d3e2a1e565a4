"""Session settings the warehouse relies on, and the shared folder it writes scratch data to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  ANSI mode makes bad casts and the strict date
# rule fail loudly; adaptive execution coalesces small shuffles, splits skewed
# join partitions and turns joins into broadcasts once real sizes are known.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Two joins in a row on one key are split as well, at the price of one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (running totals, seen order numbers) lives in RocksDB on
    # local disk with checkpointed changes, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "starloom", conf: dict | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf``; the web UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and scratch tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint directory set on the
    context); a job never falls back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/starloom-{purpose}-{uuid.uuid4().hex}"
