"""Spark session defaults and the shared folder that jobs write state into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants in UTC, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, switching a
# join to broadcast once a side's real size is known).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "reelsync",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep collections, cursors and reliable checkpoints below it, so it
    must be storage every executor can reach. When the setting is absent the
    session's own checkpoint directory is used; a local-mode session without
    either gets a fresh temporary folder, while a cluster session fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reelsync-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`shared_root` for one job run."""
    return f"{shared_root(spark)}/reelsync/{label}-{uuid.uuid4().hex[:12]}"
