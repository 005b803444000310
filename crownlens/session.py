"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "crownlens", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces partitions at run time, and
    its skew handling splits hot join partitions. Times are kept zone-free, so
    the session runs in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and job state.

    It is the cluster's ``spark.checkpoint.dir``, used as it is written, so
    Spark resolves it by its own default file system. The context's checkpoint
    folder is set beneath it when unset, so iterative jobs can cut their
    lineage. A session without that setting uses the context's checkpoint
    folder; only a local session that has neither gets a fresh private one.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(f"{configured.rstrip('/')}/rdd-checkpoints")
        return configured.rstrip("/")
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="crownlens-"))
    return context.getCheckpointDir()


def new_work_subdir(spark: SparkSession, name: str) -> str:
    """The path of a folder under the work dir that no earlier call has named."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
