"""Spark session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  The library reads that setting; only a session
whose executors share one machine may do without it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast conversion from measured sizes)
# and UTC so that date arithmetic never depends on the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a directory set with ``SparkContext.setCheckpointDir``.  A
    session that runs on one machine gets a fresh scratch folder; on a cluster
    an unset folder is an error, because executors could not share it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
