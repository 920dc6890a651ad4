"""Spark session helpers and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that folder is named by ``spark.checkpoint.dir``; the helpers here
read it from the session and only fall back to a fresh local folder when a
single-machine session names none (laptops and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit every job in the package: adaptive execution picks join
# strategies and partition counts from runtime sizes and splits skewed keys.
# Text stages cost CPU per row, so small shuffles are not merged below 64 KB
# per partition (the default merges up to 1 MB, which can put a whole note
# corpus on one core).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fieldrx", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    The session names it in ``spark.checkpoint.dir``. A single-machine session
    that names none gets a new local folder; on a cluster that is an error,
    because executors could not read each other's files.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if not path and current.isDefined():
        return current.get().rsplit("/", 1)[0]
    if not path:
        if not context.master.split("[")[0] == "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="fieldrx-")
    if current.isEmpty():
        context.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return os.path.join(checkpoint_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
