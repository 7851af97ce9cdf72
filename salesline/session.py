"""Spark session settings and the shared work folder.

Jobs that cut lineage or publish tables write under the folder the cluster
names in `spark.checkpoint.dir`. A local session with no such folder gets a
fresh private one; a cluster session without it is refused, because a
machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast), UTC session time and ANSI SQL semantics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "salesline", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _master(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.master
    except Exception:
        return spark.conf.get("spark.master", "") or ""


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or _context_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not _master(spark).startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="salesline-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the work folder, unique to this call."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
