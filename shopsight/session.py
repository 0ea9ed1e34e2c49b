"""Session settings the jobs rely on, and the shared folder for intermediate tables.

Jobs never pick a machine-local folder on a cluster.  Intermediate tables and
stored models go under the folder the cluster names in ``spark.checkpoint.dir``
(or the context's checkpoint directory).  Only a local-mode session with no such
setting gets a fresh temporary folder, which is then registered as its
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for the jobs in this package.  Adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions (a load-test
# account or a placeholder e-mail can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "shopsight", master: str | None = None) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")


def apply_recommended(spark: SparkSession) -> None:
    """Apply the runtime settings above to an existing session (static ones are left alone)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When
    neither is set and the session runs in local mode, creates a temporary folder
    and registers it; on a cluster without the setting it raises, since a
    driver-local folder would not be visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shopsight-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location under the shared folder for one intermediate table."""
    return f"{checkpoint_root(spark)}/shopsight/{name}-{uuid.uuid4().hex}"
