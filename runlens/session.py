"""Session helpers: where jobs keep their working files.

Jobs that write tables, checkpoints or index versions need storage that every executor
and the driver can see. That location is the cluster's ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a private temporary folder, so that tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, from ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would not be visible to
    executors and would be lost with the machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; runlens jobs need a shared folder on a cluster"
        )
    path = tempfile.mkdtemp(prefix="runlens-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The folder under the shared folder that every run of one job over ``data_dir`` shares."""
    return f"{shared_dir(spark)}/{purpose}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
