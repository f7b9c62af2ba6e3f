"""Session helpers: shared work folders and time-zone independent clocks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context).
    Only a local-mode session without one gets a private folder, so that
    tests and single-machine runs work; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="flowlake-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise ValueError(
        "spark.checkpoint.dir must name a shared folder for flowlake jobs on a cluster"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work area.

    Each run gets its own folder, so reruns never overwrite one another and
    nothing has to be deleted.
    """
    base = spark.conf.get("flowlake.output.root", None) or f"{checkpoint_root(spark)}/flowlake"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
