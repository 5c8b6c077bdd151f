"""Shared working storage: the checkpoint directory and fresh output folders.

Iterative jobs cut their lineage with reliable ``checkpoint()`` calls, and
jobs that store tables write them to folders made under the same shared
directory.  The directory comes from the session (``spark.checkpoint.dir`` or
the context's checkpoint directory).  Only a local-mode session without one
gets a private temporary folder; on a cluster a missing setting is an error,
because executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fsledger-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint directory."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fsledger-{name}-{uuid.uuid4().hex}"
