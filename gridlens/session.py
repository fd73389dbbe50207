"""Shared storage locations taken from the Spark session.

Jobs that materialise intermediate data (checkpoints, model runs, staged
reports) put it under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only when the
session names no such folder, as in a local test session, is a fresh
local folder created and registered for the rest of the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="gridlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it.  Each call returns a
    different path, so runs never overwrite each other's output.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/gridlens/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the checkpoint folder that is the same on every
    call in this session, for state that later calls reuse (model runs)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/gridlens/{name}"
