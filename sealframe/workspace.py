"""Shared scratch space for sealed intermediates and reliable checkpoints.

Jobs write sealed tables and cut lineage under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh private folder, which is then also registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sealframe-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs, unique per call."""
    base = checkpoint_root(spark)
    # the checkpoint dir gets a random sub-folder from Spark; keep our runs beside it
    return f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so Python code can open a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
