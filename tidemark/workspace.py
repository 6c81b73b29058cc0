"""Shared scratch space for staged writes and lineage cuts.

Jobs that must write intermediate tables (staged publishes, derived test
layouts, checkpointed lineage) put them under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.  Only when the
session has none (a local test session) is a private temporary folder made
and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root, creating a local one only when unset."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(_CONF_KEY, root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the scratch root (not created yet)."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_own: set[str] = set()


def remember(folder: str) -> str:
    """Note that this process is about to create ``folder``, so that it may remove it later."""
    _own.add(folder)
    return folder


def remove_own(spark: SparkSession, folder: str) -> bool:
    """Remove a folder that this process created; False, and nothing is done, for any other."""
    if folder not in _own:
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _own.discard(folder)
    return True


def folders_in(spark: SparkSession, place: str) -> list[str]:
    """Names of the folders directly in ``place``; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(place)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(path) if entry.isDirectory()] if store.exists(path) else []
