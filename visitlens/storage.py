"""Shared folders for lineage cuts, saved state and job outputs.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, so
every executor can read what another wrote and a lost executor never takes
data with it. In local mode only, when no folder is configured, a fresh
temporary folder is created and registered as the checkpoint directory.

Nothing here deletes or overwrites: every write goes to a new folder, and
"the current" export or model is the newest complete version folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The configured shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="visitlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/visitlens/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str) -> str:
    """A fixed folder path under the shared checkpoint folder (reused across runs)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/visitlens/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where the files of a parquet table lie and the pattern of their names.

    A table is one file of that name or a folder of part files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, "*.parquet"
    return folder, f"{name}.parquet"


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def new_version(folder: str) -> str:
    """A fresh version folder under ``folder``; names sort by creation time."""
    return f"{folder.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_export(spark: SparkSession, name: str) -> str:
    """A new version folder for the export ``name``, under ``exports/<name>`` of the shared folder."""
    return new_version(stable_dir(spark, f"exports/{name}"))


def current_export(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest complete export ``name``; None before the first one."""
    return latest_version(spark, stable_dir(spark, f"exports/{name}"))


def latest_version(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The newest version folder under ``folder`` that holds ``marker`` (complete writes only)."""
    for name in reversed(subfolders(spark, folder)):
        if name.startswith("v=") and exists(spark, f"{folder.rstrip('/')}/{name}/{marker}"):
            return f"{folder.rstrip('/')}/{name}"
    return None
