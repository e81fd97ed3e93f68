"""Where jobs put the files they write: checkpoints, models and output tables.

On a cluster the folder named by ``spark.checkpoint.dir`` must be shared
storage (HDFS, S3, ...); every job writes below it. Only when that setting is
missing on a local session (tests, a laptop) does the library make a temporary
folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CONF_KEY, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when missing."""
    root = _configured_dir(spark)
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at shared storage before running jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="forkcast-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def sub_path(base: str, name: str) -> str:
    """``base/name`` for local paths and URIs alike."""
    return _join(base, name)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediate tables that several later actions read (size checks,
    sampled boundaries, the final plan): they are read back from the
    checkpoint instead of being recomputed from the sources each time, and a
    lost executor costs a re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
