"""Tables and models that readers follow by name while new versions replace them.

A version is written to a folder of its own and never changed. Only when it is complete, its folder is
added to the registry of its name, as one small file that is there or not. So readers see the last whole
version, one that is still being read stays intact, and nothing has to be deleted for it. Old folders can be
cleared by age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.sources.workspace import checkpoint_root, run_dir, sub_path

_REGISTRY = "version long, path string"


def _registry(spark: SparkSession, name: str) -> str:
    return sub_path(checkpoint_root(spark), f"published-{name}")


def versions(spark: SparkSession, name: str) -> DataFrame:
    """All versions published under ``name``: ``version`` and ``path``; empty before the first."""
    try:
        return spark.read.schema(_REGISTRY).parquet(_registry(spark, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _REGISTRY)


def current(spark: SparkSession, name: str) -> str | None:
    """Folder of the version that readers of ``name`` see; None before the first."""
    last = versions(spark, name).orderBy(F.desc("version"), F.desc("path")).first()
    return last["path"] if last else None


def publish(spark: SparkSession, name: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder and make it the current version of ``name``; returns the folder."""
    path = run_dir(spark, name)
    write(path)
    last = versions(spark, name).agg(F.max("version")).first()[0] or 0
    spark.createDataFrame([(last + 1, path)], _REGISTRY).coalesce(1).write.mode("append").parquet(_registry(spark, name))
    return path
