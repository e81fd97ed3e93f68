"""Integer codes of ids that stay the same while the data grows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators.ranking import key_codes
from forkcast.sources.workspace import materialize

DICTIONARY = "side string, source_id string, code int, run int"


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """The dictionary saved at ``path``: ``side``, ``source_id``, ``code`` and the ``run`` that added it."""
    try:
        return spark.read.schema(DICTIONARY).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DICTIONARY)


def append_codes(spark: SparkSession, path: str, ids: dict[str, DataFrame]) -> int:
    """Give a code to every id that has none, and append it to the dictionary at ``path``; returns how many.

    ``ids`` has a table with the column ``source_id`` for each side, such as items and users. New ids follow the
    largest code of their side in ascending order, from 1 on. All new rows are written at once and nothing is
    changed, so a run that is repeated, also after it was cut off, adds only what is missing.
    """
    known = materialize(read_codes(spark, path))
    last = {r["side"]: r["code"] for r in known.groupBy("side").agg(F.max("code").alias("code")).collect()}
    run = (known.agg(F.max("run")).first()[0] or 0) + 1
    added = None
    for side, table in ids.items():
        coded = known.where(F.col("side") == side).select("source_id")
        new = materialize(table.select("source_id").where("source_id IS NOT NULL").distinct().join(coded, "source_id", "left_anti"))
        codes = key_codes(new, "source_id").select(
            F.lit(side).alias("side"), "source_id", (F.col("dense_code") + last.get(side, 0)).cast("int").alias("code"), F.lit(run).alias("run")
        )
        added = codes if added is None else added.unionByName(codes)
    added = materialize(added)
    count = added.count()
    if count:
        added.write.mode("append").parquet(path)
    return count
