"""From a raw corpus to token files, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; :func:`run` writes it to the job's
folder and reads it back for the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.llm.decontamination import drop_contaminated
from forkcast.llm.line_cleaning import keep_clean_documents
from forkcast.llm.near_duplicates import drop_near_duplicates
from forkcast.llm.source_mixing import in_mixed_order
from forkcast.llm.token_files import tokenize_as_stored
from forkcast.sources.tables import table_path
from forkcast.sources.workspace import run_dir, sub_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much."""
    return keep_clean_documents(docs)


def deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights, and store them in mixed order."""
    return in_mixed_order(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files in mixed order and list the documents in them."""
    return tokenize_as_stored(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplication),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token files", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages; returns what the last one returns."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = sub_path(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
