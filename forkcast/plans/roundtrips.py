"""Jobs that write source tables to text formats and read them back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.sources import files, tables
from forkcast.sources.schemas import BUSINESS, REVIEW
from forkcast.sources.workspace import run_dir, sub_path


def business_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place catalog written as JSON lines and read back with its declared schema."""
    path = sub_path(run_dir(spark, "business-json"), "business")
    files.write_json_lines(tables.business(spark, data_dir), path, mode="overwrite")
    return files.read_json_lines(spark, path, BUSINESS)


def review_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review feed written as CSV with a header and read back typed by header name."""
    path = sub_path(run_dir(spark, "review-csv"), "review")
    files.write_csv(tables.review(spark, data_dir), path, mode="overwrite")
    return files.read_csv_typed(spark, path, REVIEW)
