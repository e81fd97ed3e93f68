"""Readers for the source tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forkcast.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    The schema is applied, not inferred, so later ``select``/``where`` calls
    prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def business(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def review(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review")


def tip(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tip")


def preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "preferences")
