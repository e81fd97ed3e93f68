"""CSV and JSON-lines files that keep every value intact on a round trip.

Spark's CSV defaults lose data: they trim white space around values when
writing, escape quotes with a backslash, and split a quoted value that holds a
newline into two records when reading. The options here write RFC 4180 style
(quotes doubled), keep edge spaces, keep microseconds, write NULL as an empty
field and empty text as ``""``, and read quoted newlines back. Multi-line
records cannot be split inside a file, so large outputs should be written as
many files (Spark writes one per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Spark reads a quoted empty field as its ``emptyValue`` and then turns any value equal
# to ``nullValue`` ("") into NULL. Reading quoted empty fields as this marker (which
# holds a NUL character, never part of text) keeps them apart from NULL.
_EMPTY_MARKER = "\u0000empty\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header.

    By default an existing ``path`` is an error; jobs pass ``mode='overwrite'``
    only for folders they created themselves.
    """
    df.write.mode(mode).options(**_CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read CSV files with a header, every column as text, by header name.

    An unnamed leading index column (written by some tools) is ignored.
    """
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARKER)
        .csv(path)
    )
    if "_c0" in df.columns and (columns is None or "_c0" not in columns):
        df = df.drop("_c0")
    wanted = columns or df.columns
    return df.select(
        *[F.when(F.col(c) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c) for c in wanted]
    )


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV by header name and cast each column to ``schema``'s type."""
    text = read_csv_text(spark, path, [f.name for f in schema.fields])
    return text.select(*[_cast(f.name, f.dataType) for f in schema.fields])


def _cast(name: str, dtype) -> F.Column:
    if isinstance(dtype, TimestampType):
        return F.to_timestamp(F.col(name), TIMESTAMP_FORMAT).alias(name)
    return F.col(name).cast(dtype).alias(name)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; NULL fields are omitted and read back as NULL."""
    df.write.mode(mode).option("encoding", "UTF-8").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass over the data).

    Without a schema Spark infers one by scanning the files first; jobs always
    pass one.
    """
    reader = spark.read.option("mode", "FAILFAST")
    return (reader.schema(schema) if schema is not None else reader).json(path)
