"""Flat extracts handed to a dashboard tool: CSV with a header, and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for empty text while an extract is read, since Spark takes it for NULL.
EMPTY_TEXT = "\u0001"
CSV_EXTRACT_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss", "quote": '"', "escape": '"',
    # Text comes back as it was: outer blanks and line breaks are part of a value.
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}


def write_csv_extract(df: DataFrame, path: str) -> str:
    """UTF-8 CSV with a header, dates as yyyy-MM-dd, decimals with a point; ``path`` must be new."""
    df.write.options(**CSV_EXTRACT_OPTIONS).csv(path)
    return path


def write_parquet_extract(df: DataFrame, path: str) -> str:
    """The same rows as Parquet; ``path`` must be new."""
    df.write.parquet(path)
    return path


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract back with its declared schema; a quoted empty value is empty text, an unquoted one NULL."""
    rows = spark.read.schema(schema).options(**CSV_EXTRACT_OPTIONS, multiLine="true", emptyValue=EMPTY_TEXT).csv(path)
    text = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in text else F.col(c) for c in rows.columns])
