"""Read the incoming tables of a source folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.schemas import INCOMING


def read_incoming(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet`` with the schema declared for ``name``.

    Only the columns a plan uses are read: Catalyst prunes the declared
    schema down to them and pushes filters into the Parquet scan.
    """
    return spark.read.schema(INCOMING[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Incoming:
    """Lazy accessors for the incoming tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INCOMING:
            return read_incoming(self.spark, self.source_dir, name)
        raise AttributeError(name)
