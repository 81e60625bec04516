"""Transformations written in Spark SQL over named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, tables: Mapping[str, DataFrame], params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``query`` with each DataFrame of ``tables`` visible under its name.

    Parameters are bound as named markers (``:name``), never pasted into the
    text.  The views are session-scoped temporary views; Catalyst plans the
    query exactly as it would the same DataFrame code.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(params or {}))
