"""Deduplication that keeps one whole row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], last: bool = False) -> DataFrame:
    """Keep, per ``keys``, the row that is smallest (or largest) under ``order_by``.

    Written as ``row_number() = 1`` over a window partitioned by the keys.
    Spark plans this with a partial per-group limit before the shuffle, so
    duplicates are dropped map-side and only one row per key and map task
    crosses the network; the rows are sorted once.  ``order_by`` must break
    all ties between rows that differ.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = [c.desc_nulls_last() if last else c.asc_nulls_first() for c in cols]
    w = Window.partitionBy(*keys).orderBy(*ordered)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
