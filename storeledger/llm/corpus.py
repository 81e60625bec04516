"""Helpers shared by the corpus operators: reading tables and storing what is read again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.session import checkpoint_root, new_work_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    The rows are computed once, whatever reads them later, and a lost
    executor costs a read of the files rather than the work before them.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_start(df: DataFrame, order_cols: list[str], size_col: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size_col`` over all rows that come before in ``order_cols``.

    The rows are range-partitioned and summed within each range; each range
    then adds the total of the lower ones, one row per range.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        ranged.groupBy("_range").agg(F.sum(size_col).alias("_total"))
        .select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    )
    within = Window.partitionBy("_range").orderBy(*order_cols)
    return (
        ranged.withColumn("_upto", F.sum(size_col).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(bases), "_range")
        .withColumn(name, F.col("_base") + F.col("_upto") - F.col(size_col))
        .drop("_range", "_upto", "_base")
    )
