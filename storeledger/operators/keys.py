"""Surrogate keys that do not depend on partitioning.

New natural keys are numbered from the current maximum plus one, in
natural-key order, without a global single-task window: the new keys are
range-partitioned, each range is numbered locally, and each range adds the
count of all lower ranges.  Range bounds come from sampling, so the ranged
rows are checkpointed to the shared checkpoint folder before they are
counted; a recomputation after a lost executor then sees the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import checkpoint_root


def number_in_order(
    df: DataFrame, order_cols: Sequence[str | F.Column], name: str, start: int | F.Column = 0
) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... following ``order_cols`` (a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_ranges, *order_cols)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per range: bounded by the partition count, not by the data.
    offsets = (
        ranged.groupBy("_range").count()
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("count").over(
                    Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("count")
    )
    local = Window.partitionBy("_range").orderBy(*order_cols)
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (
        ranged.withColumn("_rn", F.row_number().over(local))
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_range", "_rn", "_offset")
    )


def assign_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    name: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct natural key of ``df`` with surrogate ``name`` and ``is_new``.

    Keys found in ``existing`` (natural key columns plus ``name``) are kept;
    the others get max(existing) + 1, + 2, ... in ascending natural-key
    order, max being 0 when there is no existing key.  Natural keys match
    NULL-safely, so a NULL attribute of a junk dimension keeps its key too.
    """
    keys = df.select(*natural_key).distinct()
    if existing is None:
        numbered = number_in_order(keys, natural_key, name, 0)
        return numbered.withColumn("is_new", F.lit(True))
    known = existing.select(*[F.col(c).alias(f"_k_{c}") for c in natural_key], name)
    on = F.lit(True)
    for c in natural_key:
        on = on & keys[c].eqNullSafe(known[f"_k_{c}"])
    kept = keys.join(known, on, "inner").select(*natural_key, name).withColumn("is_new", F.lit(False))
    new = keys.join(known, on, "left_anti")
    base = existing.select(F.coalesce(F.max(name), F.lit(0)).cast("bigint")).scalar()
    numbered = number_in_order(new, natural_key, name, base).withColumn("is_new", F.lit(True))
    return kept.unionByName(numbered)
