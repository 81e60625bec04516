"""Mart shapes: drill-down totals, gap-free series, period change, rankings, shares, matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def subtotals(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Roll up ``by`` from the finest level (0) to the grand total (len(by)).

    ``level`` counts the rolled-up columns, so a total is told apart from a
    real NULL in the data.  Non-additive measures such as distinct counts
    are recomputed at each level, never summed.
    """
    gid = F.grouping_id(*by)
    bits = [F.col("_gid").bitwiseAND(1 << i) for i in range(len(by))]
    level = sum((F.when(b != 0, 1).otherwise(0) for b in bits), F.lit(0))
    return (
        df.rollup(*by).agg(*aggs, gid.alias("_gid"))
        .withColumn("level", level.cast("int"))
        .drop("_gid")
    )


def gap_free(keys: DataFrame, start: Column, end: Column, name: str, step: str = "1 day") -> DataFrame:
    """Every key of ``keys`` with every period from ``start`` to ``end`` (both included).

    ``start`` and ``end`` are scalar columns, typically scalar subqueries,
    so no join is needed to attach them.
    """
    return keys.withColumn(name, F.explode(F.sequence(start, end, F.expr(f"INTERVAL {step}"))))


def fill_series(frame: DataFrame, values: DataFrame, on: Sequence[str], zero: dict[str, Column]) -> DataFrame:
    """Left-join measured ``values`` onto a gap-free ``frame``; absent measures get ``zero``."""
    joined = frame.join(values, list(on), "left")
    return joined.withColumns({c: F.coalesce(F.col(c), z) for c, z in zero.items()})


def change_vs(df: DataFrame, metric: str, by: Sequence[str], order: str, offset: int) -> Column:
    """(metric - metric ``offset`` rows earlier) / earlier, NULL when absent or 0."""
    prev = F.lag(metric, offset).over(Window.partitionBy(*by).orderBy(order))
    return F.when(prev != 0, (F.col(metric) - prev).cast("double") / prev.cast("double"))


def top_n(df: DataFrame, metric: str, n: int, by: Sequence[str], tie_break: Sequence[str]) -> DataFrame:
    """The ``n`` leading rows per group by ``metric`` descending, ties by ``tie_break``, with ``rank``."""
    w = Window.partitionBy(*by).orderBy(F.col(metric).desc(), *tie_break)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def share_of_total(df: DataFrame, metric: str, by: Sequence[str], tie_break: Sequence[str]) -> DataFrame:
    """rank, share and cumulative_share of each row within its group of ``by``."""
    ordered = Window.partitionBy(*by).orderBy(F.col(metric).desc(), *tie_break)
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(metric).over(Window.partitionBy(*by))
    return (
        df.withColumn("rank", F.row_number().over(ordered).cast("int"))
        .withColumn("_total", total)
        .withColumn("share", F.when(F.col("_total") != 0, F.col(metric).cast("double") / F.col("_total").cast("double")))
        .withColumn(
            "cumulative_share",
            F.when(F.col("_total") != 0, F.sum(metric).over(running).cast("double") / F.col("_total").cast("double")),
        )
        .drop("_total")
    )


def crosstab(df: DataFrame, rows: Sequence[str], column: str, values: Sequence, names: Sequence[str], agg: Column, zero: Column) -> DataFrame:
    """A matrix of ``agg`` by ``rows`` and the listed ``values`` of ``column``, named ``names``."""
    piv = df.groupBy(*rows).pivot(column, list(values)).agg(agg)
    return piv.select(*rows, *[F.coalesce(F.col(str(v)), zero).alias(n) for v, n in zip(values, names)])
