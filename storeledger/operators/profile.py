"""Exploratory profiling: column profiles, key and dependency checks, statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(pos, v) per non-NULL cell, v as text: feeds exact distinct counts per column."""
    cells = F.inline(
        F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.col(c).cast("string").alias("v")) for i, c in enumerate(columns)])
    )
    return df.select(cells).where(F.col("v").isNotNull())


def profile_columns(df: DataFrame, exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """One row per column: position, n_rows, n_nulls, n_distinct, min_value, max_value.

    Minimum and maximum compare values in their own type (numbers as
    numbers, text as binary UTF-8) and are reported as text.  Exact
    distinct counts unpivot the cells and count distinct (column, value)
    pairs with map-side combining; the approximate mode uses HyperLogLog++
    sketches inside the same single aggregate as the other measures.
    """
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.min(c).cast("string").alias(f"mn{i}"),
            F.max(c).cast("string").alias(f"mx{i}"),
        ]
        if not exact:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"nd{i}"))
    one = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.col("n_rows"),
                    (F.col("n_rows") - F.col(f"nn{i}")).alias("n_nulls"),
                    (F.col(f"nd{i}").cast("double") if not exact else F.lit(None).cast("bigint")).alias("n_distinct"),
                    F.col(f"mn{i}").alias("min_value"),
                    F.col(f"mx{i}").alias("max_value"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    out = one.select(rows)
    if not exact:
        return out
    distinct = _unpivot(df, columns).distinct().groupBy("pos").agg(F.count(F.lit(1)).alias("nd"))
    return (
        out.join(distinct, out.position == distinct.pos, "left")
        .select(
            "column_name", "position", "n_rows", "n_nulls",
            F.coalesce("nd", F.lit(0)).cast("bigint").alias("n_distinct"),
            "min_value", "max_value",
        )
    )


def check_candidate_keys(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Per candidate column set: n_rows, n_null_rows, n_distinct tuples without NULLs, is_key."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, cand in enumerate(candidates):
        any_null = F.lit(False)
        for c in cand:
            any_null = any_null | F.col(c).isNull()
        aggs += [
            F.count_if(any_null).alias(f"nul{i}"),
            F.count_distinct(F.when(~any_null, F.struct(*cand))).alias(f"nd{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(",".join(cand)).alias("columns"),
                    F.col("n_rows"),
                    F.col(f"nul{i}").alias("n_null_rows"),
                    F.col(f"nd{i}").cast("bigint").alias("n_distinct"),
                )
                for i, cand in enumerate(candidates)
            ]
        )
    )
    return one.select(rows).withColumn(
        "is_key", (F.col("n_null_rows") == 0) & (F.col("n_distinct") == F.col("n_rows"))
    )


def check_dependencies(df: DataFrame, dependencies: Sequence[tuple[str, str]]) -> DataFrame:
    """Per functional dependency X -> Y: distinct X values and X values seen with several Y.

    NULL counts as a value on both sides.  Dependencies sharing a left-hand
    side are checked in one aggregate; "more than one distinct Y" is decided
    from min, max and NULL counts, which needs no distinct aggregation.
    """
    by_lhs: dict[str, list[str]] = {}
    for lhs, rhs in dependencies:
        by_lhs.setdefault(lhs, []).append(rhs)
    parts = []
    for lhs, rhss in by_lhs.items():
        aggs = []
        for j, rhs in enumerate(rhss):
            aggs += [
                F.min(rhs).alias(f"mn{j}"), F.max(rhs).alias(f"mx{j}"),
                F.count_if(F.col(rhs).isNull()).alias(f"nl{j}"), F.count(rhs).alias(f"nn{j}"),
            ]
        grouped = df.groupBy(lhs).agg(*aggs)
        flags = [
            ((F.col(f"mn{j}") != F.col(f"mx{j}")) | ((F.col(f"nl{j}") > 0) & (F.col(f"nn{j}") > 0))).alias(f"v{j}")
            for j in range(len(rhss))
        ]
        summary = grouped.select(*flags).agg(
            F.count(F.lit(1)).alias("n_lhs_values"),
            *[F.count_if(F.col(f"v{j}")).alias(f"nv{j}") for j in range(len(rhss))],
        )
        rows = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(lhs).alias("lhs"), F.lit(rhs).alias("rhs"),
                        F.col("n_lhs_values"), F.col(f"nv{j}").alias("n_violating"),
                    )
                    for j, rhs in enumerate(rhss)
                ]
            )
        )
        parts.append(summary.select(rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("holds", F.col("n_violating") == 0)


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n_rows, n_null_keys, n_dup_rows and n_dup_keys of a declared key, as one row.

    One grouping by the key, combined map-side; NULL keys form their own
    groups and are counted apart.
    """
    any_null = F.lit(False)
    for c in keys:
        any_null = any_null | F.col(c).isNull()
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c")).withColumn("nk", any_null)
    dup = ~F.col("nk") & (F.col("c") > 1)
    return grouped.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("nk"), F.col("c"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("c"))), F.lit(0)).cast("bigint").alias("n_dup_rows"),
        F.count_if(dup).alias("n_dup_keys"),
    )


def check_references(child: DataFrame, child_value: Column, parent: DataFrame, parent_value: Column) -> DataFrame:
    """n_checked, n_orphans and n_orphan_values of one reference, as one row.

    Child values are counted per distinct value before the join, so a value
    carried by a third of all rows travels as one row.
    """
    values = child.select(child_value.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    parents = parent.select(parent_value.alias("v")).where(F.col("v").isNotNull()).distinct().withColumn("found", F.lit(True))
    orphan = F.col("found").isNull()
    return values.join(parents, "v", "left").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_checked"),
        F.coalesce(F.sum(F.when(orphan, F.col("c"))), F.lit(0)).cast("bigint").alias("n_orphans"),
        F.count_if(orphan).alias("n_orphan_values"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency, share and rank of each value, NULL as its own value.

    Rank orders by count descending, ties by value ascending with NULL
    first; it is numbered over the distinct values with range partitions,
    not a single-task window.
    """
    from storeledger.operators.keys import number_in_order

    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    ranked = number_in_order(counts, [F.col("n").desc(), F.col(column).asc_nulls_first()], "rank")
    return ranked.select(
        column, "n",
        (F.col("n") / total).cast("double").alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


def correlate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every pair of ``columns`` (as doubles), with the pair count n.

    r is NULL when n < 2 or either column is constant over the pair's rows.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{j}"),
            F.covar_samp(x, y).alias(f"cv{j}"),
            F.stddev_samp(x).alias(f"sx{j}"),
            F.stddev_samp(y).alias(f"sy{j}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for j, (a, b) in enumerate(pairs):
        den = F.col(f"sx{j}") * F.col(f"sy{j}")
        r = F.when((F.col(f"n{j}") >= 2) & (den > 0), F.col(f"cv{j}") / den)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{j}").alias("n"), r.alias("r")))
    return one.select(F.inline(F.array(*rows)))
