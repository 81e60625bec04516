"""Row-level data-quality rules: counts in one pass, quarantine, verdicts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR, WARNING = "error", "warning"


@dataclass(frozen=True)
class Rule:
    """A named check: a row it applies to (``checked``) fails when ``failed`` is true."""

    name: str
    severity: str
    failed: Column
    checked: Column = field(default_factory=lambda: F.lit(True))

    def fails(self) -> Column:
        return F.coalesce(self.checked & self.failed, F.lit(False))


def check_rows(df: DataFrame, table_name: str, rules: Sequence[Rule], batch: Column | None = None) -> DataFrame:
    """(table_name, rule, severity, n_checked, n_failed) per rule, all rules in one aggregate.

    With ``batch``, rows are counted per value of it, which comes as column ``batch``.
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs += [
            F.count_if(F.coalesce(r.checked, F.lit(False))).alias(f"c{i}"),
            F.count_if(r.fails()).alias(f"f{i}"),
        ]
    by = [] if batch is None else [batch.alias("batch")]
    one = df.groupBy(*by).agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(table_name).alias("table_name"), F.lit(r.name).alias("rule"),
                    F.lit(r.severity).alias("severity"),
                    F.col(f"c{i}").alias("n_checked"), F.col(f"f{i}").alias("n_failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return one.select(*["batch"][: len(by)], rows)


def quality_report(results: DataFrame, stop_below: float = 0.99) -> DataFrame:
    """Adds pass_rate (NULL when nothing was checked) and the stop verdict of error rules."""
    rate = F.when(F.col("n_checked") > 0, 1 - F.col("n_failed") / F.col("n_checked")).cast("double")
    return results.withColumn("pass_rate", rate).withColumn(
        "stop", F.coalesce((F.col("severity") == ERROR) & (F.col("pass_rate") < stop_below), F.lit(False))
    )


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the failed rules of a row, in rule order."""
    return F.array_compact(F.array(*[F.when(r.fails(), F.lit(r.name)) for r in rules]))


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``failed_rules`` and ``side`` ('good' when no rule failed, else 'bad').

    Every input row gets exactly one side, so good plus bad is the input.
    """
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "side", F.when(F.size("failed_rules") == 0, F.lit("good")).otherwise(F.lit("bad"))
    )
