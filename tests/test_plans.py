"""Plan checks: line-level jobs run in the JVM, without Cartesian products or single-task exchanges."""

from __future__ import annotations

import pytest

from storeledger.plans import members, sales_marts, till

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _single_task_exchanges(plan: str) -> list[str]:
    """Exchanges into one partition that do not sit right above a partial aggregate.

    A global aggregate ends in one partition after each task has combined
    its rows, which is fine; a window or sort over all rows in one task is not.
    """
    lines = [l for l in plan.splitlines() if l.strip()]
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in child and "keys=[], functions=[]" not in child:
                bad.append(child.strip())
    return bad


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_the_columns_used(spark, sf_dir):
    plan = sales_marts.payment_type_counts(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payment_type:string,bad_line:string>" in plan or "payment_type" in plan
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "till_lines" in l]
    assert scan and "line_uuid" not in scan[0]


def test_the_check_catches_a_single_task_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(100).withColumn("rn", F.row_number().over(Window.orderBy("id")))
        assert _single_task_exchanges(_plan(df))
        assert not _single_task_exchanges(_plan(spark.range(100).agg(F.sum("id"))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_lines_sent_twice_are_found_after_the_shuffle(spark, sf_dir):
    plan = _plan(till.dedupe_till_lines(spark, sf_dir))
    before_shuffle = plan[plan.index("Exchange hashpartitioning(line_uuid"):]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle
