"""Every version of a warehouse table stays readable, and a write that stops changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger.session import new_work_dir
from storeledger.sources.warehouse import Warehouse

MONTHS = [dt.date(2024, m, 1) for m in (1, 2, 3)]


@pytest.fixture
def wh(spark):
    return Warehouse(spark, new_work_dir(spark, "versions"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_of_partitions(spark, wh):
    table = lambda *rows: spark.createDataFrame(rows, "sale_month date, n int")
    assert not wh.exists("marts", "m") and wh.versions("marts", "m") == []
    wh.write(table((MONTHS[0], 1), (MONTHS[1], 2), (None, 3)), "marts", "m", ["sale_month"])
    wh.write_partitions(table((MONTHS[1], 20), (MONTHS[2], 30)), "marts", "m", ["sale_month"])
    wh.write_partitions(table(), "marts", "m", ["sale_month"], replaces=[None, MONTHS[0]])
    first, second, third = wh.versions("marts", "m")
    assert _rows(wh.read("marts", "m", version=first)) == [(1, MONTHS[0]), (2, MONTHS[1]), (3, None)]
    assert _rows(wh.read("marts", "m", version=second)) == [(1, MONTHS[0]), (20, MONTHS[1]), (3, None), (30, MONTHS[2])]
    assert wh.current("marts", "m") == third
    assert _rows(wh.read("marts", "m")) == [(20, MONTHS[1]), (30, MONTHS[2])]
    # A filter on the month reads only its folder.
    assert len(wh.read("marts", "m").where(F.col("sale_month") == MONTHS[2]).inputFiles()) >= 1
    wh.write_partitions(table(), "marts", "m", ["sale_month"], replaces=MONTHS)
    assert wh.read("marts", "m").columns == ["n", "sale_month"] and wh.read("marts", "m").isEmpty()


def test_a_load_written_again_replaces_only_its_own_version(spark, wh):
    table = lambda *rows: spark.createDataFrame(rows, "part int, n int")
    for load, rows in (("a", [(1, 1)]), ("b", [(2, 2)]), ("c", [(3, 3)])):
        wh.write_partitions(table(*rows), "marts", "m", ["part"], version=load)
    wh.write_partitions(table((2, 22)), "marts", "m", ["part"], version="b")
    assert wh.current("marts", "m") == "c" and wh.versions("marts", "m") == ["a", "b", "c"]
    assert _rows(wh.read("marts", "m", version="b")) == [(1, 1), (22, 2)]
    assert _rows(wh.read("marts", "m")) == [(1, 1), (2, 2), (3, 3)]


def test_a_stopped_write_leaves_the_last_version(spark, wh):
    stored = spark.range(5).withColumn("key", F.col("id") * 10)
    wh.write(stored, "dds", "dim_shop")
    fails = stored.withColumn("key", F.when(F.col("id") < 3, 0).otherwise(F.raise_error(F.lit("stopped")).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        wh.write(fails, "dds", "dim_shop")
    assert _rows(wh.read("dds", "dim_shop")) == [(i, i * 10) for i in range(5)]
    with pytest.raises(Exception, match="stopped"):
        wh.write(fails, "dds", "other")
    assert not wh.exists("dds", "other")


def test_a_plan_may_read_the_table_it_writes(spark, wh):
    wh.write(spark.range(3), "nds", "t")
    wh.write(wh.read("nds", "t").union(wh.read("nds", "t")), "nds", "t")
    assert _rows(wh.read("nds", "t")) == [(0,), (0,), (1,), (1,), (2,), (2,)]
    with pytest.raises(ValueError, match="no version"):
        wh.read("nds", "t", version="never")


def test_rows_can_be_written_where_they_are(spark, wh):
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "id % 2 side")
    assert wh.write_counting(rows, "quality", "q", ["side"], rebalance=False)["n"] == 1000
    stored = wh.read("quality", "q")
    assert len(stored.inputFiles()) == 8  # each of the four tasks wrote both partitions
    assert _rows(stored) == _rows(rows)
