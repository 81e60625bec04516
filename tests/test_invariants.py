"""Laws that hold whatever the data: partition independence, layer agreement, good plus bad."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeledger.operators.keys import number_in_order
from storeledger.plans import dds, sales_marts, till


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_the_partition_count(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = (_rows(till.sales_lines(spark, odd_dir)), _rows(dds.dim_line_flags(spark, odd_dir)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = (_rows(till.sales_lines(spark, odd_dir)), _rows(dds.dim_line_flags(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_numbering_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    got = number_in_order(df, ["k"], "n", 5).orderBy("k").collect()
    assert [r.n for r in got] == list(range(6, 1006))


def test_good_plus_bad_is_the_input(spark, odd_dir):
    q = till.quarantine_till_lines(spark, odd_dir)
    n_in = spark.read.parquet(f"{odd_dir}/till_lines.parquet").count()
    sides = {r.side: r["count"] for r in q.groupBy("side").count().collect()}
    assert sum(sides.values()) == n_in
    assert q.where((F.col("side") == "bad") & (F.size("failed_rules") == 0)).count() == 0
    assert q.where((F.col("side") == "good") & (F.size("failed_rules") > 0)).count() == 0


def test_revenue_agrees_in_every_layer(spark, sf_dir):
    wh = dds.build_warehouse(spark, sf_dir).warehouse
    nds = wh.read("nds", "receipt_lines").agg(F.sum("line_total")).first()[0]
    fact = wh.read("dds", "fact_sales").agg(F.sum("revenue")).first()[0]
    mart = wh.read("marts", "daily_sales").agg(F.sum("revenue")).first()[0]
    city = wh.read("marts", "revenue_by_city_year").agg(F.sum("revenue")).first()[0]
    kpi = sales_marts.kpi_summary(spark, sf_dir).first().revenue
    assert nds == fact == mart == city == kpi
    n_fact = wh.read("dds", "fact_sales").count()
    assert n_fact == wh.read("nds", "receipt_lines").count()
    assert wh.read("dds", "fact_sales").where(F.col("shop_sk") < 0).count() == 0
