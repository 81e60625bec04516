"""The store of all sources doesn't depend on the order of deliveries, and its dictionary counts what is stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeledger.plans import normalized_store as ns
from storeledger.plans.reference_sql import reference_sql
from storeledger.session import new_work_dir
from storeledger.sources.warehouse import Warehouse


def _tables(wh):
    return {t: sorted(map(repr, (d := wh.read("nds", t)).select(sorted(d.columns)).collect())) for t in ns.TABLES}


def test_waves_in_any_order_and_repeated(spark, sf_dir):
    whole = Warehouse(spark, new_work_dir(spark, "whole"))
    report = ns.load_normalized_store(spark, sf_dir, whole.root).collect()
    assert {r.table_name for r in report} == set(ns.TABLES)
    wh = Warehouse(spark, new_work_dir(spark, "waves"))
    store = ns.NormalizedStore(spark, sf_dir, wh)
    store.load_master_data()
    placed = ns.batches_in_order(spark, sf_dir).checkpoint()
    early = F.col("position") <= placed.count() // 2
    late, first = placed.where(~early), placed.where(early)
    for number, wave in ((2, late), (1, first), (2, late)):
        store.load(wave.select("source", "batch"), number)
    assert _tables(wh) == _tables(whole)
    log = wh.read("meta", "batch_log")
    assert log.count() == placed.select("source", "batch").distinct().count()
    assert log.where("source = 'till'").agg(F.sum("rows_read")).first()[0] == wh.read("quality", "till_checked").select("export_file", "line_no").distinct().count()


STATED_BY = {
    "products": "load_nds_products", "members": "load_nds_members", "receipts": "nds_receipts", "receipt_lines": "load_nds_receipt_lines",
    "web_orders": "upsert_web_orders", "dim_date": "dim_date", "dim_shop": "dim_shop", "dim_product": "dim_product",
    "dim_line_flags": "dim_line_flags", "fact_sales": "load_dds_fact_sales", "daily_sales": "refresh_daily_mart",
}


def test_one_wave_takes_any_number_of_batches(spark):
    batches = spark.range(1, 25_001).toDF("position")
    assert ns.in_waves(batches).select("wave").distinct().count() == 1
    assert ns.in_waves(batches, 10_000).select("wave").distinct().count() == 3
