"""Joins and stored tables that move each sales line no more often than needed."""

from __future__ import annotations

import pytest
from storeledger.plans import dds, members, products, till
from storeledger.sources.warehouse import Warehouse


@pytest.fixture
def measured_joins(spark):
    """Joins are planned as for tables above the size that is sent to every task unasked."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _fact(spark, sf_dir):
    lines = till.sales_lines(spark, sf_dir).localCheckpoint()
    dims = [
        dds.dim_shop(spark, sf_dir), products.dim_product(spark, sf_dir), dds.dim_line_flags_from(lines),
        members.dim_member_from(members.load_member_history(spark, sf_dir)),
    ]
    return dds.fact_sales_from(lines, *[d.localCheckpoint() for d in dims])


def test_a_full_load_stores_lines_and_facts_without_another_shuffle(spark, sf_dir, monkeypatch):
    stored = {}
    write = Warehouse._write_data

    def noted(self, df, layer, name, partition_by, metrics, rebalance=True):
        stored[name] = rebalance
        return write(self, df, layer, name, partition_by, metrics, rebalance)

    monkeypatch.setattr(Warehouse, "_write_data", noted)
    matches = [r.matches for r in dds.reconcile_nds_to_fact(spark, sf_dir).collect()]
    assert matches and all(matches)
    assert not stored["receipt_lines"] and not stored["fact_sales"]
