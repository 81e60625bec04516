"""Quality results of every delivered batch, kept in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.operators.quality import WARNING, Rule, check_rows, quality_report
from storeledger.plans import members, till
from storeledger.session import new_work_dir
from storeledger.sources.incoming import read_incoming
from storeledger.sources.warehouse import Warehouse
from storeledger.sources.web_api import parse_responses

COLUMNS = ["table_name", "batch", "rule", "severity", "n_checked", "n_failed", "pass_rate", "stop"]


def check_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule's result and verdict for each export file, register snapshot and web fetch run."""
    snapshots = read_incoming(spark, source_dir, "member_snapshots")
    responses = parse_responses(read_incoming(spark, source_dir, "web_order_pages"))
    response_ok = Rule("response_ok", WARNING, F.col("reject_reason").isNotNull())
    results = (
        till.check_till_lines(spark, source_dir, F.col("export_file"))
        .unionByName(check_rows(snapshots, "member_snapshots", members.member_rules(), F.date_format("snapshot_date", "yyyy-MM-dd")))
        .unionByName(check_rows(responses, "web_order_pages", [response_ok], F.col("batch_id").cast("string")))
    )
    return quality_report(results).select(*COLUMNS)


def store_results(wh: Warehouse, results: DataFrame, load_id: int) -> None:
    """Add a load's results to ``dq_result``; storing the same load again replaces it."""
    wh.write_partitions(results.withColumn("load_id", F.lit(load_id).cast("bigint")), "quality", "dq_result", ["load_id"])


def current_results(wh: Warehouse) -> DataFrame:
    """The results of each batch's latest check."""
    latest = F.max("load_id").over(Window.partitionBy("table_name", "batch"))
    return wh.read("quality", "dq_result").withColumn("_latest", latest).where("load_id = _latest").select(*COLUMNS)


def store_quality_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check all delivered batches, keep the results with their load id, and return the current ones."""
    wh = Warehouse(spark, new_work_dir(spark, "quality"))
    store_results(wh, check_batches(spark, source_dir), load_id=1)
    return current_results(wh)
