"""The load-metadata layer: arrivals, load runs and the dashboards built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import parse
from storeledger.functions.time import hours_between, month_start
from storeledger.operators.dedupe import keep_first
from storeledger.operators.loadlog import EDGES, distinct_log, last_attempts, parallel_by_hour, run_outcomes
from storeledger.sources.incoming import read_incoming

# Reference time of the step-status report.
STATUS_AS_OF = "2025-01-15 00:00:00"


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_log(read_incoming(spark, source_dir, "load_runs"))


def _arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_incoming(spark, source_dir, "batch_arrivals")


def batch_sources(arrivals: DataFrame) -> DataFrame:
    """batch_id -> source, file_name and first arrival, from the batch's first delivery."""
    first = keep_first(
        arrivals.select("batch_id", "arrived_at", "arrival_id", "source", "file_name", "business_date"),
        ["batch_id"], ["arrived_at", "arrival_id"],
    )
    counts = arrivals.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_deliveries"))
    return first.join(counts, "batch_id").withColumnRenamed("arrived_at", "first_arrived_at")


def load_status_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads per month of first start and final status, with batches, attempts and time spent."""
    runs = run_outcomes(_log(spark, source_dir))
    return runs.groupBy(month_start(F.col("first_started_at")).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.sum("n_attempts").cast("bigint").alias("n_attempts"),
        (F.coalesce(F.sum("duration_us"), F.lit(0)) / 1e6).alias("duration_s"),
    )


def latest_step_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and step: the latest status, the latest success and its age."""
    log = _log(spark, source_dir)
    src = batch_sources(_arrivals(spark, source_dir)).select("batch_id", "source")
    j = log.join(src, "batch_id", "left")
    out = j.groupBy("source", "step").agg(
        F.max_by(F.struct("status", "started_at"), F.struct("started_at", "log_id")).alias("last"),
        F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("last_success_at"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
    )
    return out.select(
        "source", "step", F.col("last.status").alias("last_status"), F.col("last.started_at").alias("last_started_at"),
        "last_success_at",
        hours_between(F.col("last_success_at"), F.lit(STATUS_AS_OF).cast("timestamp_ntz")).alias("age_hours"),
        "n_failed",
    )


def pending_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered batches with no successful load yet: the next run's work list."""
    runs = run_outcomes(_log(spark, source_dir))
    per_batch = runs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "success").alias("_n_ok"),
        F.max_by("status", F.struct("first_started_at", "run_id")).alias("_last_status"),
    )
    b = batch_sources(_arrivals(spark, source_dir)).join(per_batch, "batch_id", "left")
    return b.where(F.coalesce(F.col("_n_ok"), F.lit(0)) == 0).select(
        "batch_id", "source", "file_name", "first_arrived_at", "n_deliveries",
        F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"),
        F.coalesce("_last_status", F.lit("never_run")).alias("last_run_status"),
    )


def row_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, written and rejected along each ETL edge, per source, over successful attempts."""
    log = _log(spark, source_dir).where(F.col("status") == "success")
    src = batch_sources(_arrivals(spark, source_dir)).select("batch_id", "source")
    edges = spark.createDataFrame([(s, a, b) for s, (a, b) in EDGES.items()], "step string, from_layer string, to_layer string")
    out = log.join(src, "batch_id", "left").groupBy("source", "step").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.sum("rows_read").cast("bigint").alias("rows_read"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"),
    )
    return out.join(F.broadcast(edges), "step", "left").select(
        "source", "step", "from_layer", "to_layer", "n_attempts", "rows_read", "rows_written", "rows_rejected"
    )


def batch_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival delay after the business day and load delay after arrival, per source and month."""
    log = _log(spark, source_dir)
    runs = run_outcomes(log)
    marts_end = last_attempts(log).where(F.col("step") == "marts").select("run_id", F.col("finished_at").alias("_marts_end"))
    first_ok = (
        runs.where(F.col("status") == "success").join(marts_end, "run_id", "left")
        .groupBy("batch_id")
        .agg(F.min_by("_marts_end", F.struct("first_started_at", "run_id")).alias("_loaded_at"), F.lit(True).alias("_loaded"))
    )
    arrivals = _arrivals(spark, source_dir)
    per_batch = arrivals.groupBy("batch_id").agg(
        F.min_by("source", F.struct("arrived_at", "arrival_id")).alias("source"),
        F.min_by("business_date", F.struct("arrived_at", "arrival_id")).alias("business_date"),
        F.min("arrived_at").alias("first_arrival"),
    ).join(first_ok, "batch_id", "left")
    arrival_delay = hours_between(F.date_add("business_date", 1).cast("timestamp_ntz"), F.col("first_arrival"))
    load_delay = hours_between(F.col("first_arrival"), F.col("_loaded_at"))
    return per_batch.groupBy("source", month_start(F.col("business_date")).alias("business_month")).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(F.col("_loaded").isNotNull()).alias("n_loaded"),
        F.avg(arrival_delay).alias("avg_arrival_delay_h"),
        F.max(arrival_delay).alias("max_arrival_delay_h"),
        F.avg(load_delay).alias("avg_load_delay_h"),
    )


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches delivered more than once, the time between deliveries and checksum changes."""
    a = _arrivals(spark, source_dir)
    out = a.groupBy("batch_id").agg(
        F.min_by(F.struct("source", "file_name"), F.struct("arrived_at", "arrival_id")).alias("first"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        (F.min("checksum") == F.max("checksum")).alias("same_checksum"),
    ).where(F.col("n_deliveries") > 1)
    return out.select(
        "batch_id", F.col("first.source").alias("source"), F.col("first.file_name").alias("file_name"),
        "n_deliveries", "first_arrived_at", "last_arrived_at",
        hours_between(F.col("first_arrived_at"), F.col("last_arrived_at")).alias("gap_hours"), "same_checksum",
    )


def step_failure_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed attempts per step and first line of the error, with later successful retries."""
    log = _log(spark, source_dir)
    failed = log.where(F.col("status") == "failed").select(
        "run_id", "step", "attempt",
        F.coalesce(F.trim(F.split(F.col("message"), "\n", 2)[0]), F.lit("unknown")).alias("reason"),
    )
    best_ok = log.where(F.col("status") == "success").groupBy("run_id", "step").agg(F.max("attempt").alias("_ok_attempt"))
    j = failed.join(best_ok, ["run_id", "step"], "left")
    return j.groupBy("step", "reason").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_if(F.col("_ok_attempt") > F.col("attempt")).alias("n_recovered"),
    )


def reconcile_log_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged staging row counts against the rows present for each till batch."""
    batches = _arrivals(spark, source_dir).where(F.col("source") == "till").select("batch_id", "file_name").distinct()
    log = _log(spark, source_dir).where((F.col("step") == "staging") & (F.col("status") == "success"))
    logged = log.groupBy("batch_id").agg(F.max_by("rows_read", F.struct("started_at", "log_id")).alias("logged_rows"))
    actual = (
        read_incoming(spark, source_dir, "till_lines").groupBy("export_file")
        .agg(F.count_distinct("line_no").alias("actual_rows"))
        .withColumnRenamed("export_file", "file_name")
    )
    j = batches.join(logged, "batch_id", "left").join(actual, "file_name", "left")
    actual_rows = F.coalesce("actual_rows", F.lit(0)).cast("bigint")
    diff = F.col("logged_rows") - actual_rows
    return j.select(
        "batch_id", "file_name", "logged_rows", actual_rows.alias("actual_rows"), diff.alias("diff"),
        F.coalesce(diff == 0, F.lit(False)).alias("matches"),
    )


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: lines sold before the file's business date and how late they came."""
    till_rows = read_incoming(spark, source_dir, "till_lines").select("export_file", "line_no", "sold_at")
    sold, _ = parse.parse_sold_at(F.col("sold_at"))
    lines = till_rows.dropDuplicates(["export_file", "line_no"]).select("export_file", F.to_date(sold).alias("sale_date")).where(
        F.col("sale_date").isNotNull()
    )
    files = _arrivals(spark, source_dir).groupBy(F.col("file_name").alias("export_file")).agg(
        F.min("business_date").alias("business_date"), F.min("arrived_at").alias("first_arrival")
    )
    j = lines.join(files, "export_file")
    late_days = F.datediff("business_date", "sale_date")
    return j.groupBy("export_file", "business_date", "first_arrival").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(late_days > 0).alias("n_late"),
        F.coalesce(F.max(F.when(late_days > 0, late_days)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def peak_parallel_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest number of load steps running at once in each hour, to plan cluster size and schedule."""
    return parallel_by_hour(_log(spark, source_dir))
