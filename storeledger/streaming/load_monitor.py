"""Hourly load attempts and failures from the load log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeledger.schemas import LOAD_RUNS
from storeledger.streaming.changelog import current_state, epoch_writer

KEYS = ["window_start", "run_id"]


def start_failure_monitor(
    spark: SparkSession, log_dir: str, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Count attempts, failures and running attempts per clock hour of started_at.

    Exact repeated log rows are dropped with streaming deduplication state,
    also across micro-batches.  Counts are kept per (hour, run) in window
    state, so the distinct runs of an hour are counted exactly when the
    changelog is read; no watermark is set, so late rows still count in
    their hour.
    """
    log = spark.readStream.schema(LOAD_RUNS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(log_dir)
    per_run = log.dropDuplicates().groupBy(F.window("started_at", "1 hour").alias("w"), "run_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "running").alias("n_running"),
    )
    out = per_run.select(F.col("w.start").alias("window_start"), "run_id", "n_attempts", "n_failed", "n_running")
    w = out.writeStream.outputMode("update").foreachBatch(epoch_writer(output_dir)).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def hourly_failures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per hour with attempts: n_attempts, n_failed, n_running and n_runs."""
    state = current_state(spark, output_dir, KEYS)
    return state.groupBy("window_start").agg(
        F.sum("n_attempts").cast("bigint").alias("n_attempts"),
        F.sum("n_failed").cast("bigint").alias("n_failed"),
        F.sum("n_running").cast("bigint").alias("n_running"),
        F.count(F.lit(1)).alias("n_runs"),
    )
