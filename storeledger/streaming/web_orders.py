"""The web-order table kept current from API responses read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeledger.plans.web import ORDER_COLUMNS, order_table
from storeledger.schemas import WEB_ORDER_PAGES
from storeledger.sources.web_api import order_rows, parse_responses
from storeledger.streaming.changelog import current_state, epoch_writer


def start_web_order_stream(
    spark: SparkSession, responses_dir: str, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert orders from streamed responses; the latest state per order is streaming state.

    Each order keeps the state with the greatest (updated_at, fetch_id,
    order_seq); a micro-batch emits the orders it changed to the changelog.
    """
    responses = spark.readStream.schema(WEB_ORDER_PAGES).parquet(responses_dir)
    orders = order_rows(parse_responses(responses))
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    latest = orders.groupBy("order_id").agg(
        F.max_by(F.struct(*others), F.struct("updated_at", "fetch_id", "order_seq")).alias("v")
    ).select("order_id", *[F.col(f"v.{c}").alias(c) for c in others])
    w = latest.writeStream.outputMode("update").foreachBatch(epoch_writer(output_dir)).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The web-order table: each order in its latest state."""
    return order_table(current_state(spark, output_dir, ["order_id"]))
