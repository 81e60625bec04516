"""Web-shop orders: landing API pages, the latest state of each order, channel reports."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.time import month_start
from storeledger.operators.dedupe import keep_first
from storeledger.plans import till
from storeledger.session import new_work_dir
from storeledger.sources.warehouse import Warehouse
from storeledger.sources.web_api import (
    ORDER_LINE_COLUMNS,
    fetch_pages,
    flatten_order_lines,
    parse_responses,
    rejected,
)

ORDER_COLUMNS = [
    "order_id", "created_at", "updated_at", "status", "payment", "delivery_city", "pickup_shop", "card_no",
    "n_lines", "order_total", "fetch_id", "batch_id", "order_seq",
]
# The stored order table leaves out where a state was found.
ORDER_TABLE_COLUMNS = [c for c in ORDER_COLUMNS if c not in ("batch_id", "order_seq")]
CHANNEL_COLUMNS = ["channel", "line_key", "sale_ts", "shop_code", "card_no", "sku", "quantity", "amount", "status"]
# Web orders in these final states bring no revenue.
LOST_STATUSES = ("cancelled", "refunded")


def line_amount(qty: F.Column, price: F.Column, discount: F.Column) -> F.Column:
    """qty x price x (1 - discount), rounded half up to cents."""
    return F.round(qty * price * (F.lit(1) - F.coalesce(discount, F.lit(0))), 2).cast("decimal(18,2)")


def land_web_orders(
    spark: SparkSession, requests: DataFrame, fetch: Callable[[pd.DataFrame], pd.DataFrame], warehouse_dir: str,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetch every requested page, store the raw responses, write rejects and order lines.

    Returns the stored order-line staging table.
    """
    wh = Warehouse(spark, warehouse_dir)
    wh.write(fetch_pages(requests, fetch, parallelism), "staging", "web_responses")
    parsed = parse_responses(wh.read("staging", "web_responses"))
    wh.write(rejected(parsed), "quality", "web_rejects")
    wh.write(flatten_order_lines(parsed), "staging", "web_order_lines")
    return wh.read("staging", "web_order_lines").select(*ORDER_LINE_COLUMNS)


def order_states(order_lines: DataFrame) -> DataFrame:
    """One row per order per response: its attributes, line count and total."""
    return order_lines.groupBy("fetch_id", "order_seq").agg(
        *[F.first(c).alias(c) for c in ("order_id", "created_at", "updated_at", "status", "payment",
                                         "delivery_city", "pickup_shop", "card_no", "batch_id")],
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(line_amount(F.col("qty"), F.col("price"), F.col("discount"))).cast("decimal(18,2)").alias("order_total"),
    )


def latest_orders(states: DataFrame) -> DataFrame:
    """The latest state of each order: greatest updated_at, then the later fetch and position."""
    return keep_first(states.select(*ORDER_COLUMNS), ["order_id"], ["updated_at", "fetch_id", "order_seq"], last=True)


def order_table(orders: DataFrame) -> DataFrame:
    """Orders in the columns of the normalized order table."""
    return orders.withColumn("n_lines", F.col("n_lines").cast("int")).select(*ORDER_TABLE_COLUMNS)


def upsert_orders(stored: DataFrame, batch_states: DataFrame) -> DataFrame:
    """Apply a batch of order states to the stored order table (inserts and overwrites).

    An order is overwritten only by a newer state, so batches may arrive in
    any order and re-applying one changes nothing.
    """
    return latest_orders(stored.select(*ORDER_COLUMNS).unionByName(batch_states.select(*ORDER_COLUMNS)))


def latest_order_lines(order_lines: DataFrame) -> DataFrame:
    """The lines of each order's latest state."""
    latest = latest_orders(order_states(order_lines)).select("fetch_id", "order_seq", F.col("status").alias("_status"))
    return order_lines.join(latest, ["fetch_id", "order_seq"])


def union_channels(till_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Till and web sales lines stacked by column name, tagged with their channel; ``receipt_id`` names the sale."""
    t = till_lines.select(
        F.lit("till").alias("channel"), F.col("line_uuid").alias("line_key"), "receipt_id",
        F.col("sold_at").alias("sale_ts"), "shop_code", "card_no", "sku", "quantity", F.col("line_total").alias("amount"),
        F.lit("sold").alias("status"),
    )
    w = web_lines.select(
        F.lit("web").alias("channel"), F.concat_ws("#", "order_id", F.col("line_seq").cast("string")).alias("line_key"),
        F.col("order_id").alias("receipt_id"), F.col("created_at").alias("sale_ts"), F.col("pickup_shop").alias("shop_code"),
        "card_no", "sku", F.col("qty").alias("quantity"), line_amount(F.col("qty"), F.col("price"), F.col("discount")).alias("amount"),
        F.col("_status").alias("status"),
    )
    return t.unionByName(w)


def kept_sales(channels: DataFrame) -> DataFrame:
    """Sales lines of all channels without those of cancelled or refunded web orders."""
    return channels.where(~((F.col("channel") == "web") & F.coalesce("status", F.lit("")).isin(*LOST_STATUSES)))


def channel_mix(channels: DataFrame) -> DataFrame:
    """Monthly orders, lines and revenue per channel, lost web orders left out."""
    return kept_sales(channels).groupBy(month_start(F.col("sale_ts")).alias("sale_month"), "channel").agg(
        F.count_distinct("receipt_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )


def page_quality(responses: DataFrame) -> DataFrame:
    """Per fetch run: responses by outcome, repeated pages, and the orders that good responses carry."""
    parsed = parse_responses(responses)
    reason = F.col("reject_reason")
    fetched = parsed.groupBy("batch_id", "page_no").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(reason.isNull()).alias("ok"),
        *[F.count_if(reason == r).alias(r) for r in ("http_error", "empty_body", "bad_body")],
        F.sum(F.when(reason.isNull(), F.size("p.orders"))).alias("orders"),
    )
    runs = fetched.groupBy("batch_id").agg(
        F.sum("fetches").alias("n_fetches"), F.sum("ok").alias("n_ok"), F.sum("http_error").alias("n_http_error"),
        F.sum("empty_body").alias("n_empty_body"), F.sum("bad_body").alias("n_bad_body"),
        F.sum(F.col("fetches") - 1).alias("n_repeated"), F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("n_orders"),
    )
    distinct = (
        parsed.where(reason.isNull()).select("batch_id", F.explode("p.orders.order_id").alias("order_id"))
        .groupBy("batch_id").agg(F.count_distinct("order_id").alias("n_distinct_orders"))
    )
    return runs.join(distinct, "batch_id", "left").withColumn("n_distinct_orders", F.coalesce("n_distinct_orders", F.lit(0)))


def status_funnel(orders: DataFrame) -> DataFrame:
    """One row per month of creation: orders by final status, the share lost and the revenue kept."""
    status = F.coalesce("status", F.lit(""))
    known = ["paid", "delivered", "cancelled", "refunded"]
    return orders.groupBy(month_start(F.col("created_at")).alias("created_month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        *[F.count_if(status == s).alias(f"n_{s}") for s in known],
        F.count_if(~status.isin(*known)).alias("n_other"),
        (F.count_if(status.isin(*LOST_STATUSES)) / F.count(F.lit(1))).alias("cancel_rate"),
        F.coalesce(F.sum(F.when(status.isin("paid", "delivered"), F.col("order_total"))), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Jobs over a source folder, whose web_order_pages table holds the stored responses.


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    from storeledger.sources.incoming import read_incoming

    return read_incoming(spark, source_dir, "web_order_pages")


def web_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines of every good stored response."""
    return flatten_order_lines(parse_responses(_responses(spark, source_dir)))


def upsert_web_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the normalized web-order table, one row per order in its latest state, and return it."""
    wh = Warehouse(spark, new_work_dir(spark, "web-orders"))
    wh.write(latest_orders(order_states(web_order_lines(spark, source_dir))), "nds", "web_orders")
    return order_table(wh.read("nds", "web_orders"))


def web_order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web orders by creation month and final status, with the cancellation rate."""
    return status_funnel(latest_orders(order_states(web_order_lines(spark, source_dir))))


def sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Till and web-shop sales lines with the receipt or order they belong to."""
    return union_channels(till.sales_lines(spark, source_dir), latest_order_lines(web_order_lines(spark, source_dir)))


def union_sales_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Till and web-shop sales lines in one table, tagged with their channel."""
    return sales_by_channel(spark, source_dir).select(*CHANNEL_COLUMNS)


def channel_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and revenue by sales channel."""
    return channel_mix(sales_by_channel(spark, source_dir))


def web_page_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetch run: good, failed, empty, unparseable and repeated responses and their orders."""
    return page_quality(_responses(spark, source_dir))
