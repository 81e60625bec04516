"""Fetching a paged web API on the executors and flattening its JSON bodies.

Page requests are a DataFrame; each executor task calls the caller's
fetch function on an Arrow batch of requests (``mapInPandas``), so fetches
run in parallel and never pass through the driver.  A failed fetch is a
row with its HTTP status, not an exception.  Responses are stored once
before parsing, so a failure in a later step never refetches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_SCHEMA = "fetch_id bigint, batch_id bigint, page_no int, requested_at timestamp_ntz, http_status int, body string"

# The documented body of one page of the orders API.  Numbers are read as
# text so that a price or quantity sent as a numeric string parses too.
ORDER_PAGE_SCHEMA = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("per_page", T.LongType()),
    T.StructField("has_more", T.BooleanType()),
    T.StructField("orders", T.ArrayType(T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment", T.StringType()),
        T.StructField("delivery_city", T.StringType()),
        T.StructField("pickup_shop", T.StringType()),
        T.StructField("card_no", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("lines", T.ArrayType(T.StructType([
            T.StructField("sku", T.StringType()),
            T.StructField("qty", T.StringType()),
            T.StructField("price", T.StringType()),
            T.StructField("discount", T.StringType()),
        ]))),
    ]))),
    T.StructField("_corrupt", T.StringType()),
])

ORDER_LINE_COLUMNS = [
    "fetch_id", "batch_id", "page_no", "order_seq", "order_id", "created_at", "updated_at", "status", "payment",
    "delivery_city", "pickup_shop", "card_no", "line_seq", "sku", "qty", "price", "discount",
]


def fetch_pages(
    requests: DataFrame,
    fetch: Callable[[pd.DataFrame], pd.DataFrame],
    parallelism: int | None = None,
) -> DataFrame:
    """Call ``fetch`` on the executors for every request row.

    ``fetch`` takes a batch of requests (fetch_id, batch_id, page_no,
    requested_at) and returns them with http_status and body.
    """
    if parallelism:
        requests = requests.repartition(parallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fetch(batch)

    return requests.mapInPandas(run, RESPONSE_SCHEMA)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body ``p`` and ``reject_reason`` (NULL for a good response).

    Reasons: http_error (status other than 200), empty_body (NULL body),
    bad_body (not the documented JSON, for instance truncated).
    """
    p = F.from_json("body", ORDER_PAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parsed = responses.withColumn("p", p)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("empty_body"))
        .when(F.col("p").isNull() | F.col("p._corrupt").isNotNull() | F.col("p.orders").isNull(), F.lit("bad_body"))
    )
    return parsed.withColumn("reject_reason", reason)


def flatten_order_lines(parsed: DataFrame) -> DataFrame:
    """One typed row per line of each order of each good response."""
    good = parsed.where(F.col("reject_reason").isNull())
    orders = good.select("fetch_id", "batch_id", "page_no", F.posexplode("p.orders").alias("oi", "o"))
    lines = orders.select("*", F.posexplode("o.lines").alias("li", "l"))

    def num(c: str, p: int, s: int) -> F.Column:
        return F.trim(F.col(f"l.{c}")).try_cast(T.DecimalType(p, s))

    return lines.select(
        "fetch_id", "batch_id", "page_no",
        (F.col("oi") + 1).cast("int").alias("order_seq"),
        F.col("o.order_id").alias("order_id"),
        F.col("o.created_at").try_cast(T.TimestampNTZType()).alias("created_at"),
        F.col("o.updated_at").try_cast(T.TimestampNTZType()).alias("updated_at"),
        *[F.col(f"o.{c}").alias(c) for c in ("status", "payment", "delivery_city", "pickup_shop", "card_no")],
        (F.col("li") + 1).cast("int").alias("line_seq"),
        F.col("l.sku").alias("sku"),
        num("qty", 12, 3).alias("qty"), num("price", 18, 2).alias("price"), num("discount", 4, 2).alias("discount"),
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """The rejected responses with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "fetch_id", "batch_id", "page_no", "requested_at", "http_status", "body", "reject_reason"
    )


def order_rows(parsed: DataFrame) -> DataFrame:
    """One row per order of each good response, with its line count and total.

    The total is folded over the order's lines with a higher-order
    function, so no grouping is needed; this also works on streams.
    """
    good = parsed.where(F.col("reject_reason").isNull())
    orders = good.select("fetch_id", "batch_id", F.posexplode("p.orders").alias("oi", "o"))

    def amount(l: F.Column) -> F.Column:
        qty = F.trim(l["qty"]).try_cast(T.DecimalType(12, 3))
        price = F.trim(l["price"]).try_cast(T.DecimalType(18, 2))
        disc = F.coalesce(F.trim(l["discount"]).try_cast(T.DecimalType(4, 2)), F.lit(0).cast(T.DecimalType(4, 2)))
        return F.round(qty * price * (F.lit(1) - disc), 2).cast(T.DecimalType(18, 2))

    lines = F.coalesce(F.col("o.lines"), F.array())
    total = F.aggregate(lines, F.lit(0).cast(T.DecimalType(18, 2)), lambda acc, l: (acc + amount(l)).cast(T.DecimalType(18, 2)))
    return orders.select(
        F.col("o.order_id").alias("order_id"),
        F.col("o.created_at").try_cast(T.TimestampNTZType()).alias("created_at"),
        F.col("o.updated_at").try_cast(T.TimestampNTZType()).alias("updated_at"),
        *[F.col(f"o.{c}").alias(c) for c in ("status", "payment", "delivery_city", "pickup_shop", "card_no")],
        F.size(lines).cast("bigint").alias("n_lines"),
        F.when(F.size(lines) > 0, total).alias("order_total"),
        "fetch_id", "batch_id", (F.col("oi") + 1).cast("int").alias("order_seq"),
    )
