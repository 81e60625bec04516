"""Declared schemas of the incoming tables.

Loads never infer a schema: every table is read with the schema declared
here, so a changed upstream file fails loudly instead of drifting.
"""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
B, DT, TS = T.BooleanType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 17 text fields of one till export line, in file order.
TILL_FIELDS = [
    "line_uuid", "receipt_id", "fiscal_sign", "line_seq", "sold_at", "shop_code",
    "till_id", "cashier_id", "card_no", "sku", "product_name", "quantity",
    "unit_price", "discount_pct", "line_total", "vat_rate", "payment_type",
]

TILL_LINES = _struct(
    ("export_file", S), ("line_no", L),
    *[(f, S) for f in TILL_FIELDS],
    ("bad_line", S),
)

WEB_ORDER_PAGES = _struct(
    ("fetch_id", L), ("batch_id", L), ("page_no", I), ("requested_at", TS),
    ("http_status", I), ("body", S),
)

MEMBER_SNAPSHOTS = _struct(
    ("snapshot_date", DT), ("card_no", S), ("full_name", S), ("gender", S),
    ("birth_date", S), ("city", S), ("tier", S), ("email", S), ("phone", S),
    ("signup_date", DT), ("marketing_opt_in", B),
)

PRODUCT_CATALOG = _struct(
    ("sku", S), ("product_name", S), ("category", S), ("subcategory", S),
    ("brand", S), ("pack_size", S), ("sold_by_weight", B), ("list_price", D),
    ("vat_rate", D), ("is_active", B), ("description", S), ("updated_at", TS),
)

SHOPS = _struct(
    ("shop_code", S), ("shop_name", S), ("format", S), ("city", S),
    ("district", S), ("address", S), ("floor_area_m2", I), ("opened_on", DT),
    ("closed_on", DT),
)

BATCH_ARRIVALS = _struct(
    ("arrival_id", L), ("batch_id", L), ("source", S), ("file_name", S),
    ("business_date", DT), ("arrived_at", TS), ("size_bytes", L), ("checksum", S),
)

LOAD_RUNS = _struct(
    ("log_id", L), ("run_id", L), ("batch_id", L), ("step", S), ("attempt", I),
    ("status", S), ("started_at", TS), ("finished_at", TS), ("rows_read", L),
    ("rows_written", L), ("rows_rejected", L), ("message", S),
)

INCOMING = {
    "till_lines": TILL_LINES,
    "web_order_pages": WEB_ORDER_PAGES,
    "member_snapshots": MEMBER_SNAPSHOTS,
    "product_catalog": PRODUCT_CATALOG,
    "shops": SHOPS,
    "batch_arrivals": BATCH_ARRIVALS,
    "load_runs": LOAD_RUNS,
}

# Money, quantities and rates once typed.
MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(12, 3)
RATE = T.DecimalType(4, 2)
