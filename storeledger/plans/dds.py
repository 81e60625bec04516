"""The star schema: dimensions, the sales fact, and the full layered load.

``build_warehouse`` runs the whole flow over a source folder: the till
exports are checked (bad rows quarantined with their failed rules), typed
and deduplicated into the normalized store, dimensions are written before
the fact, the fact is written partitioned by sale month, and the marts
are computed from the stored fact.  Each layer is read back from storage
by the next one, which cuts lineage: a lost executor recomputes from the
last written table, not from the raw exports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.time import date_key, iso_weekday, month_start
from storeledger.operators.keys import assign_keys
from storeledger.operators.star import Dimension, Metric, build_mart, fits_memory, lookup
from storeledger.plans import members, products, sales_marts, till, web
from storeledger.session import new_work_dir
from storeledger.sources.incoming import read_incoming
from storeledger.sources.warehouse import Warehouse, now

UNKNOWN_KEY = -1
FLAG_COLUMNS = ["payment_type", "is_refund", "has_card", "on_promo"]
FACT_COLUMNS = [
    "line_uuid", "date_key", "receipt_id", "shop_sk", "product_sk", "member_sk", "flags_sk",
    "quantity", "revenue", "vat_amount", "net_revenue",
]
SHOP_COLUMNS = ["shop_code", "shop_sk", "shop_name", "format", "city", "district", "floor_area_m2", "opened_on", "closed_on"]


def dim_date_from(lines: DataFrame) -> DataFrame:
    """Every day of every whole calendar year in which sales occur."""
    d = F.to_date("sold_at")
    bounds = lines.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    days = bounds.select(
        F.explode(F.sequence(F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date")
    )
    return days.select(
        date_key(F.col("date")).alias("date_key"), "date",
        F.year("date").cast("int").alias("year"), F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"), F.dayofmonth("date").cast("int").alias("day"),
        F.expr("extract(YEAROFWEEK FROM date)").cast("int").alias("iso_year"),
        F.weekofyear("date").cast("int").alias("iso_week"),
        iso_weekday(F.col("date")).alias("iso_weekday"),
        (iso_weekday(F.col("date")) >= 6).alias("is_weekend"),
    )


def _with_unknown(dim: DataFrame, key_col: str, key_name: str, columns: list[str]) -> DataFrame:
    unknown = dim.sparkSession.createDataFrame([("UNKNOWN", UNKNOWN_KEY)], f"{key_col} string, {key_name} bigint")
    return dim.select(*columns).unionByName(unknown, allowMissingColumns=True).select(*columns)


def dim_shop_from(shops: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The shop directory with surrogate keys kept across reloads, plus the unknown member."""
    current = existing.where(F.col("shop_sk") >= 0) if existing is not None else None
    keys = assign_keys(shops, ["shop_code"], "shop_sk", current).drop("is_new")
    return _with_unknown(shops.join(keys, "shop_code"), "shop_code", "shop_sk", SHOP_COLUMNS)


def line_flags(lines: DataFrame) -> DataFrame:
    """The low-cardinality flags of each sales line."""
    return lines.withColumns({
        "is_refund": F.col("quantity") < 0,
        "has_card": F.col("card_no").isNotNull(),
        "on_promo": F.coalesce(F.col("discount_pct") > 0, F.lit(False)),
    })


def dim_line_flags_from(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """A junk dimension: one keyed row per observed combination of line flags.

    With an ``existing`` dimension, its rows are kept as they are and only
    combinations first seen in ``lines`` are added, with new keys.
    """
    combos = line_flags(lines).select(*FLAG_COLUMNS).distinct()
    keyed = assign_keys(combos, FLAG_COLUMNS, "flags_sk", existing)
    if existing is None:
        return keyed.select(*FLAG_COLUMNS, "flags_sk")
    return existing.select(*FLAG_COLUMNS, "flags_sk").unionByName(keyed.where(F.col("is_new")).select(*FLAG_COLUMNS, "flags_sk"))


def dim_date_extend(existing: DataFrame | None, lines: DataFrame) -> DataFrame:
    """The calendar over the whole years of ``lines`` and of an existing calendar."""
    if existing is None:
        return dim_date_from(lines)
    spans = existing.select(F.col("date").cast("timestamp_ntz").alias("sold_at")).unionByName(lines.select("sold_at"))
    return dim_date_from(spans)


def fact_sales_from(
    lines: DataFrame, dim_shop: DataFrame, dim_product: DataFrame, dim_flags: DataFrame, dim_member: DataFrame
) -> DataFrame:
    """The sales fact at line grain; every lookup is a left join, so the row count never changes.

    Dimensions are equi-joined on their natural key, the member version also
    on its validity range.  Those that fit every task's memory are sent there
    and the lines stay in place; for larger ones the lines are shuffled.  A
    miss gets key -1.
    """
    l = line_flags(lines).withColumn("sale_date", F.to_date("sold_at"))
    shop = lookup(dim_shop).select("shop_code", "shop_sk")
    prod = lookup(dim_product).select("sku", "product_sk")
    flags = lookup(dim_flags).select(*[F.col(c).alias(f"_f_{c}") for c in FLAG_COLUMNS], "flags_sk")
    on_flags = F.lit(True)
    for c in FLAG_COLUMNS:
        on_flags = on_flags & l[c].eqNullSafe(flags[f"_f_{c}"])
    j = l.join(shop, "shop_code", "left").join(prod, "sku", "left").join(flags, on_flags, "left")
    versions = dim_member.where(F.col("member_sk") >= 0).select("member_sk", "card_no", "valid_from", "valid_to")
    j = members.version_at(j, versions, "sale_date", in_place=fits_memory(dim_member))
    vat = sales_marts.vat_of(F.col("line_total"), F.col("vat_rate"))
    return j.select(
        "line_uuid", date_key(F.col("sale_date")).alias("date_key"), "receipt_id",
        *[F.coalesce(F.col(k), F.lit(UNKNOWN_KEY)).cast("bigint").alias(k) for k in ("shop_sk", "product_sk")],
        F.coalesce(F.col("h_member_sk"), F.lit(UNKNOWN_KEY)).cast("bigint").alias("member_sk"),
        F.coalesce(F.col("flags_sk"), F.lit(UNKNOWN_KEY)).cast("bigint").alias("flags_sk"),
        "quantity", F.col("line_total").alias("revenue"), vat.alias("vat_amount"),
        (F.col("line_total") - vat).cast("decimal(18,2)").alias("net_revenue"),
        month_start(F.col("sale_date")).alias("sale_month"),
    )


def fact_web_orders_from(order_lines: DataFrame, dim_shop: DataFrame, dim_product: DataFrame, dim_member: DataFrame) -> DataFrame:
    """The web-sales fact: the lines of each order's latest state, with the keys of the shared dimensions."""
    lines = web.latest_order_lines(order_lines).withColumn("sale_date", F.to_date("created_at"))
    shop = dim_shop.where(F.col("shop_sk") >= 0).select(F.col("shop_code").alias("pickup_shop"), "shop_sk")
    prod = dim_product.where(F.col("product_sk") >= 0).select("sku", "product_sk")
    versions = dim_member.where(F.col("member_sk") >= 0).select("member_sk", "card_no", "valid_from", "valid_to")
    j = members.version_at(lines.join(shop, "pickup_shop", "left").join(prod, "sku", "left"), versions, "sale_date")
    keys = {"shop_sk": "shop_sk", "product_sk": "product_sk", "member_sk": "h_member_sk"}
    return j.select(
        "order_id", F.col("line_seq").cast("int").alias("line_seq"), date_key(F.col("sale_date")).alias("date_key"),
        *[F.coalesce(F.col(c), F.lit(UNKNOWN_KEY)).cast("bigint").alias(k) for k, c in keys.items()],
        F.col("_status").alias("status"), F.col("qty").cast("decimal(12,3)").alias("quantity"),
        web.line_amount(F.col("qty"), F.col("price"), F.col("discount")).alias("revenue"),
    )


# Headline sales metrics of the star schema; distinct counts are recomputed per grouping.
SALES_METRICS = [
    Metric("n_lines", lambda: F.count(F.lit(1))),
    Metric("n_receipts", lambda: F.count_distinct("receipt_id")),
    Metric("revenue", lambda: F.sum("revenue").cast("decimal(28,2)")),
]


def city_year_mart(fact: DataFrame, dim_shop: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, lines and receipts by shop city and sale year, from the star schema."""
    dims = {"shop": Dimension(dim_shop, "shop_sk"), "date": Dimension(dim_date, "date_key")}
    return build_mart(fact, dims, ["shop.city", "date.year"], SALES_METRICS)


@dataclass
class LoadResult:
    """What one full load wrote, and its log rows."""

    warehouse: Warehouse
    log: list[dict] = field(default_factory=list)


def build_warehouse(
    spark: SparkSession, source_dir: str, root: str | None = None, load_id: int = 1, skip: tuple[str, ...] = ()
) -> LoadResult:
    """Load the incoming tables of ``source_dir`` through every layer into a warehouse at ``root``.

    The incoming till table already holds the landed exports as text
    columns, so it serves as the staging table.  ``skip`` names tables that
    no other table is built from and the caller doesn't need.
    """
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"))
    result = LoadResult(wh)

    def log(step: str, started, read: int, written: int, rejected: int) -> None:
        result.log.append(dict(
            log_id=len(result.log) + 1, run_id=load_id, batch_id=load_id, step=step, attempt=1, status="success",
            started_at=started, finished_at=now(), rows_read=read, rows_written=written, rows_rejected=rejected,
        ))

    # Quality: every till row is checked once and stored by side, with its failed rules.
    t0 = now()
    till_rows = read_incoming(spark, source_dir, "till_lines")
    shops = read_incoming(spark, source_dir, "shops")
    checked = till.classify(till_rows, shops).withColumn("load_id", F.lit(load_id).cast("bigint"))
    counts = wh.write_counting(
        checked.drop("_known_shop"), "quality", "till_checked", ["side"], rebalance=False, bad=F.count_if(F.col("side") == "bad")
    )
    n_read, n_bad = counts["n"], counts["bad"]
    stored = wh.read("quality", "till_checked")

    # Normalized store, read from the good side only (partition pruning).
    lines = till.dedupe_lines(till.good_lines(stored)).select(*till.SALES_LINE_COLUMNS, "line_no")
    # One shuffle, by line id, serves both the repeats and the files; each of its tasks writes its share of every month.
    lines = lines.withColumn("sale_month", month_start(F.col("sold_at")))
    n_lines = wh.write_counting(lines, "nds", "receipt_lines", ["sale_month"], rebalance=False)["n"]
    nds_lines = wh.read("nds", "receipt_lines").drop("sale_month", "line_no")
    if "receipts" not in skip:
        wh.write(till.receipts_from(nds_lines), "nds", "receipts")
    wh.write(products.load_nds_products(spark, source_dir), "nds", "products")
    wh.write(shops, "nds", "shops")
    wh.write(members.member_states(read_incoming(spark, source_dir, "member_snapshots")), "nds", "member_states")
    log("nds", t0, n_read, n_lines, n_bad)

    # Dimensions before the fact.
    t1 = now()
    wh.write(dim_date_from(nds_lines), "dds", "dim_date")
    wh.write(dim_shop_from(wh.read("nds", "shops")), "dds", "dim_shop")
    wh.write(products.dim_product_from(wh.read("nds", "products")), "dds", "dim_product")
    wh.write(dim_line_flags_from(nds_lines), "dds", "dim_line_flags")
    history = members.fold_history(wh.read("nds", "member_states"), "card_no", "snapshot_date", members.TRACKED)
    wh.write(members.dim_member_from(history), "dds", "dim_member")
    dims = [wh.read("dds", d) for d in ("dim_shop", "dim_product", "dim_line_flags", "dim_member")]
    in_place = all(fits_memory(d) for d in dims)  # the lines then still lie month by month
    n_fact = wh.write_counting(fact_sales_from(nds_lines, *dims), "dds", "fact_sales", ["sale_month"], rebalance=not in_place)["n"]
    log("dds", t1, n_lines, n_fact, 0)

    # Marts from the stored star schema.
    t2 = now()
    stored = wh.read("dds", "fact_sales")
    n_mart = 0
    if "revenue_by_city_year" not in skip:
        n_mart += wh.write(city_year_mart(stored, wh.read("dds", "dim_shop"), wh.read("dds", "dim_date")), "marts", "revenue_by_city_year")
    if "daily_sales" not in skip:
        daily = sales_marts.daily_mart_from(products.with_category(nds_lines.withColumn("sale_date", F.to_date("sold_at")), lookup(wh.read("nds", "products"))))
        n_mart += wh.write(daily.withColumn("sale_month", month_start(F.col("sale_date"))), "marts", "daily_sales", ["sale_month"])
    log("marts", t2, n_fact, n_mart, 0)
    wh.append_log(result.log)
    return result


# ---------------------------------------------------------------------------
# Jobs over a source folder.


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension over every whole year with sales."""
    return dim_date_from(till.sales_lines(spark, source_dir))


def dim_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shop dimension with surrogate keys and the unknown member."""
    return dim_shop_from(read_incoming(spark, source_dir, "shops"))


def dim_line_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The junk dimension of observed sales-line flag combinations."""
    return dim_line_flags_from(till.sales_lines(spark, source_dir))


def load_dds_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the layered load and return the stored sales fact."""
    wh = build_warehouse(spark, source_dir, skip=("receipts", "revenue_by_city_year", "daily_sales")).warehouse
    return wh.read("dds", "fact_sales").select(*FACT_COLUMNS)


def load_dds_fact_web_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the web-order lines by fetch run, load their fact beside the shared dimensions, and return it.

    A fetch run that is loaded again replaces its own partition, and the fact
    takes each order's latest state over all of them.
    """
    wh = Warehouse(spark, new_work_dir(spark, "web-fact"))
    wh.write_partitions(web.web_order_lines(spark, source_dir), "nds", "web_order_lines", ["batch_id"])
    lines = wh.read("nds", "web_order_lines")
    sold = till.sales_lines(spark, source_dir).select("sold_at")
    wh.write(dim_date_from(sold.unionByName(lines.select(F.col("created_at").alias("sold_at")))), "dds", "dim_date")
    wh.write(dim_shop(spark, source_dir), "dds", "dim_shop")
    wh.write(products.dim_product(spark, source_dir), "dds", "dim_product")
    wh.write(members.dim_member_from(members.load_member_history(spark, source_dir)), "dds", "dim_member")
    dims = [wh.read("dds", d) for d in ("dim_shop", "dim_product", "dim_member")]
    wh.write(fact_web_orders_from(lines, *dims), "dds", "fact_web_orders")
    return wh.read("dds", "fact_web_orders")


def flagship_revenue_by_city_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and receipts by shop city and sale year, through every layer."""
    wh = build_warehouse(spark, source_dir, skip=("receipts", "daily_sales")).warehouse
    return wh.read("marts", "revenue_by_city_year").select("city", "year", "n_lines", "n_receipts", "revenue")


def refresh_daily_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily mart partitioned by sale month and return the stored rows."""
    wh = Warehouse(spark, new_work_dir(spark, "daily-mart"))
    mart = sales_marts.daily_mart(spark, source_dir)
    wh.write(mart.withColumn("sale_month", month_start(F.col("sale_date"))), "marts", "daily_sales", ["sale_month"])
    return wh.read("marts", "daily_sales").select("sale_date", "shop_code", "category", "n_lines", "n_receipts", "quantity", "revenue")


def reconcile_nds_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts and revenue of the normalized store against the sales fact, month by month."""
    wh = build_warehouse(spark, source_dir, skip=("receipts", "revenue_by_city_year", "daily_sales")).warehouse
    left = wh.read("nds", "receipt_lines").drop("line_no").groupBy(month_start(F.col("sold_at")).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("n_left"), F.sum("line_total").alias("revenue_left")
    )
    fact = wh.read("dds", "fact_sales")
    right = fact.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("n_right"), F.sum("revenue").alias("revenue_right")
    )
    j = left.join(right, "sale_month", "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    rl = F.coalesce(F.col("revenue_left"), zero).cast("decimal(28,2)")
    rr = F.coalesce(F.col("revenue_right"), zero).cast("decimal(28,2)")
    nl, nr = F.coalesce("n_left", F.lit(0)).cast("bigint"), F.coalesce("n_right", F.lit(0)).cast("bigint")
    diff = (rr - rl).cast("decimal(28,2)")
    return j.select(
        "sale_month", nl.alias("n_left"), nr.alias("n_right"), rl.alias("revenue_left"), rr.alias("revenue_right"),
        diff.alias("revenue_diff"), ((nl == nr) & (diff == 0)).alias("matches"),
    )
