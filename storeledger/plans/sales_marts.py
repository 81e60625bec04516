"""Sales marts and dashboard tables over the NDS receipt lines.

Every mart starts from the normalized sales lines (typed, checked and
deduplicated per line id) and aggregates with built-in expressions.
Lookups against master data of fixed size (shops, the product catalogue)
are plain equi-joins: adaptive execution broadcasts them after checking
their size at run time and falls back to a shuffle join beyond the
threshold.  Gap-free series take their bounds from scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.time import iso_weekday, month_start
from storeledger.operators import marts
from storeledger.operators.profile import correlate, value_counts
from storeledger.operators.quantiles import exact_quantiles
from storeledger.plans import products, till
from storeledger.sources.incoming import read_incoming

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return till.sales_lines(spark, source_dir).withColumn("sale_date", F.to_date("sold_at"))


def _lines_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.with_category(_lines(spark, source_dir), products.load_nds_products(spark, source_dir))


def _shops(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_incoming(spark, source_dir, "shops")


def vat_of(amount: F.Column, rate: F.Column) -> F.Column:
    """VAT contained in a gross amount: amount x rate / (1 + rate), rounded half up to cents."""
    return F.round(amount * rate / (F.lit(1) + rate), 2).cast("decimal(18,2)")


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of headline sales metrics for the dashboard tiles."""
    lines = _lines(spark, source_dir)
    one = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("receipt_id").alias("n_receipts"),
        F.count_distinct("card_no").alias("n_cards"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(22,3)").alias("quantity"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum(vat_of(F.col("line_total"), F.col("vat_rate"))), F.lit(0)).cast("decimal(28,2)").alias("vat_amount"),
        F.count_if(F.col("quantity") < 0).alias("_n_refund"),
    )
    return one.select(
        "n_lines", "n_receipts", "n_cards", "quantity", "revenue", "vat_amount",
        F.when(F.col("n_receipts") > 0, F.col("revenue").cast("double") / F.col("n_receipts")).alias("avg_receipt_value"),
        F.when(F.col("n_lines") > 0, F.col("_n_refund") / F.col("n_lines")).cast("double").alias("refund_line_rate"),
    )


def revenue_rollup_city_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by city and shop with city subtotals and a grand total."""
    lines = _lines(spark, source_dir).join(_shops(spark, source_dir).select("shop_code", "city"), "shop_code", "left")
    out = marts.subtotals(
        lines, ["city", "shop_code"],
        [
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("receipt_id").alias("n_receipts"),
            F.sum("line_total").cast("decimal(28,2)").alias("revenue"),
        ],
    )
    return out.select("city", "shop_code", "level", "n_lines", "n_receipts", "revenue")


def daily_revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free daily revenue per shop, empty days shown as zero."""
    lines = _lines(spark, source_dir)
    daily = lines.groupBy("shop_code", "sale_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("line_total").cast("decimal(28,2)").alias("revenue")
    )
    frame = marts.gap_free(
        _shops(spark, source_dir).select("shop_code"),
        daily.select(F.min("sale_date")).scalar(), daily.select(F.max("sale_date")).scalar(), "sale_date",
    )
    out = marts.fill_series(
        frame, daily, ["shop_code", "sale_date"],
        {"n_lines": F.lit(0).cast("bigint"), "revenue": F.lit(0).cast("decimal(28,2)")},
    )
    return out.select(
        "shop_code", "sale_date", "n_lines", "revenue",
        F.when(F.col("n_lines") > 0, F.col("revenue").cast("double") / F.col("n_lines")).alias("avg_line_value"),
    )


def monthly_revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month and year-over-year revenue change per category."""
    lines = _lines_with_category(spark, source_dir).withColumn("sale_month", month_start(F.col("sale_date")))
    monthly = lines.groupBy("category", "sale_month").agg(F.sum("line_total").cast("decimal(28,2)").alias("revenue"))
    frame = marts.gap_free(
        monthly.select("category").distinct(),
        monthly.select(F.min("sale_month")).scalar(), monthly.select(F.max("sale_month")).scalar(),
        "sale_month", "1 month",
    )
    series = marts.fill_series(frame, monthly, ["category", "sale_month"], {"revenue": F.lit(0).cast("decimal(28,2)")})
    from pyspark.sql import Window

    w = Window.partitionBy("category").orderBy("sale_month")
    return series.select(
        "category", "sale_month", "revenue",
        F.lag("revenue", 1).over(w).alias("prev_revenue"),
        marts.change_vs(series, "revenue", ["category"], "sale_month", 1).alias("mom_pct"),
        marts.change_vs(series, "revenue", ["category"], "sale_month", 12).alias("yoy_pct"),
    )


def ytd_and_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date revenue and a seven-day moving average per shop on the gap-free daily series."""
    from pyspark.sql import Window

    series = daily_revenue_series(spark, source_dir)
    ytd = Window.partitionBy("shop_code", F.year("sale_date")).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.partitionBy("shop_code").orderBy("sale_date").rowsBetween(-6, 0)
    return series.select(
        "shop_code", "sale_date", "revenue",
        F.sum("revenue").over(ytd).cast("decimal(28,2)").alias("ytd_revenue"),
        F.avg(F.col("revenue").cast("double")).over(week).alias("ma7_revenue"),
    )


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products by revenue in each category, ties by sku."""
    nds = products.load_nds_products(spark, source_dir)
    lines = _lines(spark, source_dir).join(nds.select("sku", "category"), "sku")
    per_sku = lines.groupBy("category", "sku").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("line_total").cast("decimal(28,2)").alias("revenue")
    )
    top = marts.top_n(per_sku, "revenue", 5, ["category"], ["sku"])
    names = nds.select("sku", "product_name")
    return top.join(names, "sku", "left").select("category", "rank", "sku", "product_name", "n_lines", "revenue")


def shop_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shop's share and cumulative share of its city's revenue."""
    lines = _lines(spark, source_dir)
    per_shop = lines.groupBy("shop_code").agg(F.sum("line_total").cast("decimal(28,2)").alias("revenue"))
    per_shop = per_shop.join(_shops(spark, source_dir).select("shop_code", "city"), "shop_code", "left")
    out = marts.share_of_total(per_shop, "revenue", ["city"], ["shop_code"])
    return out.select("city", "shop_code", "rank", "revenue", "share", "cumulative_share")


def category_by_weekday_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by product category and ISO day of the week."""
    lines = _lines_with_category(spark, source_dir).withColumn("dow", iso_weekday(F.col("sale_date")))
    return marts.crosstab(
        lines, ["category"], "dow", list(range(1, 8)), WEEKDAYS,
        F.sum("line_total"), F.lit(0).cast("decimal(28,2)"),
    ).select("category", *[F.col(d).cast("decimal(28,2)").alias(d) for d in WEEKDAYS])


def returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund lines and refunded amount per product category."""
    lines = _lines_with_category(spark, source_dir)
    refund = F.col("quantity") < 0
    out = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(refund).alias("n_refund_lines"),
        F.coalesce(-F.sum(F.when(refund, F.col("line_total"))), F.lit(0)).cast("decimal(28,2)").alias("refund_amount"),
    )
    return out.select(
        "category", "n_lines", "n_refund_lines",
        (F.col("n_refund_lines") / F.col("n_lines")).cast("double").alias("refund_rate"), "refund_amount",
    )


def daily_mart_from(lines_with_category: DataFrame) -> DataFrame:
    """The daily mart: lines, receipts, quantity and revenue per (sale_date, shop_code, category)."""
    return lines_with_category.groupBy("sale_date", "shop_code", "category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("receipt_id").alias("n_receipts"),
        F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
        F.sum("line_total").cast("decimal(28,2)").alias("revenue"),
    )


def daily_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mart computed from the raw exports, not stored."""
    return daily_mart_from(_lines_with_category(spark, source_dir))


def card_share_by_shop_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of receipts paid with a loyalty card, per shop and month."""
    receipts = till.receipts_from(till.sales_lines(spark, source_dir))
    card = F.col("card_no").isNotNull()
    out = receipts.groupBy("shop_code", month_start(F.col("sold_at")).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.count_if(card).alias("n_card_receipts"),
        F.coalesce(F.sum(F.when(card, F.col("receipt_total"))), F.lit(0)).cast("decimal(28,2)").alias("card_revenue"),
    )
    return out.select(
        "shop_code", "sale_month", "n_receipts", "n_card_receipts",
        (F.col("n_card_receipts") / F.col("n_receipts")).cast("double").alias("card_share"), "card_revenue",
    )


def hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts and revenue by shop format, ISO weekday and hour of day."""
    receipts = till.receipts_from(till.sales_lines(spark, source_dir))
    r = receipts.join(_shops(spark, source_dir).select("shop_code", "format"), "shop_code", "left")
    out = r.groupBy(
        "format", iso_weekday(F.col("sold_at")).alias("iso_weekday"), F.hour("sold_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_receipts"), F.sum("receipt_total").cast("decimal(28,2)").alias("revenue"))
    return out.withColumn("avg_receipt_value", F.col("revenue").cast("double") / F.col("n_receipts"))


def _receipts_by_format(spark: SparkSession, source_dir: str) -> DataFrame:
    receipts = till.receipts_from(till.sales_lines(spark, source_dir))
    return receipts.join(_shops(spark, source_dir).select("shop_code", "format"), "shop_code", "left")


def _moments(r: DataFrame) -> DataFrame:
    return r.groupBy("format").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.avg("receipt_total").cast("double").alias("mean"),
        F.stddev_samp(F.col("receipt_total").cast("double")).alias("stddev"),
        F.min("receipt_total").cast("double").alias("min"),
        F.max("receipt_total").cast("double").alias("max"),
    )


DESCRIBE_COLUMNS = ["format", "n_receipts", "mean", "stddev", "min", "q1", "median", "q3", "max"]


def describe_receipt_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, sample deviation and exact quartiles of receipt totals per shop format."""
    r = _receipts_by_format(spark, source_dir)
    q = exact_quantiles(r, ["format"], "receipt_total", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return _moments(r).join(q, "format").select(*DESCRIBE_COLUMNS)


def describe_receipt_values_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As describe_receipt_values with approximate quartiles (relative rank error 1e-4)."""
    r = _receipts_by_format(spark, source_dir)
    q = r.groupBy("format").agg(
        F.percentile_approx(F.col("receipt_total").cast("double"), [0.25, 0.5, 0.75], 10000).alias("qs")
    )
    q = q.select("format", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    return _moments(r).join(q, "format").select(*DESCRIBE_COLUMNS)


def receipt_value_histogram(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of receipt totals; the maximum goes into the last bin.

    Bins are computed in whole cents with integer division, so a value on
    a bin edge always lands in the upper bin.
    """
    receipts = till.receipts_from(till.sales_lines(spark, source_dir))
    cents = (F.col("receipt_total") * 100).cast("bigint")
    lo = receipts.select(F.min(cents)).scalar()
    hi = receipts.select(F.max(cents)).scalar()
    span = hi - lo
    b = F.when(span == 0, F.lit(0)).otherwise(F.least(F.floor((cents - lo) * bins / span), F.lit(bins - 1)))
    counts = receipts.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = span.cast("double") / 100.0 / bins
    lo_d = lo.cast("double") / 100.0
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo_d + F.col("bin") * width).alias("lower"),
        (lo_d + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def correlate_line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each pair of line measures."""
    return correlate(_lines(spark, source_dir), ["quantity", "unit_price", "discount_pct", "line_total"])


def flag_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose unit price lies outside 1.5 interquartile ranges of its sku's quartiles."""
    lines = _lines(spark, source_dir)
    q = exact_quantiles(lines, ["sku"], "unit_price", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("sku", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower_fence"), (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    price = F.col("unit_price").cast("double")
    return (
        lines.join(fences, "sku")
        .where((price < F.col("lower_fence")) | (price > F.col("upper_fence")))
        .select("line_uuid", "sku", price.alias("unit_price"), "q1", "q3", "lower_fence", "upper_fence")
    )


def distinct_cards_per_shop_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct loyalty cards per shop and month (HyperLogLog++, 1% deviation)."""
    lines = _lines(spark, source_dir).where(F.col("card_no").isNotNull())
    return lines.groupBy("shop_code", month_start(F.col("sale_date")).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.approx_count_distinct("card_no", 0.01).cast("double").alias("n_cards")
    )


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active catalogue products that appear on no sales line."""
    nds = products.load_nds_products(spark, source_dir).where(F.col("is_active"))
    sold = _lines(spark, source_dir).select("sku").distinct()
    return nds.join(sold, "sku", "left_anti").select("sku", "product_name", "category", "updated_at")


def price_vs_list_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's till price against the list price valid at the moment of sale.

    Catalogue versions become validity intervals [updated_at, next
    updated_at) per sku; each line then matches at most one interval in an
    equi-join on sku, so no line is paired with all versions of its sku.
    """
    from pyspark.sql import Window

    cat = read_incoming(spark, source_dir, "product_catalog").select("sku", "updated_at", "list_price").distinct()
    versions = cat.groupBy("sku", "updated_at").agg(F.max("list_price").alias("list_price"))
    nxt = F.lead("updated_at").over(Window.partitionBy("sku").orderBy("updated_at"))
    intervals = versions.withColumn("_valid_to", nxt).select(
        F.col("sku").alias("_sku"), F.col("updated_at").alias("list_updated_at"),
        F.col("list_price").cast("decimal(18,2)").alias("list_price"), "_valid_to",
    )
    lines = _lines(spark, source_dir)
    hit = (
        (lines.sku == intervals._sku) & (intervals.list_updated_at <= lines.sold_at)
        & (intervals._valid_to.isNull() | (lines.sold_at < intervals._valid_to))
    )
    j = lines.join(intervals, hit)
    diff = (F.col("unit_price") - F.col("list_price")).cast("decimal(18,2)")
    return j.select(
        "line_uuid", "sku", "sold_at", "unit_price", "list_price", "list_updated_at",
        diff.alias("price_diff"), (diff == 0).alias("is_list_price"),
    )


def payment_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency, share and rank of each raw payment-type value, NULL included."""
    till_rows = read_incoming(spark, source_dir, "till_lines").where(F.col("bad_line").isNull())
    return value_counts(till_rows, "payment_type")
