"""What customers buy together, how valuable each loyalty card is, and growth of comparable shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.time import month_start
from storeledger.operators.quantiles import value_positions
from storeledger.operators.sql import run_sql
from storeledger.plans import members, till, web
from storeledger.session import new_work_dir
from storeledger.sources.incoming import read_incoming
from storeledger.sources.warehouse import Warehouse

#: Products are reported as bought together from this share of all receipts on.
MIN_SUPPORT = 0.001

#: Revenue of shops open in a month and in the same month a year before, by shop format.
LIKE_FOR_LIKE = """
WITH monthly AS (
  SELECT shop_code, CAST(date_trunc('MONTH', sold_at) AS DATE) AS month, sum(line_total) AS revenue
  FROM receipt_lines GROUP BY ALL
), span AS (
  SELECT add_months(min(month), 12) AS first, max(month) AS last FROM monthly
), months AS (
  SELECT CASE WHEN first <= last THEN sequence(first, last, INTERVAL 1 MONTH) END AS months FROM span
), open_shops AS (
  SELECT format, shop_code, opened_on, closed_on, explode((SELECT months FROM months)) AS sale_month FROM shops
), comparable AS (
  SELECT format, shop_code, sale_month, add_months(sale_month, -12) AS earlier FROM open_shops
  WHERE opened_on <= add_months(sale_month, -12) AND (closed_on IS NULL OR closed_on > last_day(sale_month))
), totals AS (
  SELECT c.format, c.sale_month, count(*) AS n_shops,
         CAST(coalesce(sum(now.revenue), 0) AS DECIMAL(28,2)) AS revenue,
         CAST(coalesce(sum(before.revenue), 0) AS DECIMAL(28,2)) AS prev_year_revenue
  FROM comparable c
  LEFT JOIN monthly now ON now.shop_code = c.shop_code AND now.month = c.sale_month
  LEFT JOIN monthly before ON before.shop_code = c.shop_code AND before.month = c.earlier
  GROUP BY c.format, c.sale_month
)
SELECT *, CASE WHEN prev_year_revenue <> 0
               THEN CAST(revenue - prev_year_revenue AS DOUBLE) / CAST(prev_year_revenue AS DOUBLE) END AS growth
FROM totals
"""


def pairs_in_baskets(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Pairs of skus that share at least ``min_support`` of all receipts, with confidence and lift.

    ``baskets`` holds distinct (receipt_id, sku) rows and is read three
    times, so it should be a stored table.  A pair is never more frequent
    than its rarer sku: rare skus are left out before pairs are formed, which
    bounds the pairs of even the largest receipt.
    """
    n = baskets.select(F.count_distinct("receipt_id")).scalar()
    enough = F.lit(round(1 / min_support))
    counts = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n_sku")).where(F.col("n_sku") * enough >= n)
    frequent = (
        baskets.join(counts.select("sku"), "sku").groupBy("receipt_id")
        .agg(F.array_sort(F.collect_list("sku")).alias("skus")).where(F.size("skus") > 1)
    )
    pairs = (
        frequent.select("skus", F.posexplode("skus").alias("i", "sku_a"))
        .select("sku_a", F.explode(F.slice("skus", F.col("i") + 2, F.size("skus"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") * enough >= n)
    )
    both = F.col("n_both").cast("double")
    return (
        pairs.join(counts.select(F.col("sku").alias("sku_a"), F.col("n_sku").alias("n_a")), "sku_a")
        .join(counts.select(F.col("sku").alias("sku_b"), F.col("n_sku").alias("n_b")), "sku_b")
        .select(
            "sku_a", "sku_b", "n_a", "n_b", "n_both",
            (both / F.col("n_a")).alias("confidence_ab"), (both / F.col("n_b")).alias("confidence_ba"),
            (both * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def with_score(cards: DataFrame, value: str, name: str, n: F.Column) -> DataFrame:
    """Adds ``name``: 1 to 5 by the share of the ``n`` cards with a smaller ``value``; equal values share a score."""
    below = value_positions(cards, [], value).select(value, F.col("_lo").alias("_below"))
    return cards.join(below, value, "left").withColumn(
        name, (1 + F.floor(5 * F.coalesce("_below", F.lit(0)) / n)).cast("int")
    ).drop("_below")


def retention_cells(purchases: DataFrame) -> DataFrame:
    """(cohort_month, month, n_active, revenue): cards by month of first purchase that bought again in a month.

    ``purchases`` has card_no, sale_ts and amount.  They are summed per card
    and month first, so a card's history is at most one row a month.
    """
    monthly = purchases.groupBy("card_no", month_start(F.col("sale_ts")).alias("month")).agg(F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("card_no"))
    return monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("amount").alias("revenue")
    )


def retention(cells: DataFrame) -> DataFrame:
    """``cells`` filled up to the latest month of all, as shares of each cohort's cards.

    There is at most one cell per pair of months, so ``cells`` is small; it is
    read three times and should be a stored table.
    """
    latest = cells.agg(F.max("month").alias("latest"))
    cohorts = cells.where("month = cohort_month").select("cohort_month", F.col("n_active").alias("n_cards"))
    grid = cohorts.join(F.broadcast(latest)).select(
        "cohort_month", "n_cards", F.posexplode(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month")
    )
    active = F.coalesce("n_active", F.lit(0)).cast("bigint")
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_since", "n_cards", active.alias("n_active"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"), (active / F.col("n_cards")).alias("retention"),
    )


# ---------------------------------------------------------------------------
# Jobs over a source folder.


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that share receipts more often than chance, for shelf placement and joint promotions."""
    wh = Warehouse(spark, new_work_dir(spark, "baskets"))
    sold = till.sales_lines(spark, source_dir).where((F.col("quantity") > 0) & F.col("receipt_id").isNotNull())
    wh.write(sold.select("receipt_id", "sku").distinct(), "marts", "baskets")
    return pairs_in_baskets(wh.read("marts", "baskets"))


def like_for_like_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year revenue growth per shop format, over shops open throughout both months."""
    tables = {"receipt_lines": till.sales_lines(spark, source_dir), "shops": read_incoming(spark, source_dir, "shops")}
    return run_sql(spark, LIKE_FOR_LIKE, tables)


def member_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loyalty card scored by how recently, how often and for how much it bought in shops and online."""
    wh = Warehouse(spark, new_work_dir(spark, "member-value"))
    bought = web.kept_sales(web.sales_by_channel(spark, source_dir)).where(F.col("card_no").isNotNull())
    cards = bought.groupBy("card_no").agg(
        F.to_date(F.max("sale_ts")).alias("last_purchase"),
        F.count_distinct("channel", "receipt_id").alias("n_orders"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )
    tiers = members.load_nds_members(spark, source_dir).select("card_no", "tier")
    wh.write(cards.join(tiers, "card_no", "left"), "marts", "member_value")
    scored = stored = wh.read("marts", "member_value")
    n = stored.select(F.count(F.lit(1))).scalar()
    for value, name in (("last_purchase", "recency_score"), ("n_orders", "frequency_score"), ("revenue", "revenue_score")):
        scored = with_score(scored, value, name, n)
    return scored.select(
        "card_no", "tier", "last_purchase", "n_orders", "revenue", "recency_score", "frequency_score", "revenue_score"
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loyalty cards that buy again in each month after their first purchase, in shops and online."""
    wh = Warehouse(spark, new_work_dir(spark, "cohorts"))
    bought = web.kept_sales(web.sales_by_channel(spark, source_dir)).where("card_no is not null and sale_ts is not null and quantity > 0")
    wh.write(retention_cells(bought), "marts", "card_cohorts")
    return retention(wh.read("marts", "card_cohorts"))
