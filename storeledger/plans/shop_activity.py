"""Shop activity over any period, answered from one stored summary per shop and day.

A summary holds the number of receipts, a theta sketch of their loyalty cards
and a KLL sketch of their totals.  Summaries merge, so a period's figures
never need the receipts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.time import month_start
from storeledger.plans import till
from storeledger.session import new_work_dir
from storeledger.sources.warehouse import Warehouse

#: Base-2 logarithm of the hashes kept per card sketch: exact below 16,384 cards, a standard error of 0.8 % above.
CARD_HASHES = 14
#: Size of a totals sketch: ranks are off by about 0.4 % at most.
TOTALS_SIZE = 800
ROLLING_DAYS = 90


def summarise(receipts: DataFrame) -> DataFrame:
    """One summary per shop_code and day of ``receipts`` (shop_code, sold_at, card_no, receipt_total)."""
    return receipts.groupBy("shop_code", F.to_date("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.theta_sketch_agg("card_no", CARD_HASHES).alias("cards"),
        F.kll_sketch_agg_double(F.col("receipt_total").cast("double"), TOTALS_SIZE).alias("totals"),
    )


def merges() -> dict[str, Column]:
    """The aggregates that merge summaries into one."""
    return {
        "n_receipts": F.sum("n_receipts"), "cards": F.theta_union_agg("cards", CARD_HASHES),
        "totals": F.kll_merge_agg_double("totals", TOTALS_SIZE),
    }


def merge(summaries: DataFrame, *by: str) -> DataFrame:
    """One summary per group."""
    return summaries.groupBy(*by).agg(*[m.alias(name) for name, m in merges().items()])


def figures(summaries: DataFrame, *by: str) -> DataFrame:
    """n_receipts, n_cards (estimated) and median_total of summaries with receipts."""
    return summaries.where("n_receipts > 0").select(
        *by, F.col("n_receipts").cast("bigint").alias("n_receipts"), F.theta_sketch_estimate("cards").cast("double").alias("n_cards"),
        F.kll_sketch_get_quantile_double("totals", F.lit(0.5)).alias("median_total"),
    )


def add_receipts(wh: Warehouse, receipts: DataFrame, load_id: int) -> None:
    """Merge new receipts into the stored summaries of their days; other months keep their files.

    A load that is run again with the same id counts its receipts once.
    """
    version, new = f"load-{load_id:08d}", summarise(receipts).withColumn("month", month_start(F.col("day")))
    base = wh.base("marts", "shop_days", version)
    if base is not None:
        months = [r[0] for r in receipts.select(month_start(F.col("sold_at"))).distinct().collect()]
        new = wh.read("marts", "shop_days", version=base).where(F.col("month").isin(months)).unionByName(new)
        new = merge(new, "shop_code", "day", "month")
    wh.write_partitions(new, "marts", "shop_days", ["month"], version)


def rolling_activity(summaries: DataFrame, n_days: int = ROLLING_DAYS) -> DataFrame:
    """Figures per shop and day over the ``n_days`` days that end with it.

    The calendar is cut into blocks of ``n_days``.  A period then is the end
    of one block and the start of the next, so each day merges two running
    summaries instead of ``n_days`` single ones.
    """
    first, last = (summaries.select(f("day")).scalar() for f in (F.min, F.max))
    calendar = summaries.select("shop_code").distinct().select(
        "shop_code", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("day"), first.alias("first")
    )
    number = F.datediff("day", "first")
    days = calendar.select("shop_code", "day", F.floor(number / n_days).alias("block"), (number % n_days).alias("place"))
    days = days.join(summaries.drop("month"), ["shop_code", "day"], "left")
    block = Window.partitionBy("shop_code", "block")

    def running(order: Column) -> DataFrame:
        span = block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return days.select("shop_code", "day", "place", *[m.over(span).alias(name) for name, m in merges().items()])

    starts = running(F.col("day").asc()).drop("place")
    ends = running(F.col("day").desc()).where("place > 0").drop("place").withColumn("day", F.date_add("day", n_days - 1))
    both = starts.unionByName(ends.where(F.col("day") <= last)).where("n_receipts > 0")
    return figures(merge(both, "shop_code", "day"), "shop_code", "day")


def rolling_shop_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary per shop and day, and report receipts, active cards and median receipt over 90 days."""
    wh = Warehouse(spark, new_work_dir(spark, "shop-activity"))
    add_receipts(wh, till.nds_receipts(spark, source_dir), 1)
    return rolling_activity(wh.read("marts", "shop_days"))
