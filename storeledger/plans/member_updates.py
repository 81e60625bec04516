"""The stored member dimension, kept current as register snapshots arrive after the sales they describe."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.time import month_start
from storeledger.operators.history import apply_snapshot
from storeledger.plans import members, till
from storeledger.session import new_work_dir
from storeledger.sources.incoming import read_incoming
from storeledger.sources.warehouse import Warehouse

#: A register is delivered this many days after its snapshot date.
ARRIVAL_DAYS = 30
UNKNOWN_KEY = -1
FACT_COLUMNS = ["line_uuid", "card_no", "sale_date", "line_total", "member_sk", "sale_month"]
HISTORY_COLUMNS = ["card_no", "valid_from", "valid_to", "is_current", *members.TRACKED]


class OldSnapshot(ValueError):
    """Raised for a snapshot older than the newest one applied."""


@dataclass
class MemberDimension:
    """The type-2 member dimension of a warehouse.

    Every snapshot writes a new version of the table to its own folder and
    is recorded afterwards, so a stopped update leaves the last version and
    its surrogate keys untouched.
    """

    wh: Warehouse

    def newest(self) -> dt.date | None:
        """Date of the newest snapshot applied."""
        if not self.wh.exists("meta", "member_snapshots"):
            return None
        return self.wh.read("meta", "member_snapshots").agg(F.max("snapshot_date")).first()[0]

    def read(self) -> DataFrame | None:
        """The current version of the table; None before the first snapshot."""
        newest = self.newest()
        return None if newest is None else self.wh.read("dds", f"dim_member_versions/{newest}")

    def apply(self, snapshot: DataFrame, date: dt.date) -> bool:
        """Apply the register rows of one date; False when it is the newest one already applied."""
        newest = self.newest()
        if newest is not None and date < newest:
            raise OldSnapshot(f"snapshot {date} is older than {newest}, the newest one applied")
        if date == newest:
            return False
        stored = self.read()
        if stored is None:
            history = members.member_history_from(snapshot)
        else:
            versions = stored.where(F.col("member_sk") >= 0).select(HISTORY_COLUMNS)
            history = apply_snapshot(versions, members.member_states(snapshot), "card_no", members.TRACKED, date.isoformat())
        self.wh.write(members.dim_member_from(history, stored), "dds", f"dim_member_versions/{date}")
        applied = snapshot.sparkSession.createDataFrame([(date,)], "snapshot_date date")
        applied.write.mode("append").parquet(self.wh.path("meta", "member_snapshots"))
        return True


def _versions(lines: DataFrame, dim: DataFrame | None, suffix: str) -> DataFrame:
    """Add key, tier and start of the member version on each line's sale date, named with ``suffix``."""
    names = {"member_sk": "bigint", "tier": "string", "valid_from": "date"}
    if dim is None:
        return lines.withColumns({f"{c}_{suffix}": F.lit(None).cast(t) for c, t in names.items()})
    known = dim.where(F.col("member_sk") >= 0).select("card_no", "valid_to", *names)
    found = members.version_at(lines, known, "sale_date")
    return found.select(*lines.columns, *[F.col(f"h_{c}").alias(f"{c}_{suffix}") for c in names])


def _months(first: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months that hold a day from ``first`` to before ``end``."""
    last = end - dt.timedelta(days=1)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def load_sales(wh: Warehouse, lines: DataFrame, dim: DataFrame | None) -> None:
    """Add sales lines with the member keys known today; lines stored before are left out."""
    if wh.exists("dds", "fact_member_sales"):
        lines = lines.join(wh.read("dds", "fact_member_sales").select("sale_month", "line_uuid"), ["sale_month", "line_uuid"], "left_anti")
    keyed = _versions(lines, dim, "now").withColumn("member_sk", F.coalesce("member_sk_now", F.lit(UNKNOWN_KEY)).cast("bigint"))
    wh.append(keyed.select(FACT_COLUMNS), "dds", "fact_member_sales", ["sale_month"])


def correct_sales(wh: Warehouse, before: DataFrame | None, after: DataFrame, date: dt.date, end: dt.date) -> DataFrame:
    """Give stored lines sold from ``date`` on their new member version; returns the changed lines.

    A snapshot changes no version before its date, so only the months from
    ``date`` to ``end`` are read and written.
    """
    months = F.col("sale_month").isin(_months(date, end))
    stored = wh.read("dds", "fact_member_sales").where(months).select(FACT_COLUMNS)
    checked = _versions(_versions(stored, before, "before"), after, "after")
    wh.write(checked, "dds", f"_member_check/{date}")
    checked = wh.read("dds", f"_member_check/{date}")
    new_key = F.coalesce("member_sk_after", F.lit(UNKNOWN_KEY)).cast("bigint")
    wh.write_partitions(checked.withColumn("member_sk", new_key).select(FACT_COLUMNS), "dds", "fact_member_sales", ["sale_month"])
    return checked.where(~F.col("member_sk_before").eqNullSafe(F.col("member_sk_after"))).select(
        F.lit(date).alias("snapshot_date"), "line_uuid", "card_no",
        "tier_before", "valid_from_before", "tier_after", "valid_from_after",
    )


def apply_member_snapshots(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Apply each register when it arrives and list the sales lines whose member version it corrects.

    Sales are loaded daily and registers arrive ``ARRIVAL_DAYS`` later, so
    lines sold in between were stored with an outdated version.
    """
    wh = Warehouse(spark, warehouse_dir or new_work_dir(spark, "warehouse"))
    dimension = MemberDimension(wh)
    snapshots = read_incoming(spark, source_dir, "member_snapshots")
    carded = till.sales_lines(spark, source_dir).where("card_no is not null").withColumn("sale_date", F.to_date("sold_at"))
    wh.write(carded.select("line_uuid", "card_no", "sale_date", "line_total", month_start(F.col("sale_date")).alias("sale_month")), "nds", "carded_lines")
    lines, loaded, corrected = wh.read("nds", "carded_lines"), None, []
    # One date per delivered register.
    for (date,) in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        arrival = date + dt.timedelta(days=ARRIVAL_DAYS)
        sold = F.col("sale_date") < F.lit(arrival)
        before = dimension.read()
        load_sales(wh, lines.where(sold if loaded is None else sold & (F.col("sale_date") >= F.lit(loaded))), before)
        dimension.apply(snapshots.where(F.col("snapshot_date") == F.lit(date)), date)
        corrected.append(correct_sales(wh, before, dimension.read(), date, arrival))
        loaded = arrival
    load_sales(wh, lines if loaded is None else lines.where(F.col("sale_date") >= F.lit(loaded)), dimension.read())
    if not corrected:
        return spark.createDataFrame([], "snapshot_date date, line_uuid string, card_no string, tier_before string, "
                                         "valid_from_before date, tier_after string, valid_from_after date")
    return reduce(DataFrame.unionByName, corrected)
