"""One normalized store for tills, web shop and member register.

Deliveries of all three sources are loaded in the order in which they
arrived, many at a time (a wave).  Every table keeps what the merge of two
loads needs: receipt lines the file and line they came from, web orders the
fetch they were seen in, members the first and last register that names them.
So neither the order of deliveries nor a repeated one changes the result, and
a wave that stops leaves each table at its last version and can run again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.time import month_start
from storeledger.operators.keys import number_in_order
from storeledger.plans import members, products, till, web
from storeledger.plans.mart_versions import STORED_COLUMNS, changed_months, in_months
from storeledger.session import new_work_dir
from storeledger.sources.incoming import read_incoming
from storeledger.sources.warehouse import Warehouse
from storeledger.sources.web_api import flatten_order_lines, parse_responses

#: For each source, its table, the expression that names a row's batch, and the one that names it in a delivery.
BATCH_OF = {
    "till": ("till_lines", "export_file", "file_name"),
    "web": ("web_order_pages", "string(batch_id)", "string(batch_id)"),
    "members": ("member_snapshots", "string(snapshot_date)", "string(business_date)"),
}
#: References of the stored tables: child table, column, parent table, its key, and the count they go into.
REFERENCES = [
    ("receipts", "shop_code", "shops", "shop_code", "n_no_shop"),
    ("web_orders", "pickup_shop", "shops", "shop_code", "n_no_shop"),
    ("receipts", "card_no", "members", "card_no", "n_no_member"),
    ("web_orders", "card_no", "members", "card_no", "n_no_member"),
    ("receipt_lines", "sku", "products", "sku", "n_no_product"),
    ("web_order_lines", "sku", "products", "sku", "n_no_product"),
]
TABLES = ["shops", "products", "members", "receipts", "receipt_lines", "web_orders", "web_order_lines"]


@dataclass
class NormalizedStore:
    """The seven tables of the normalized store and the incoming tables that feed them."""

    spark: SparkSession
    source_dir: str
    wh: Warehouse

    def incoming(self, source: str, wave: DataFrame) -> DataFrame:
        """Rows of the wave's batches of one source, with the batch they belong to."""
        table, name, _ = BATCH_OF[source]
        batches = wave.where(F.col("source") == source).select("batch").distinct()
        return read_incoming(self.spark, self.source_dir, table).withColumn("batch", F.expr(name)).join(batches, "batch")

    def _stored(self, name: str) -> DataFrame | None:
        return self.wh.read("nds", name) if self.wh.exists("nds", name) else None

    def load_master_data(self) -> None:
        """Shops and products, which come whole."""
        self.wh.write(read_incoming(self.spark, self.source_dir, "shops"), "nds", "shops")
        self.wh.write(products.load_nds_products(self.spark, self.source_dir), "nds", "products")

    def load_till(self, wave: DataFrame, number: int) -> DataFrame:
        """Check the wave's till lines, merge the good ones, and bring the receipts up to date; returns counts per batch."""
        checked = till.classify(self.incoming("till", wave), self.wh.read("nds", "shops")).drop("_known_shop")
        self.wh.write_partitions(checked.withColumn("wave", F.lit(number)), "quality", "till_checked", ["wave"])
        checked = self.wh.read("quality", "till_checked").where(F.col("wave") == number)
        good = till.good_lines(checked, keep=("batch",))
        new = good.select(*STORED_COLUMNS, month_start(F.col("sold_at")).alias("sale_month"))
        stored = self._stored("receipt_lines")
        months = changed_months(stored, new)
        if months or stored is None:
            merged = till.dedupe_lines(new if stored is None else in_months(stored, months).unionByName(new))
            self.wh.write_partitions(merged, "nds", "receipt_lines", ["sale_month"], replaces=months)
            self.wh.write(till.receipts_from(self.wh.read("nds", "receipt_lines")), "nds", "receipts")
        rows = checked.dropDuplicates(["export_file", "line_no"]).groupBy("batch").agg(
            F.count("*").alias("rows_read"), F.count_if(F.col("side") == "bad").alias("rows_rejected")
        )
        written = good.groupBy("batch").agg(F.count_distinct("line_uuid").alias("rows_written"))
        return rows.join(written, "batch", "left").withColumn("source", F.lit("till"))

    def load_web(self, wave: DataFrame) -> DataFrame:
        """Take over each order's latest state and its lines; returns counts per batch."""
        parsed = parse_responses(self.incoming("web", wave))
        lines, stored = flatten_order_lines(parsed), self._stored("web_order_lines")
        seen = (lines if stored is None else stored.unionByName(lines)).dropDuplicates(["fetch_id", "order_seq", "line_seq"])
        # An order that stays as it was is found again among the stored lines.
        latest = web.latest_orders(web.order_states(seen))
        self.wh.write(latest, "nds", "web_orders")
        kept = self.wh.read("nds", "web_orders").select("fetch_id", "order_seq")
        self.wh.write(seen.join(kept, ["fetch_id", "order_seq"], "left_semi").select(lines.columns), "nds", "web_order_lines")
        rows = parsed.groupBy("batch_id").agg(F.count("*").alias("rows_read"), F.count("reject_reason").alias("rows_rejected"))
        return rows.select(
            F.col("batch_id").cast("string").alias("batch"), "rows_read", "rows_rejected",
            (F.col("rows_read") - F.col("rows_rejected")).alias("rows_written"), F.lit("web").alias("source"),
        )

    def load_members(self, wave: DataFrame) -> DataFrame:
        """Merge the wave's registers into the member table; returns counts per batch."""
        snapshots, stored = self.incoming("members", wave), self._stored("members")
        new = members.member_table_from(snapshots.drop("batch"))
        self.wh.write(new if stored is None else members.merge_members(stored.unionByName(new)), "nds", "members")
        return snapshots.groupBy("batch").agg(F.count("*").alias("rows_read"), F.count_distinct("card_no").alias("rows_written")).withColumns(
            {"rows_rejected": F.lit(0).cast("bigint"), "source": F.lit("members")}
        )

    def load(self, wave: DataFrame, number: int) -> None:
        """Load the batches (``source``, ``batch``) of one wave and log each one's rows; loading a wave again changes nothing."""
        counts = [self.load_till(wave, number), self.load_web(wave), self.load_members(wave)]
        log = reduce(DataFrame.unionByName, counts).select(
            "source", "batch", "rows_read", F.coalesce("rows_written", F.lit(0)).alias("rows_written"), "rows_rejected", F.lit(number).alias("wave")
        )
        self.wh.write_partitions(log, "meta", "batch_log", ["wave"])

    def missing_parents(self) -> DataFrame:
        """Rows of each table, and how many of its references name no parent."""
        counts = {}
        for child, column, parent, key, name in REFERENCES:
            # Each value is looked up once, however many rows have it.
            values = self.wh.read("nds", child).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
            keys = self.wh.read("nds", parent).select(F.col(key).alias("_value")).distinct()
            lost = values.join(keys, "_value", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(name))
            counts.setdefault(child, []).append(lost)
        names = ["n_no_shop", "n_no_member", "n_no_product"]
        rows = []
        for table in TABLES:
            row = self.wh.read("nds", table).agg(F.count("*").alias("n_rows"))
            for lost in counts.get(table, []):
                row = row.join(F.broadcast(lost))  # one row beside one row
            rows.append(row.select(
                F.lit(table).alias("table_name"), "n_rows", *[(F.col(n) if n in row.columns else F.lit(None)).cast("bigint").alias(n) for n in names]
            ))
        return reduce(DataFrame.unionByName, rows)


def batches_in_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """``source``, ``batch`` and ``position`` of every delivery by arrival, then of data that no delivery names."""
    arrivals = read_incoming(spark, source_dir, "batch_arrivals")
    parts = []
    for source, (table, name, delivered_as) in BATCH_OF.items():
        delivered = arrivals.where(F.col("source") == source).select("source", F.expr(delivered_as).alias("batch"), "arrived_at", "arrival_id")
        held = read_incoming(spark, source_dir, table).select(F.lit(source).alias("source"), F.expr(name).alias("batch")).distinct()
        parts += [delivered, held.join(delivered, "batch", "left_anti")]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    order = [F.col("arrived_at").asc_nulls_last(), F.col("arrival_id").asc_nulls_last(), F.col("source"), F.col("batch")]
    return number_in_order(every, order, "position")


def in_waves(batches: DataFrame, batches_per_wave: int | None = None) -> DataFrame:
    """Batches with the number of the wave that loads them.

    Each wave reads the incoming and the stored tables, so waves of a fixed
    size cost the square of the batches; by default one wave takes them all.
    """
    return batches.withColumn("wave", F.lit(0) if batches_per_wave is None else F.floor((F.col("position") - 1) / batches_per_wave).cast("int"))


def load_normalized_store(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, batches_per_wave: int | None = None
) -> DataFrame:
    """Load every delivery of tills, web shop and member register, and count references without a parent."""
    store = NormalizedStore(spark, source_dir, Warehouse(spark, warehouse_dir or new_work_dir(spark, "normalized-store")))
    store.load_master_data()
    placed = in_waves(batches_in_order(spark, source_dir), batches_per_wave).checkpoint()
    last = placed.agg(F.coalesce(F.max("wave"), F.lit(0))).first()[0]
    for number in range(last + 1):
        store.load(placed.where(F.col("wave") == number).select("source", "batch"), number)
    return store.missing_parents()
