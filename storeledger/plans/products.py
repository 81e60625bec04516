"""Product master data: the NDS product table, product keys and the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.text import collapse_spaces
from storeledger.operators.keys import assign_keys
from storeledger.sources.incoming import read_incoming

NDS_PRODUCT_COLUMNS = [
    "sku", "product_name", "category", "subcategory", "brand", "pack_size", "sold_by_weight",
    "list_price", "vat_rate", "is_active", "updated_at", "n_versions",
]
DIM_PRODUCT_COLUMNS = [
    "sku", "product_sk", "product_name", "category", "subcategory", "brand", "pack_size",
    "sold_by_weight", "list_price", "vat_rate", "is_active",
]
UNKNOWN = "UNKNOWN"


def nds_products_from(catalog: DataFrame) -> DataFrame:
    """The latest version of each sku, one row per sku (type 1).

    Exact re-sent rows count once.  The latest version has the greatest
    updated_at, then list_price, then product_name (binary); the remaining
    columns only make the choice total.  Applying the feed in any split by
    updated_at, or twice, gives the same table.
    """
    versions = catalog.distinct()
    order = F.struct("updated_at", "list_price", "product_name", *[c for c in catalog.columns if c not in ("updated_at", "list_price", "product_name")])
    latest = versions.groupBy("sku").agg(
        F.max_by(F.struct(*catalog.columns), order).alias("v"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
    )
    return latest.select(
        "sku",
        collapse_spaces(F.col("v.product_name")).alias("product_name"),
        *[F.col(f"v.{c}").alias(c) for c in ("category", "subcategory", "brand", "pack_size", "sold_by_weight")],
        F.col("v.list_price").cast("decimal(18,2)").alias("list_price"),
        F.col("v.vat_rate").cast("decimal(4,2)").alias("vat_rate"),
        F.col("v.is_active").alias("is_active"),
        F.col("v.updated_at").alias("updated_at"),
        "n_versions",
    )


def upsert_products(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Type-1 upsert of a catalogue feed into a stored NDS product table.

    The stored table keeps its version count; a sku whose incoming latest
    version is newer (greatest updated_at, list_price, product_name) is
    overwritten.  Re-applying a feed changes nothing.
    """
    incoming = nds_products_from(feed)
    both = stored.withColumn("_src", F.lit(0)).unionByName(incoming.withColumn("_src", F.lit(1)))
    order = F.struct("updated_at", "list_price", "product_name", "_src")
    picked = both.groupBy("sku").agg(F.max_by(F.struct(*[c for c in NDS_PRODUCT_COLUMNS if c != "sku"]), order).alias("v"))
    return picked.select("sku", *[F.col(f"v.{c}").alias(c) for c in NDS_PRODUCT_COLUMNS if c != "sku"])


def dim_product_from(nds_products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Type-1 product dimension with surrogate keys and the unknown member -1.

    Existing keys are kept; new skus are numbered from the maximum plus
    one in sku order.
    """
    current = existing.where(F.col("product_sk") >= 0) if existing is not None else None
    keys = assign_keys(nds_products, ["sku"], "product_sk", current).drop("is_new")
    dim = nds_products.join(keys, "sku").select(*DIM_PRODUCT_COLUMNS)
    unknown = dim.sparkSession.createDataFrame([(UNKNOWN, -1)], "sku string, product_sk bigint")
    return dim.unionByName(unknown, allowMissingColumns=True).select(*DIM_PRODUCT_COLUMNS)


def with_category(lines: DataFrame, nds_products: DataFrame) -> DataFrame:
    """Adds the product category by sku, 'UNKNOWN' when the sku has no catalogue row."""
    cat = nds_products.select("sku", F.col("category").alias("_category"))
    return lines.join(cat, "sku", "left").withColumn("category", F.coalesce("_category", F.lit(UNKNOWN))).drop("_category")


# ---------------------------------------------------------------------------
# Jobs over a source folder.


def load_nds_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the catalogue feed into the normalized product table."""
    return nds_products_from(read_incoming(spark, source_dir, "product_catalog"))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension from the normalized product table."""
    return dim_product_from(load_nds_products(spark, source_dir))


def assign_product_keys_from(catalog: DataFrame, existing: DataFrame | None) -> DataFrame:
    """sku, product_sk and is_new for every distinct sku of a catalogue feed."""
    return assign_keys(catalog, ["sku"], "product_sk", existing).select("sku", "product_sk", "is_new")
