"""Exact duplicate removal that sets aside very frequent texts before the shuffle.

Texts are compared by SHA-256.  A Misra-Gries pass (Spark's ``freqItems``)
lists every digest that may hold more than ``SUPPORT`` of the rows; these
are counted exactly, and the few winners are broadcast, so their copies are
settled where they lie.  All other digests are shuffled and settled per
digest, and none of those groups is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.corpus import table
from storeledger.session import checkpoint_root

#: A digest on more than this share of the rows counts as frequent: at most 5,000 do.
SUPPORT = 0.0002


def _frequent(digests: DataFrame) -> DataFrame:
    """``digest``, ``keep_id``, ``keep_row`` and ``group_size`` of the frequent digests, counted exactly."""
    candidates = digests.freqItems(["digest"], SUPPORT).select(F.explode("digest_freqItems").alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("digest", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size")
        .checkpoint()
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Of equal texts the row with the largest ``doc_id`` is kept (a null id
    comes first); of rows that repeat an id and a text, one.  A null text
    equals an empty one.  Other columns play no part.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select(
        "doc_id",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    frequent = F.broadcast(_frequent(digests))
    settled = digests.join(frequent, "digest")
    group = Window.partitionBy("digest")
    last = F.max(F.struct("doc_id", "row")).over(group)
    shuffled = (
        digests.join(frequent, "digest", "left_anti")
        .select("*", last.alias("last"), F.count("*").over(group).alias("group_size"))
        .select("digest", "doc_id", "row", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size")
    )
    return settled.select(shuffled.columns).union(shuffled).select(
        "doc_id", "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept; the row is chosen as in ``mark_copies``."""
    checkpoint_root(docs.sparkSession)
    columns = docs.columns
    hashed = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    digests = hashed.select("doc_id", F.col("_digest").alias("digest"), F.lit(0).alias("row"))
    frequent = _frequent(digests).select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep"))
    latest = Window.partitionBy("_digest").orderBy(F.desc("doc_id"))
    return (
        hashed.join(F.broadcast(frequent), "_digest", "left")
        .where(F.col("_keep").isNull() | (F.col("doc_id") == F.col("_keep")))
        .withColumn("_nth", F.row_number().over(latest))
        .where("_nth = 1")
        .select(columns)
    )


def copy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every document."""
    return mark_copies(table(spark, source_dir, "documents"))
