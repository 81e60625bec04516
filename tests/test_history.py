"""Type-2 history and row digests: laws that hold whatever the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from storeledger.plans import members

D = dt.date


def _states(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date date, card_no string, tier string, city string, email string")


def test_periods_never_overlap(spark, odd_dir):
    h = members.load_member_history(spark, odd_dir)
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.card_no") == F.col("b.card_no")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.col("b.valid_from") < F.col("a.valid_to")))
    assert overlap.count() == 0


def test_row_hash_separates_null_empty_and_boundaries(spark):
    from storeledger.functions.digest import row_digest

    df = spark.createDataFrame([("ab", None), ("a", "b"), ("", None), (None, None), ("ab", None)], "x string, y string")
    digests = [r.d for r in df.select(row_digest(F.col("x"), F.col("y")).alias("d")).collect()]
    assert digests[0] == digests[4]
    assert len(set(digests)) == 4
    assert all(len(d) == 64 and d == d.lower() for d in digests)


def test_member_row_hash_is_one_to_one_with_tracked_tuples(spark, odd_dir):
    hashed = members.member_row_hash(spark, odd_dir)
    tracked = members.tracked_values(spark.read.parquet(f"{odd_dir}/member_snapshots.parquet"))
    n_tuples = tracked.select(*members.TRACKED).distinct().count()
    assert hashed.select("row_hash").distinct().count() == n_tuples
    assert hashed.count() == tracked.count()
