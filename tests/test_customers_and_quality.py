"""Products bought together on hand-made receipts, and stored quality results per batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeledger.plans import customers, members, quality_results, till
from storeledger.session import new_work_dir
from storeledger.sources.warehouse import Warehouse


def test_pairs_meet_the_support_of_all_receipts(spark):
    # Made-up receipts: a and b together on 3 of 4, c with each of them once.
    rows = [(r, s) for r, skus in enumerate(["ab", "ab", "abc", "d"]) for s in skus]
    pairs = customers.pairs_in_baskets(spark.createDataFrame(rows, "receipt_id int, sku string"), min_support=0.5)
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 3, 3, 3, 1.0, 1.0, 4 / 3)]


def test_equal_values_share_a_score(spark):
    cards = spark.createDataFrame([(i, v) for i, v in enumerate([1, 1, 1, 2, 5, None])], "card_no int, v int")
    scored = customers.with_score(cards, "v", "score", F.lit(6)).orderBy("card_no").collect()
    assert [r.score for r in scored] == [1, 1, 1, 3, 4, 1]


def test_members_do_not_depend_on_snapshot_order(spark, odd_dir):
    snapshots = members._snapshots(spark, odd_dir)
    at_once = members.member_table_from(snapshots)
    dates = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).collect()]
    late, early = (members.member_table_from(snapshots.where(F.col("snapshot_date").isin(d))) for d in (dates[::2], dates[1::2]))
    merged = members.merge_members(late.unionByName(early).unionByName(late))
    assert sorted(map(str, merged.collect())) == sorted(map(str, at_once.collect()))


def test_batch_results_add_up_and_are_replaced(spark, odd_dir):
    wh = Warehouse(spark, new_work_dir(spark, "quality-test"))
    results = quality_results.check_batches(spark, odd_dir).persist()
    quality_results.store_results(wh, results, 1)
    quality_results.store_results(wh, results, 1)
    one_batch = results.where(F.col("table_name") == "member_snapshots").withColumn("n_failed", F.lit(0).cast("bigint"))
    current = quality_results.current_results(wh)
    assert sorted(map(str, current.collect())) == sorted(map(str, results.collect()))

    def totals(df):
        return {(r.table_name, r.rule): (r.c, r.f) for r in df.groupBy("table_name", "rule").agg(F.sum("n_checked").alias("c"), F.sum("n_failed").alias("f")).collect()}

    whole = totals(till.quality_gate(spark, odd_dir)) | totals(members.member_quality_checks(spark, odd_dir))
    assert {k: v for k, v in totals(current).items() if k[0] != "web_order_pages"} == whole
    quality_results.store_results(wh, one_batch, 2)
    again = totals(quality_results.current_results(wh))
    assert all(f == 0 for (t, _), (_, f) in again.items() if t == "member_snapshots")
    assert again[("till_lines", "parsed")] == whole[("till_lines", "parsed")]
