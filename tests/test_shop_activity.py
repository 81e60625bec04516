"""Figures from stored daily summaries against exact ones from the receipts."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import defaultdict

import pytest

from storeledger.plans import shop_activity, till
from storeledger.session import new_work_dir
from storeledger.sources.warehouse import Warehouse


def _check(receipts, activity, n_days: int) -> None:
    """Every shop and day has its receipts counted, its cards within 5 % and its median within 2 % of the ranks."""
    by_shop = defaultdict(list)
    for r in receipts:
        by_shop[r.shop_code].append((r.sold_at.date(), r.card_no, float(r.receipt_total)))
    first, last = min(r.sold_at for r in receipts).date(), max(r.sold_at for r in receipts).date()
    got = {(r.shop_code, r.day): r for r in activity}
    assert len(got) == len(activity)
    expected = 0
    for shop, rows in by_shop.items():
        for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
            period = [r for r in rows if day - dt.timedelta(days=n_days) < r[0] <= day]
            if not period:
                continue
            expected += 1
            row, n = got[shop, day], len(period)
            assert row.n_receipts == n
            cards = len({c for _, c, _ in period if c is not None})
            assert abs(row.n_cards - cards) <= 0.05 * cards
            totals = sorted(t for *_, t in period)
            low, high = bisect.bisect_left(totals, row.median_total), bisect.bisect_right(totals, row.median_total)
            assert low < high and low <= 0.52 * n and n - high <= 0.52 * n
    assert len(got) == expected


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_rolling_activity_of_stored_receipts(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    _check(till.nds_receipts(spark, source).collect(), shop_activity.rolling_shop_activity(spark, source).collect(), 90)


def test_loads_merge_and_count_once(spark):
    # Made-up receipts: one shop with many cards, one that is mostly closed.
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 20, 9)
    rows = [("A", start + dt.timedelta(days=draw.randint(0, 24)), draw.choice([None, *range(25_000)]), draw.randint(-500, 90_000) / 100) for _ in range(60_000)]
    rows += [("B", start + dt.timedelta(days=d), None, 5.0) for d in (3, 3, 21)]
    receipts = spark.createDataFrame(rows, "shop_code string, sold_at timestamp_ntz, card_no long, receipt_total double")
    wh = Warehouse(spark, new_work_dir(spark, "activity-test"))
    early = receipts.where("card_no % 2 = 0 or card_no is null")
    shop_activity.add_receipts(wh, early, 1)
    for _ in range(2):
        shop_activity.add_receipts(wh, receipts.where("card_no % 2 = 1"), 2)
    _check(receipts.collect(), shop_activity.rolling_activity(wh.read("marts", "shop_days"), 7).collect(), 7)
