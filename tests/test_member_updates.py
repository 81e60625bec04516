"""Registers that arrive late correct the member versions of sales already loaded."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger.plans import member_updates, members
from storeledger.session import new_work_dir
from storeledger.sources.incoming import read_incoming
from storeledger.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_late_registers_end_equal_to_the_full_history(spark, request, folder):
    source = request.getfixturevalue(folder)
    root = new_work_dir(spark, "test-members")
    fixes = member_updates.apply_member_snapshots(spark, source, root).toPandas()
    dimension = member_updates.MemberDimension(Warehouse(spark, root))
    dim = dimension.read()
    history = members.load_member_history(spark, source)
    assert _rows(dim.where("member_sk >= 0").select(history.columns)) == _rows(history)

    fact = Warehouse(spark, root).read("dds", "fact_member_sales").join(dim.select("member_sk", "tier", "valid_from"), "member_sk")
    at_sale = members.member_tier_at_sale(spark, source)
    got = fact.select("line_uuid", "tier", F.col("valid_from").isNotNull().alias("resolved"))
    assert _rows(got) == _rows(at_sale.select("line_uuid", "tier", "resolved"))

    # The same corrections, line by line, from the histories before and after each register.
    snaps = read_incoming(spark, source, "member_snapshots")
    dates = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    sales = at_sale.select("line_uuid", "card_no", "sale_date").collect()
    want, old = set(), {}
    for date in dates:
        new = {}
        for v in members.member_history_from(snaps.where(F.col("snapshot_date") <= F.lit(date))).collect():
            new.setdefault(v.card_no, []).append(v)
        for s in sales:
            if date <= s.sale_date < date + dt.timedelta(days=30):
                a, b = ([v for v in h.get(s.card_no, []) if v.valid_from <= s.sale_date < v.valid_to] for h in (old, new))
                if [v.valid_from for v in a] != [v.valid_from for v in b]:
                    want.add((date, s.line_uuid, a[0].tier if a else None, b[0].tier if b else None))
        old = new
    assert want == {(r.snapshot_date, r.line_uuid, r.tier_before, r.tier_after) for r in fixes.itertuples()}
    assert len(fixes) == len(want) > 0

    newest = snaps.where(F.col("snapshot_date") == F.lit(dates[-1]))
    assert not dimension.apply(newest, dates[-1])
    with pytest.raises(member_updates.OldSnapshot):
        dimension.apply(newest, dates[0])
