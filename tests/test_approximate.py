"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from storeledger.plans import sales_marts
from storeledger.plans.reference_sql import reference_sql
from tests.oracle import duckdb_over


def test_distinct_cards_within_ten_percent(spark, sf_dir):
    con = duckdb_over(sf_dir)
    exact = {
        (s, m): (n, c)
        for s, m, n, c in con.execute(
            "WITH l AS (" + reference_sql("load_nds_receipt_lines") + ") "
            "SELECT shop_code, CAST(date_trunc('month', sold_at) AS DATE), count(*), count(DISTINCT card_no) "
            "FROM l WHERE card_no IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    got = sales_marts.distinct_cards_per_shop_approx(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r.shop_code, r.sale_month)]
        assert r.n_lines == n
        assert abs(r.n_cards - c) <= 0.1 * c


def test_approx_quartiles_are_input_values_near_their_rank(spark, sf_dir):
    con = duckdb_over(sf_dir)
    exact = {r.format: r for r in sales_marts.describe_receipt_values(spark, sf_dir).collect()}
    values = {}
    for fmt, v in con.execute(
        "WITH r AS (" + reference_sql("nds_receipts") + ") "
        "SELECT s.format, CAST(r.receipt_total AS DOUBLE) FROM r LEFT JOIN shops s USING (shop_code)"
    ).fetchall():
        values.setdefault(fmt, []).append(v)
    for r in sales_marts.describe_receipt_values_approx(spark, sf_dir).collect():
        e = exact[r.format]
        for k in ("n_receipts", "mean", "stddev", "min", "max"):
            a, b = getattr(r, k), getattr(e, k)
            assert a == b or abs(a - b) <= 1e-9 * max(abs(b), 1)
        vs = sorted(values[r.format])
        n = len(vs)
        assert r.q1 <= r.median <= r.q3
        for q, x in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = (n - 1) * q
            ranks = [i for i, v in enumerate(vs) if v == x]
            assert ranks, "quartile is not an input value"
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1e-9
