"""Unit checks of generic operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from storeledger.functions import parse
from storeledger.operators.keys import assign_keys
from storeledger.operators.sql import run_sql


def test_parsers_accept_listed_formats_and_flag_failures(spark):
    df = spark.createDataFrame(
        [(" 1,5 ", "2023-02-28 10:00:00", "01.02.2024"), ("1e3", "2023-02-30 10:00:00", "31.04.2024"),
         ("abc", "31.12.2024 23:59", "2024-02-29"), (None, None, None), ("-2.000", "вчера", "x")],
        "q string, ts string, d string",
    )
    q, qf = parse.parse_decimal(F.col("q"), 12, 3)
    t, tf = parse.parse_sold_at(F.col("ts"))
    d, df_ = parse.parse_date(F.col("d"))
    rows = df.select(q.alias("q"), qf.alias("qf"), t.alias("t"), tf.alias("tf"), d.alias("d"), df_.alias("df")).collect()
    assert [str(r.q) if r.q is not None else None for r in rows] == ["1.500", None, None, None, "-2.000"]
    assert [r.qf for r in rows] == [False, True, True, False, False]
    assert [r.t for r in rows] == [dt.datetime(2023, 2, 28, 10), None, dt.datetime(2024, 12, 31, 23, 59), None, None]
    assert [r.tf for r in rows] == [False, True, False, False, True]
    assert [r.d for r in rows] == [dt.date(2024, 2, 1), None, dt.date(2024, 2, 29), None, None]


def test_keys_are_kept_and_new_ones_follow_the_maximum_in_order(spark):
    existing = spark.createDataFrame([("b", 7), ("d", 3)], "k string, sk bigint")
    df = spark.createDataFrame([("d",), ("a",), ("c",), ("b",), ("a",), (None,)], "k string")
    got = {(r.k, r.sk, r.is_new) for r in assign_keys(df, ["k"], "sk", existing).collect()}
    assert got == {("b", 7, False), ("d", 3, False), (None, 8, True), ("a", 9, True), ("c", 10, True)}


def test_run_sql_binds_parameters(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id int, grp string")
    out = run_sql(spark, "SELECT grp, count(*) AS n FROM t WHERE id >= :lo GROUP BY grp", {"t": t}, {"lo": 2})
    assert sorted(map(tuple, out.collect())) == [("b", 2)]
