"""Run a job's reference SQL in DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from storeledger.schemas import INCOMING


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every incoming table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INCOMING:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}") if v != v.to_integral_value() or abs(v) > 1e15 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    """Same columns, same number of rows, same multiset of rows (floats to ``digits``)."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == exp_cols, (spark_df.columns, exp_cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    g, e = normalized(got_rows, digits), normalized(exp_rows, digits)
    for a, b in zip(g, e):
        assert a == b, f"\nspark:  {a}\nduckdb: {b}"
