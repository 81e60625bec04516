"""Values survive the CSV extract unchanged."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storeledger.session import new_work_dir
from storeledger.sources.extracts import read_csv_extract, write_csv_extract


def test_csv_extract_keeps_every_value(spark):
    # Made-up values that a careless CSV reader damages.
    texts = [" a ", "two\nlines", "", None, 'quote " and, comma', "\ttab", "back\\slash", "\\", "é ", " ", "two\r\nlines", "#", "null"]
    rows = [(i, t, dt.date(2024, 2, 29), Decimal("-1.50")) for i, t in enumerate(texts)] + [(None, "x", None, None)]
    df = spark.createDataFrame(rows, "id int, text string, day date, amount decimal(18,2)")
    path = write_csv_extract(df, new_work_dir(spark, "extract-test"))
    assert sorted(map(tuple, read_csv_extract(spark, path, df.schema).collect()), key=str) == sorted(rows, key=str)
