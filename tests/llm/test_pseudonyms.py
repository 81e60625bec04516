"""Pseudonyms are one to one within each notation, and the key stays out of query plans."""

from __future__ import annotations

import string

import pytest
from pyspark.sql import functions as F

from storeledger.llm import pseudonyms


def _pairs(values):
    """Distinct values and distinct pseudonyms."""
    new = values.select("v", pseudonyms.pseudonym(F.col("v"), F.lit("key")).alias("p"))
    return new.agg(F.count_distinct("v"), F.count_distinct("p"), F.count_if(F.col("v") == F.col("p"))).first()


@pytest.mark.parametrize("notations", [["dd/MM/yyyy", "MM/dd/yyyy"], ["dd.MM.yyyy"], ["yyyy-MM-dd"]])
def test_every_date_has_its_own_pseudonym(spark, notations):
    day = F.date_add(F.lit(pseudonyms.FIRST_DAY).cast("date"), F.col("id").cast("int"))
    dates = spark.range(27 * 5411).select(F.explode(F.array(*[F.date_format(day, n) for n in notations])).alias("v")).distinct()
    n_values, n_pseudonyms, _ = _pairs(dates)
    assert n_values == n_pseudonyms


def test_every_short_mailbox_has_its_own_pseudonym(spark):
    letters = string.ascii_lowercase + string.digits
    boxes = [a + b + c for a in letters for b in ["", *letters] for c in (["", "A", "."] if b else [""])]
    n_values, n_pseudonyms, same = _pairs(spark.createDataFrame([(f"{box}@example.org",) for box in boxes], "v string"))
    assert n_values == n_pseudonyms == len(boxes)
    assert same < len(boxes) / 20


def test_columns_stay_and_the_key_is_hidden(spark, capsys):
    # Made-up address and key.
    rows = [(None, "write to ann@example.org", 1, "a", "b"), (5, None, 2, None, "c"), (5, None, 2, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _old int, secret string, row string")
    out = pseudonyms.pseudonymise(docs, "made-up-key")
    assert out.columns == [*docs.columns, "n_replaced"]
    got = sorted(map(tuple, out.drop("text").collect()), key=str)
    assert got == sorted([(None, 1, "a", "b", 1), (5, 2, None, "c", 0), (5, 2, None, "c", 0)], key=str)
    out.explain(True)
    assert "made-up-key" not in capsys.readouterr().out
