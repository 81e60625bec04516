"""Field changes between fetch runs, on made-up responses."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeledger.plans import api_fields

# Made-up API answers: (batch_id, minute of the request, body).
RESPONSES = [
    (7, 1, '{"page": 1, "orders": [{"id": 5, "lines": [{"price": 1.5}, {"price": "2"}]}]}'),
    (7, 2, '{"page": 2, "orders": []}'),
    (3, 5, '{"page": null, "orders": [{"id": 6, "Id": {"x": true}}], "n": NaN}'),
    (3, 6, '{"page": "3", "orders": [{"id": 6, "Id": {"x": true}}]} '),
    (4, 7, "[1, 2]"), (4, 8, '{"page": 1'), (4, 9, None), (4, 9, ""),
    (9, 9, "{}"),
]


def test_changes_against_the_run_before(spark):
    rows = spark.createDataFrame(RESPONSES, "batch_id long, requested_at int, body string")
    fields = rows.withColumn("fields", api_fields.body_fields("body")).where("fields is not null")
    got = {(r.batch_id, r.path): (r.change, r.types_before, r.types_after, r.n_values) for r in api_fields.field_changes(fields).collect()}
    assert got == {
        (7, "page"): ("added", [], ["number"], 2), (7, "orders"): ("added", [], ["array"], 2),
        (7, "orders.id"): ("added", [], ["number"], 1), (7, "orders.lines"): ("added", [], ["array"], 1),
        (7, "orders.lines.price"): ("added", [], ["number", "string"], 2),
        (3, "page"): ("retyped", ["number"], ["string"], 1), (3, "orders.lines"): ("missing", ["array"], [], 0),
        (3, "orders.lines.price"): ("missing", ["number", "string"], [], 0),
        (3, "orders.Id"): ("added", [], ["object"], 1), (3, "orders.Id.x"): ("added", [], ["boolean"], 1),
        (9, "page"): ("missing", ["string"], [], 0), (9, "orders"): ("missing", ["array"], [], 0), (9, "orders.id"): ("missing", ["number"], [], 0),
        (9, "orders.Id"): ("missing", ["object"], [], 0), (9, "orders.Id.x"): ("missing", ["boolean"], [], 0),
    }


def test_stored_responses(spark, odd_dir):
    changes = api_fields.web_api_field_changes(spark, odd_dir)
    assert changes.count() == changes.select("batch_id", "path").distinct().count() > 0
    assert changes.where(F.col("types_before") == F.col("types_after")).isEmpty()
