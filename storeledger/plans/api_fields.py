"""Which fields the web-shop API answers carry, and what changes from one fetch run to the next."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.operators.keys import number_in_order
from storeledger.session import new_work_dir
from storeledger.sources.incoming import read_incoming
from storeledger.sources.warehouse import Warehouse

JSON_TYPES = {list: "array", bool: "boolean", type(None): "null", int: "number", float: "number", tuple: "object", str: "string"}


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def fields_of(body: str | None) -> list[dict] | None:
    """Path, type and number of values of every field in a JSON object; None if the text is none.

    A path joins the keys from the outermost object with dots; lists add
    nothing to it.  A key that an object repeats counts each time.
    """
    try:
        # Objects become tuples of pairs, which keeps repeated keys and tells them from lists.
        root = json.loads(body or "", object_pairs_hook=tuple, parse_constant=_no_json, parse_int=float)
    except (ValueError, RecursionError):
        return None
    if not isinstance(root, tuple):
        return None
    found, left = Counter(), [("", root)]
    while left:
        path, value = left.pop()
        if isinstance(value, list):
            left += [(path, v) for v in value]
        elif isinstance(value, tuple):
            for key, v in value:
                name = f"{path}.{key}" if path else key
                found[name, JSON_TYPES[type(v)]] += 1
                left.append((name, v))
    return [{"path": p, "type": t, "n": n} for (p, t), n in found.items()]


FIELDS = T.ArrayType(T.StructType().add("path", "string").add("type", "string").add("n", "long"))


@F.pandas_udf(FIELDS)
def body_fields(bodies: pd.Series) -> pd.Series:
    """The fields of each response body."""
    return bodies.map(fields_of)


def field_changes(responses: DataFrame) -> DataFrame:
    """Fields added, missing or retyped in each fetch run against the run before.

    ``responses`` has batch_id, requested_at and the ``fields`` of each good
    response; it is read twice, so it should be a stored table.  Every run
    hands its fields to the next one, so a single grouping compares them.
    """
    runs = number_in_order(responses.groupBy("batch_id").agg(F.min("requested_at").alias("first_at")), ["first_at", "batch_id"], "run")
    runs = runs.select("batch_id", "run")
    seen = responses.select("batch_id", F.inline("fields")).groupBy("batch_id", "path").agg(
        F.array_sort(F.collect_set("type")).alias("types"), F.sum("n").alias("n")
    ).join(runs, "batch_id")
    nothing = F.lit(None).cast("array<string>")
    here = seen.select("run", "path", nothing.alias("before"), F.col("types").alias("after"), "n")
    next_run = seen.select((F.col("run") + 1).alias("run"), "path", F.col("types").alias("before"), nothing.alias("after"), F.lit(0).alias("n"))
    none = F.array().cast("array<string>")
    both = here.unionByName(next_run).groupBy("run", "path").agg(
        F.coalesce(F.max("before"), none).alias("types_before"), F.coalesce(F.max("after"), none).alias("types_after"), F.sum("n").alias("n_values")
    )
    change = F.when(F.size("types_before") == 0, "added").when(F.size("types_after") == 0, "missing").otherwise("retyped")
    return both.where("types_before <> types_after").join(runs, "run").select(
        "batch_id", "path", change.alias("change"), "types_before", "types_after", "n_values"
    )


def web_api_field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fields of every good response, and list what changed from run to run."""
    wh = Warehouse(spark, new_work_dir(spark, "api-fields"))
    good = read_incoming(spark, source_dir, "web_order_pages").where("http_status = 200")
    wh.write(good.select("batch_id", "requested_at", body_fields("body").alias("fields")), "staging", "response_fields")
    return field_changes(wh.read("staging", "response_fields").where("fields is not null"))
