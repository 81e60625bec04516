"""Stable row digests for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(*cols: Column) -> Column:
    """SHA-256 hex digest of a tuple of values.

    Each value is encoded as ``<length>:<text>`` and a NULL as ``~``, so NULL
    differs from empty text and field boundaries cannot shift:
    ``('ab', NULL)`` and ``('a', 'b')`` encode differently.
    """
    parts = []
    for c in cols:
        s = c.cast("string")
        parts.append(F.when(s.isNull(), F.lit("~")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.sha2(F.concat_ws("|", *parts), 256)
