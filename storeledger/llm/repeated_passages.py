"""Removing passages that already occur in an earlier document.

A string of ``LENGTH`` bytes goes when it also starts in a document with a
smaller id.  Shuffling every such string would take many times the corpus,
so texts are compared in stretches.  Each string has an anchor: of its runs
of ``ANCHOR`` bytes, the one with the least hash.  Neighbouring strings
mostly share theirs, and the strings around one anchor form a stretch, about
one for 18 bytes.  Equal strings have equal anchors at the same distance,
wherever they stand.

1. A stretch that an earlier document holds in full goes as a whole.
2. Of the others, only stretches that differ but share their anchor with one
   of another document can hold equal strings.  Their bytes, once for each
   distinct stretch, meet at the anchor and are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.corpus import table

LENGTH = 50
ANCHOR = 16
#: Runs of ``ANCHOR`` bytes in a string, and so the most strings around one anchor; their places fit in the bits of a long.
RUNS = LENGTH - ANCHOR + 1
#: Anchors, or values found, that a task gathers before it hands them on.
ROWS = 200_000

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)]
_HALF = np.uint64(32)


def _hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position."""
    words = np.empty(len(raw) - 7, np.uint64)
    for i in range(8):
        words[i::8] = raw[i : i + (len(raw) - i) // 8 * 8].view("<u8")
    h = words[8:] * _ODD[0]
    h ^= h >> _HALF
    h ^= words[:-8]
    h *= _ODD[1]
    return h ^ (h >> _HALF)


def stretches(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, name (a hash of all bytes), first and end position of the strings of each stretch of a text, in order."""
    n = len(raw) - LENGTH + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = _hashes(raw)
    # Half a hash and the position: the least is the first of equal runs.
    least, width = (h >> _HALF << _HALF) | np.arange(len(h), dtype=np.uint64), 1
    while width < RUNS:
        step = min(width, RUNS - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(at, prepend=-1))
    end = np.append(start[1:], n)
    size = end - start + LENGTH - 1
    name = size.astype(np.uint64)
    for i in range(0, LENGTH + RUNS - 1, ANCHOR):
        name = (name ^ h[start + np.minimum(i, size - ANCHOR)]) * _ODD[2]
        name ^= name >> _HALF
    # 40 bits tell anchors apart well enough to bring stretches together, and take less room in a shuffle.
    return (h[at[start]] >> np.uint64(24)).view(np.int64), name.view(np.int64), start, end


def _bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def _lists(column: pa.Array) -> Iterator[pa.Array]:
    """The values of each list; a null one is empty."""
    ends = column.offsets.to_numpy()
    return (column.values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id``, ``name`` and ``anchor`` of the distinct stretches of each text."""

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "name", "anchor"])

    found, size = [], 0
    for batch in batches:
        for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            anchor, name, _, _ = stretches(_bytes(text))
            name, first = np.unique(name, return_index=True)
            found.append((np.full(len(name), doc, np.int64), name, anchor[first]))
            size += len(name)
            if size > ROWS:
                yield rows()
                found, size = [], 0
    if found:
        yield rows()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that a text has to compare."""
    names = ["id", "anchor", "name", "part"]
    for batch in batches:
        ids, anchors, found, parts = [], [], [], []
        for doc, text, wanted in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), _lists(batch["compared"])):
            anchor, name, start, end = stretches(_bytes(text))
            name, first = np.unique(name, return_index=True)
            hit = np.isin(name, wanted.to_numpy())
            first = first[hit]
            ids.append(np.full(len(first), doc, np.int64))
            anchors.append(anchor[first])
            found.append(name[hit])
            parts += [text[a : b + LENGTH - 1] for a, b in zip(start[first].tolist(), end[first].tolist())]
        if parts:
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in (ids, anchors, found)), pa.array(parts, pa.binary())], names)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans and remaining bytes of each text, from the stretches that go in full and the places that go in others."""
    for batch in batches:
        out = []
        for text, whole, partly in zip(batch["text"].to_pylist(), _lists(batch["whole"]), _lists(batch["partly"])):
            raw = _bytes(text)
            marks = np.zeros(len(raw) + 1, np.int64)
            if len(whole) or len(partly):
                _, name, start, end = stretches(raw)
                gone = np.isin(name, whole.to_numpy())
                marks[start[gone]] += 1
                marks[end[gone] + LENGTH - 1] -= 1
                if len(partly):
                    known, places = partly.field("name").to_numpy(), partly.field("places").to_numpy()
                    order = np.argsort(known)
                    known, places = known[order], places[order]
                    at = np.minimum(np.searchsorted(known, name), len(known) - 1)
                    some = np.flatnonzero(known[at] == name)
                    row, place = np.nonzero(places[at[some], None] >> np.arange(RUNS) & 1)
                    first = start[some[row]] + place
                    marks[first] += 1
                    marks[first + LENGTH] -= 1
            covered = np.cumsum(marks)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
            out.append((len(raw), edges.reshape(-1, 2).tolist(), raw[~covered].tobytes()))
        size, spans, kept = zip(*out) if out else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(size, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (removed [start, end) pairs in bytes) and ``kept`` (the other bytes) of every row.

    Strings are judged on the input, so a removal never saves a later one.
    A null text counts as empty.  A null ``doc_id`` comes before all others;
    rows that share an id don't remove each other's passages.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("id"), "doc_id", F.col("text").cast("binary").alias("text")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    around = Window.partitionBy("anchor")
    first = F.min("id").over(Window.partitionBy("anchor", "name"))
    sampled = (
        texts.select("id", "text").mapInArrow(_sample, "id bigint, name bigint, anchor bigint")
        .repartition("anchor")
        .withColumn("first", first)
        .select("id", "name", "first", (F.min("first").over(around) < F.max("first").over(around)).alias("differ"))
    )
    # One plan from here on, so that the texts are shuffled once for both joins.
    verdicts = sampled.where("first < id or differ").repartition("id").groupBy("id").agg(
        F.collect_list(F.when(F.col("first") < F.col("id"), F.col("name"))).alias("whole"),
        F.collect_list(F.when(F.col("first") == F.col("id"), F.col("name"))).alias("compared"),
    )
    judged = texts.join(verdicts, "id", "left")
    strings = (
        judged.where(F.size("compared") > 0).select("id", "doc_id", "text", "compared")
        .mapInArrow(_cut, "id bigint, anchor bigint, name bigint, part binary")
        .repartition("anchor")
        .select("*", F.explode(F.sequence(F.lit(0), F.length("part") - LENGTH)).alias("place"))
        .select("id", "anchor", "name", "place", F.xxhash64(F.substring("part", F.col("place") + 1, F.lit(LENGTH))).alias("string"))
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place"))
    partly = (
        strings.withColumn("first", F.min("id").over(Window.partitionBy("anchor", "string"))).where("first < id")
        .groupBy("anchor", "id", "name").agg(F.bit_or(bit).alias("places"))
        .repartition("id").groupBy("id").agg(F.collect_list(F.struct("name", "places")).alias("partly"))
    )
    return (
        judged.join(partly, "id", "left").select("doc_id", "text", "whole", "partly")
        .mapInArrow(_remove, f"doc_id {id_type}, n_bytes bigint, spans array<array<bigint>>, kept binary")
    )


def passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removed bytes and runs, and a digest of what stays, for every document."""
    spans = F.col("spans")
    return drop_repeated_passages(table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes",
        F.reduce(spans, F.lit(0).cast("bigint"), lambda s, x: s + x[1] - x[0]).alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
