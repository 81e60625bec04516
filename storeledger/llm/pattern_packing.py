"""Packing documents into short training sequences by repeated length patterns.

Only a document longer than a sequence is cut, so packing comes down to the
lengths of its remaining parts, and their histogram has fewer entries than a
sequence has tokens.  The patterns are pairs and triples of lengths that fill
a sequence exactly.  Non-negative least squares says how often to repeat each
so that together they use up the histogram; rounded down, they place most
parts.  The rest is packed largest first, each time with the parts that fill
the sequence best.  The driver sees lengths and counts only, and the tasks
place each part by its number among the parts of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.byte_tokens import ByteTokenizer
from storeledger.llm.corpus import running_start, stored, table, vocabulary
from storeledger.llm.memory import held

#: Pairs and triples tried at most; an even choice of all.
MAX_PATTERNS = 3_000


def patterns(present: np.ndarray, length: int) -> np.ndarray:
    """Rows of two or three lengths out of ``present`` (sorted) that sum to ``length``; a pair ends in 0.

    A pair may leave less space than any length needs.
    """
    exists = np.zeros(length + 1, bool)
    exists[present] = True
    low, high = np.meshgrid(present, present)
    full = (low <= high) & (low + high <= length) & (low + high > length - present.min(initial=length))
    found = [np.stack([low[full], high[full], np.zeros_like(low[full])], 1)]
    for first in present[present * 3 <= length]:
        second = present[(present >= first) & (first + 2 * present <= length)]
        second = second[exists[length - first - second]]
        found.append(np.stack([np.full_like(second, first), second, length - first - second], 1))
    triples = np.concatenate(found[1:] or [np.zeros((0, 3), np.int64)])
    return np.concatenate([part[:: max(1, -(-len(part) // MAX_PATTERNS))] for part in (found[0], triples)])


def fit_repeats(shapes: np.ndarray, counts: np.ndarray, rounds: int = 3_000) -> np.ndarray:
    """How often to repeat each pattern: least squares against ``counts`` without negative values.

    Space that a pattern leaves costs something, so fuller ones come first.

    Projected gradient with momentum, which starts anew whenever it points uphill.
    """

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(shapes.ravel(), np.repeat(x, shapes.shape[1]), len(counts))
        total[0] = 0
        return total

    # The largest eigenvalue is at most the greatest overlap of a pattern with all patterns.
    rate = 1 / max(1.0, float(used(np.ones(len(shapes)))[shapes].sum(1).max()))
    space = shapes.sum(1).max() - shapes.sum(1)
    cost = 2 * counts.mean() * space / max(space.max(), 1)
    x = ahead = np.zeros(len(shapes))
    pace = 1.0
    for _ in range(rounds):
        slope = (used(ahead) - counts)[shapes].sum(1) + cost
        after = np.maximum(ahead - rate * slope, 0)
        if slope @ (after - x) > 0:
            pace, ahead = 1.0, x
            continue
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = after + (pace - 1) / faster * (after - x)
        x, pace = after, faster
    return x


@dataclass
class Plan:
    """Which sequence and offset each part gets, by its number among the parts of its length."""

    counts: np.ndarray
    n_sequences: int = 0
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.left = self.counts.copy()
        self.first = np.cumsum(self.counts) - self.counts

    def repeat(self, pattern: list[int], times: int) -> int:
        """Fill new sequences with ``pattern``, as often as the parts left allow; returns how often."""
        kinds, copies = np.unique(pattern, return_counts=True)
        times = int(min(times, (self.left[kinds] // copies).min()))
        if times <= 0:
            return 0
        offset = 0
        for kind, n in zip(kinds.tolist(), copies.tolist()):
            place = int(self.first[kind] + self.counts[kind] - self.left[kind])
            self.slots.append((place, self.n_sequences, offset, n, kind))
            self.left[kind] -= n * times
            offset += n * kind
        self.n_sequences += times
        return times


def _best_filling(left: np.ndarray, space: int) -> list[int]:
    """Lengths out of those left that fill ``space`` best: large ones until two can complete it."""
    left, out = left.copy(), []
    while True:
        kinds = np.flatnonzero(left[: space + 1])
        if not len(kinds):
            return out
        if space <= 2 * kinds[-1] or len(out) > len(left):
            break
        out.append(int(kinds[-1]))
        left[kinds[-1]] -= 1
        space -= out[-1]
    # For each length, the largest partner that still fits; the same one twice needs two parts.
    partner = kinds[np.maximum(np.searchsorted(kinds, space - kinds, "right") - 1, 0)]
    fits = (kinds + partner <= space) & ((kinds != partner) | (left[kinds] > 1))
    filled = np.where(fits, kinds + partner, kinds)
    best = int(np.argmax(filled + kinds / (4 * len(left))))
    return [*out, int(kinds[best]), *([int(partner[best])] if fits[best] else [])]


def plan_sequences(counts: np.ndarray, length: int) -> Plan:
    """A plan for ``counts[n]`` parts of each length ``n`` below ``length``."""
    plan = Plan(counts)
    shapes = patterns(np.flatnonzero(counts), length)
    if len(shapes):
        repeats = np.floor(fit_repeats(shapes, counts.astype(float)) + 1e-6).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] > 0:
                plan.repeat([n for n in shapes[i].tolist() if n], int(repeats[i]))
    while plan.left.any():
        largest = int(np.flatnonzero(plan.left)[-1])
        others = plan.left.copy()
        others[largest] -= 1
        plan.repeat([largest, *_best_filling(others, length - largest)], int(plan.left[largest]))
    return plan


def pack(docs: DataFrame, vocabulary_file: str, end_id: int, length: int = 1024) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``
    (place in the sequence) and ``ids`` (little-endian 32-bit).  A document
    that is too long has its shorter piece first.  Each document ends in
    ``end_id``, so a null or empty text is one token long.  Rows are packed
    one by one: repeated rows and null ids are packed like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held(("byte tokens", vocabulary_file), lambda: ByteTokenizer(vocabulary_file))
        for batch in batches:
            rows, payloads = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(np.frombuffer(words.encode(text), words.dtype), end_id).astype("<u4")
                ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                start = 0
                for piece, end in enumerate(ends):
                    payloads.append(ids[start:end].tobytes())
                    rows.append((i, piece, start, end - start, zlib.crc32(payloads[-1])))
                    start = end
            of, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array(numbers[0].astype(np.int32)), *map(pa.array, numbers[1:]), pa.array(payloads, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(
        docs.select("doc_id", "text")
        .mapInArrow(encode, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "pieces",
    )
    whole, parts = pieces.where(F.col("length") == length), pieces.where(F.col("length") < length)
    counts = np.zeros(length, np.int64)
    for size, n in parts.groupBy("length").count().collect():  # fewer rows than a sequence has tokens
        counts[size] = n
    plan = plan_sequences(counts, length)
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(1).to_numpy()
            first, sequence, offset, copies, size = slots[np.searchsorted(slots[:, 0], number, "right") - 1].T
            turn, copy = np.divmod(number - first, copies)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequence + turn), pa.array(offset + copy * size)], ["row", "sequence_id", "offset"]
            )

    numbered = running_start(parts.select("row", "length", F.lit(1).alias("one")), ["length", "row"], "one", "number")
    placed = numbered.select("row", "number").mapInArrow(place, "row bigint, sequence_id bigint, offset bigint")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"]
    alone = whole.withColumns({"sequence_id": F.col("row") + plan.n_sequences, "offset": F.lit(0).cast("bigint")})
    return parts.join(placed, "row").select(columns).union(alone.select(columns))


def packed_parts(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its place and checksum."""
    return pack(table(spark, source_dir, "documents"), vocabulary_file or vocabulary("byte_bpe_50k.json"), end_id).drop("ids")
