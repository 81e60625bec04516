"""Packing documents into training sequences along a space-filling curve.

Each document's token counts are projected by hashed random signs to a
point in a few dimensions; documents with similar vocabulary lie close
together.  Sorting by the point's place on a Hilbert curve puts neighbours
next to each other, and the documents are then laid end to end in that
order and cut into sequences, so only the last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.corpus import running_start, stored, table, vocabulary
from storeledger.llm.word_tokens import tokenizer

DIMENSIONS = 4
BITS = 10
#: Projections are means of random signs; nearly all lie within this of zero.
REACH = 0.5


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) with ``bits`` bits in each coordinate."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    # Undo the rotations and reflections of each finer cube, from the largest down.
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for i in range(n):
            far = (x[i] & side) != 0
            swap = np.where(far, 0, (x[0] ^ x[i]) & (side - 1))
            x[0] = np.where(far, x[0] ^ (side - 1), x[0] ^ swap)
            x[i] ^= swap
    # The curve visits cells in Gray-code order.
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def place_on_curve(vectors: np.ndarray) -> np.ndarray:
    """Hilbert key of projected document vectors (rows)."""
    cells = np.floor((vectors / REACH + 1) / 2 * (1 << BITS))
    return hilbert_key(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def pack(docs: DataFrame, vocabulary_file: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (little-endian 32-bit).  Each document ends in
    ``end_id``, so a null or empty text is one token long.  Rows are packed
    one by one: repeated rows and null ids are packed like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(vocabulary_file)
        end = np.array([end_id], words.dtype).tobytes()
        signs = np.random.default_rng(7).choice(
            np.array([-1, 1], np.int8), (1 << 8 * min(words.dtype.itemsize, 2), DIMENSIONS)
        )
        for batch in batches:
            packed = [words.encode(text) + end for text in batch.column(1).to_pylist()]
            ids = [np.frombuffer(p, words.dtype) for p in packed]
            vectors = [signs[x & 0xFFFF].mean(0) for x in ids]
            key = place_on_curve(np.array(vectors).reshape(-1, DIMENSIONS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(key), pa.array([len(x) for x in ids], pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "curve_key", "doc_tokens", "packed"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = tokenizer(vocabulary_file).dtype
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            rows, pieces = [], []
            for i, (packed, at) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                ids = np.frombuffer(packed, dtype).astype("<u4")
                edges = [0, *range(length - at % length, len(ids), length), len(ids)]
                for a, b in zip(edges[:-1], edges[1:]):
                    rows.append((i, a, b - a, (at + a) // length, (at + a) % length))
                    pieces.append(ids[a:b].tobytes())
            of, start, size, sequence, offset = np.array(rows, np.int64).reshape(-1, 5).T
            of = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of), pa.array(start), pa.array(size), batch.column(1).take(of), pa.array(sequence), pa.array(offset), pa.array(pieces, pa.binary())],
                names,
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = stored(
        docs.select("doc_id", "text")
        .mapInArrow(encode, f"doc_id {id_type}, curve_key bigint, doc_tokens bigint, packed binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "encoded",
    )
    order = running_start(encoded.select("row", "curve_key", "doc_tokens"), ["curve_key", "row"], "doc_tokens", "at")
    return (
        encoded.join(order.select("row", "at"), "row")
        .select("doc_id", "doc_tokens", "packed", "at")
        .mapInArrow(cut, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32`` in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_pieces(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its place and checksum."""
    return with_checksum(pack(table(spark, source_dir, "documents"), vocabulary_file or vocabulary("word_bpe_49k.json"), end_id))
