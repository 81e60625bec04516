"""Token ids in binary shards with constant-time access by document key.

A shard is two files.  ``NNNNNN.ids`` holds the raw ids of its documents one
after another, little-endian, two bytes each when the vocabulary allows it.
``NNNNNN.index.npz`` is a minimal perfect hash index: each key is hashed to
its own slot, which stores a fingerprint of the key and where its ids lie.
A lookup touches one slot; the fingerprint tells keys that were never stored.

The hash is built in levels.  Keys that fall alone into a cell of a level's
bit array own that cell, the others go on to the next level, and a key's
slot is the number of owned cells before its own.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.corpus import table, vocabulary
from storeledger.llm.word_tokens import tokenizer
from storeledger.session import new_work_dir

#: Bytes of text parts that each writing Python worker remembers.
KNOWN_BYTES = 240_000_000
#: Cells per key in each level of the hash.
SPREAD = 2


def mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mix of unsigned integers."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hashed_keys(ids: np.ndarray, nulls: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """One integer per (id, how many times it came before); a null id has a place of its own."""
    ids = ids.astype(np.int64).view(np.uint64)
    return np.where((repeats == 0) & ~nulls, ids, mix(ids, 101) ^ mix(repeats * 2 + nulls, 202))


@dataclass
class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys."""

    cells: np.ndarray
    level_ends: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        cells, ends, level = [], [0], 0
        while len(keys):
            n = SPREAD * len(keys) + 1
            at = (mix(keys, level) % np.uint64(n)).astype(np.int64)
            alone = np.bincount(at, minlength=n) == 1
            cells.append(alone)
            ends.append(ends[-1] + n)
            keys, level = keys[~alone[at]], level + 1
        return cls(np.concatenate(cells) if cells else np.zeros(0, bool), np.array(ends))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 for a key that reaches no cell."""
        owned = np.cumsum(self.cells)
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (a, b) in enumerate(zip(self.level_ends[:-1], self.level_ends[1:])):
            at = int(a) + (mix(keys[left], level) % np.uint64(b - a)).astype(np.int64)
            hit = self.cells[at]
            out[left[hit]] = owned[at[hit]] - 1
            left = left[~hit]
        return out


def _place(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", folder if ":" in folder else f"file://{folder}"))


class TokenShard:
    """One shard opened for reading."""

    def __init__(self, folder: str, shard: int):
        self.fs, root = _place(folder)
        self.payload = f"{root}/{shard:06d}.ids"
        with self.fs.open_input_stream(f"{root}/{shard:06d}.index.npz") as f:
            index = np.load(io.BytesIO(f.read()))
        self.hash = PerfectHash(np.unpackbits(index["cells"])[: index["level_ends"][-1]].astype(bool), index["level_ends"])
        self.prints, self.starts, self.lengths = index["prints"], index["starts"], index["lengths"]
        self.dtype = np.dtype(str(index["dtype"]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slots of hashed keys; -1 where the key isn't stored."""
        slots = self.hash.slots(keys)
        if not len(self.prints):
            return slots
        return np.where((slots >= 0) & (self.prints[slots] == mix(keys, 999).astype(np.uint32)), slots, -1)

    def read(self, slots: np.ndarray) -> Iterator[np.ndarray]:
        """The ids at each slot."""
        with self.fs.open_input_file(self.payload) as f:
            for slot in slots:
                f.seek(int(self.starts[slot]) * self.dtype.itemsize)
                yield np.frombuffer(f.read(int(self.lengths[slot]) * self.dtype.itemsize), self.dtype)


def _count_repeats(ids: list, last: object, seen: int) -> list[int]:
    """For ids in order: how many equal ones came directly before, the previous batch included."""
    out = []
    for x in ids:
        seen = seen + 1 if x == last else 0
        last = x
        out.append(seen)
    return out


def write_token_store(docs: DataFrame, folder: str, vocabulary_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as shards under ``folder``; returns ``doc_id, repeat, shard, n_tokens`` per row.

    Documents are written in ascending ``doc_id`` order, shard after shard,
    each ending in ``end_id``.  A null text has only that id.  A null
    ``doc_id`` sorts first; equal ids are told apart by ``repeat`` (0, 1, ...
    in order of their texts).  Other columns aren't stored.  A task that runs
    again writes the same files again, each put in place by a rename.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = tokenizer(vocabulary_file, KNOWN_BYTES), TaskContext.get()
        shard, end = task.partitionId(), np.array([end_id], words.dtype).tobytes()
        fs, root = _place(folder)
        fs.create_dir(root, recursive=True)
        mine = f"{root}/{shard:06d}.attempt-{task.taskAttemptId()}"
        keys, lengths, last, seen = [], [], object(), -1
        with fs.open_output_stream(f"{mine}.ids") as payload:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                if not ids:
                    continue
                repeats = _count_repeats(ids, last, seen)
                last, seen = ids[-1], repeats[-1]
                counts = []
                for text in batch.column(1).to_pylist():
                    packed = words.encode(text) + end
                    payload.write(packed)
                    counts.append(len(packed) // words.dtype.itemsize)
                nulls = np.array([x is None for x in ids])
                keys.append(hashed_keys(np.array([x or 0 for x in ids], np.int64), nulls, np.array(repeats, np.int64)))
                lengths.append(np.array(counts, np.int64))
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(repeats, pa.int64()), pa.array([shard] * n, pa.int32()), pa.array(counts, pa.int64())],
                    ["doc_id", "repeat", "shard", "n_tokens"],
                )
        if not keys:
            fs.delete_file(f"{mine}.ids")
            return
        key, length = np.concatenate(keys), np.concatenate(lengths)
        index = PerfectHash.build(key)
        slot = index.slots(key)
        by_slot = np.argsort(slot)
        buffer = io.BytesIO()
        np.savez(
            buffer, cells=np.packbits(index.cells), level_ends=index.level_ends, dtype=words.dtype.str,
            prints=mix(key, 999).astype(np.uint32)[by_slot], starts=(np.cumsum(length) - length)[by_slot], lengths=length[by_slot],
        )
        with fs.open_output_stream(f"{mine}.npz") as f:
            f.write(buffer.getvalue())
        fs.move(f"{mine}.ids", f"{root}/{shard:06d}.ids")
        fs.move(f"{mine}.npz", f"{root}/{shard:06d}.index.npz")

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    return ordered.mapInArrow(write, "doc_id bigint, repeat bigint, shard int, n_tokens bigint").checkpoint()


def read_token_store(keys: DataFrame, folder: str) -> DataFrame:
    """Look up ``doc_id, repeat, shard`` rows; returns them with ``place`` (ids before it in the shard), ``n_tokens`` and ``ids`` (binary, 32-bit).

    A key that isn't stored has null in the last three.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple[int, TokenShard] | None = None
        for whole in batches:
            shards = np.array(whole.column(2))
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            # In steps of 2,000 keys, so that few payloads are in memory at once.
            steps = [(a, min(a + 2000, hi)) for lo, hi in zip(cuts[:-1], cuts[1:]) for a in range(lo, hi, 2000)]
            for a, b in steps:
                batch, shard = whole.slice(a, b - a), int(shards[a])
                if opened is None or opened[0] != shard:
                    opened = shard, TokenShard(folder, shard)
                store, ids = opened[1], batch.column(0)
                slots = store.find(hashed_keys(np.array(ids.fill_null(0)), np.array(ids.is_null()), np.array(batch.column(1))))
                found = slots >= 0
                payloads = iter(store.read(slots[found]))
                packed = [next(payloads).astype("<u4").tobytes() if hit else None for hit in found]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(store.starts[slots], pa.int64(), mask=~found), pa.array(store.lengths[slots], pa.int64(), mask=~found), pa.array(packed, pa.binary())],
                    ["doc_id", "repeat", "shard", "place", "n_tokens", "ids"],
                )

    return keys.select("doc_id", "repeat", "shard").mapInArrow(
        read, "doc_id bigint, repeat bigint, shard int, place bigint, n_tokens bigint, ids binary"
    )


def stored_token_report(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Store all documents' ids, read them back by key, and report place, length and checksum."""
    folder = new_work_dir(spark, "token-store")
    vocabulary_file = vocabulary_file or vocabulary("word_bpe_49k.json")
    written = write_token_store(table(spark, source_dir, "documents"), folder, vocabulary_file, end_id)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        written.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    return (
        read_token_store(written, folder).join(F.broadcast(bases), "shard")
        .select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", F.crc32("ids").alias("ids_crc32"))
    )
