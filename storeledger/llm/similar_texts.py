"""Documents whose sets of five-word shingles are similar: a Jaccard join.

1. Every text becomes its shingle set's MinHash signature; texts with equal
   sets count as copies and go on as one.
2. Signatures that agree on a whole band share a bucket.  Each bucket first
   compares its members with one of them, drawn anew for each band, which
   joins most texts at one comparison a member.  Buckets whose members are
   still apart then compare all of them, a block against another at a time.
3. A comparison reads the MinHash values step by step and stops once the
   posterior probability of reaching the threshold is negligible.
4. Texts joined by either comparison form candidate groups.  In each, all
   similarities are computed exactly, a block of texts against another at a
   time, and only counts and a spanning tree leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.corpus import stored, table
from storeledger.llm.links import components
from storeledger.llm.memory import ENTRY, held

SHINGLE = 5
BANDS, BAND_ROWS = 26, 5
HASHES = BANDS * BAND_ROWS
#: Values read between two looks at the posterior.
STEP = 13
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-4
#: Texts in one block of exact comparisons, and in one of signature comparisons.
BLOCK, SIGNATURE_BLOCK = 256, 1024


class _WordHashes(dict):
    """64-bit hashes of words; those met first are kept, up to ``room`` bytes."""

    room = 60_000_000

    def __missing__(self, word: bytes) -> int:
        out = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        if (size := ENTRY + len(word)) <= self.room:
            self.room -= size
            self[word] = out
        return out


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; a shorter text is one run, an empty one has none."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(held("word hashes", _WordHashes).__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ h[i : len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _coefficients() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    return draw.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 1 << 63, HASHES, np.uint64)


def signature(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least hash of the set under each of ``HASHES`` functions."""
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(found), 2048):
        part = (found[i : i + 2048, None] * a + b) >> np.uint64(32)
        out = np.minimum(out, part.min(0).astype(np.uint32))
    return out


def least_matches(threshold: float) -> np.ndarray:
    """For each look, the matches below which a pair is dropped.

    With a uniform prior, the similarity after m matches in n values is
    Beta(m + 1, n - m + 1), and the chance that it reaches t is that of at
    most m successes in n + 1 draws with probability t.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        chance = np.cumsum([comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(n + 1)])
        out.append(int(np.searchsorted(chance, TOLERANCE)))
    return np.array(out)


def _sketch(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _coefficients()
        for batch in batches:
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            signatures = [signature(s, a, b).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "text_key", "digest", "signature"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(run, f"doc_id {id_type}, text_key bigint, digest binary, signature binary")


def _buckets(texts: DataFrame) -> DataFrame:
    """``row`` and ``bucket`` of every text and band."""
    width = 4 * BAND_ROWS
    band = lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width)))
    return texts.select("row", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))


def _led(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of a text and the drawn one of its bucket that may reach the threshold."""
    members = _buckets(texts)
    leaders = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(F.xxhash64("row", "bucket").alias("draw"), "row")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("bucket", F.col("first.row").alias("b"))
    )
    pairs = members.join(leaders, "bucket").where("row <> b").select(F.greatest("row", "b").alias("a"), F.least("row", "b").alias("b")).distinct()
    least = least_matches(threshold)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, HASHES) for i in (2, 3))
            left, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
            for look, enough in enumerate(least):
                at = slice(look * STEP, (look + 1) * STEP)
                matches = matches + (x[left, at] == y[left, at]).sum(1)
                left, matches = left[matches >= enough], matches[matches >= enough]
            yield batch.select([0, 1]).take(pa.array(left))

    side = lambda c: texts.select(F.col("row").alias(c), F.col("signature").alias(f"of_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(prune, "a bigint, b bigint")


def _anchors(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected with."""
    anchor, before = np.arange(len(linked), dtype=np.int32), None
    while before is None or (anchor != before).any():
        before = anchor
        anchor = np.minimum(anchor, np.where(linked, anchor, np.int32(len(linked))).min(1, initial=len(linked)))
    return anchor


def _may_reach(left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which signatures of ``left`` may reach the threshold with which of ``right``."""
    x, y = np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)
    matches, out = np.zeros((len(left), len(right)), np.uint8), np.ones((len(left), len(right)), bool)
    for look, enough in enumerate(least):
        for i in range(look * STEP, (look + 1) * STEP):
            matches += x[i][:, None] == y[i]
        out &= matches >= enough
        if not out.any():
            break
    return out


def _joined_in_buckets(texts: DataFrame, near: DataFrame, threshold: float) -> DataFrame:
    """Edges ``a``, ``b`` that connect all texts sharing a bucket that may reach the threshold.

    ``near`` has the groups found so far.  A bucket inside one group has
    nothing to add, and one of two texts has compared them.
    """
    least = least_matches(threshold)

    def compare(group: pa.Table) -> pa.Table:
        rows, block = group["row"].to_numpy(), group["block"].to_numpy()
        signatures = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        low, high = (np.flatnonzero(block == group[c][0].as_py()) for c in ("low", "high"))
        linked = np.zeros((len(rows), len(rows)), bool)
        linked[np.ix_(low, high)] = _may_reach(signatures[low], signatures[high], least)
        anchor = _anchors(linked | linked.T)
        joined = np.flatnonzero(anchor != np.arange(len(rows)))
        return pa.table({"a": rows[joined], "b": rows[anchor[joined]]})

    members = _buckets(texts).join(near.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    apart = (
        members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("first"), F.max("root").alias("last"))
        .where("n > 2 and first <> last").select("bucket", F.ceil(F.col("n") / SIGNATURE_BLOCK).alias("blocks"))
    )
    tasks = (
        members.join(apart, "bucket").withColumn("block", F.pmod(F.xxhash64("row"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("row", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return (
        tasks.join(texts.select("row", "signature"), "row")
        .groupBy("bucket", "low", "high").applyInArrow(compare, "a bigint, b bigint")
    )


def _candidate_groups(texts: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``root`` of the texts that may reach the threshold with another, directly or over others."""
    near = components(_led(texts, threshold))
    return components(near.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_joined_in_buckets(texts, near, threshold)))


def _links(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``left`` reach the threshold with which of ``right``."""
    every, count = np.unique(np.concatenate(left + right), return_counts=True)
    every = every[count > 1]  # others are in no intersection
    common = np.zeros((len(left), len(right)), np.float32)
    for i in range(0, len(every), 8192):
        part = every[i : i + 8192]
        sides = []
        for sets in (left, right):
            m = np.zeros((len(sets), len(part)), np.float32)
            for row, s in zip(m, sets):
                at = np.searchsorted(part, s[np.searchsorted(s, part[0]) : np.searchsorted(s, part[-1], "right")])
                inside = s[np.searchsorted(s, part[0]) : np.searchsorted(s, part[-1], "right")]
                row[at[part[at] == inside]] = 1
            sides.append(m)
        common += sides[0] @ sides[1].T
    sizes = [np.array([len(s) for s in sets], np.float64) for sets in (left, right)]
    # Ten digits keep a similarity of exactly the threshold.
    return np.round(common / np.maximum(sizes[0][:, None] + sizes[1] - common, 1), 10) >= threshold


def _exact_links(docs: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``n`` (linked rows) and ``anchor`` (a linked text, or itself) for the texts of the candidate groups.

    ``placed`` has each text's group, block and number of blocks; two blocks
    of a group meet in one task, and each block meets itself.
    """

    def compare(group: pa.Table) -> pa.Table:
        found: dict[int, tuple[int, int, np.ndarray]] = {}
        for node, digest, copies, block, text in zip(*(group[c].to_pylist() for c in ("node", "digest", "copies", "block", "text"))):
            s = shingles(text)
            if node not in found and hashlib.blake2b(s.tobytes(), digest_size=16).digest() == digest:
                found[node] = copies, block, s
        nodes = np.array(sorted(found), np.int64)
        copies = np.array([found[n][0] for n in nodes], np.int64)
        block = np.array([found[n][1] for n in nodes], np.int64)
        low, high = (np.flatnonzero(block == b) for b in (group["low"][0].as_py(), group["high"][0].as_py()))
        sets = [found[n][2] for n in nodes]
        linked = np.zeros((len(nodes), len(nodes)), bool)
        linked[np.ix_(low, high)] = _links([sets[i] for i in low], [sets[i] for i in high], threshold)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return pa.table({"node": nodes, "n": linked @ copies, "anchor": nodes[_anchors(linked)]})

    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    return (
        texts.join(tasks, F.col("_id").eqNullSafe(F.col("doc_id")))
        .select("root", "low", "high", "node", "digest", "copies", "block", "text")
        .groupBy("root", "low", "high").applyInArrow(compare, "node bigint, n bigint, anchor bigint")
    )


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links``, ``kept`` and ``text_key`` (a hash of the text) of every row.

    Documents are linked when the Jaccard similarity of their five-word
    shingles is at least ``threshold``; linked documents, directly or over
    others, share a class, named by its smallest ``doc_id`` (a null id comes
    first).  ``n_links`` counts the other rows a document is linked with,
    copies included.  One row of each class is kept, one with that id.  Texts
    of fewer than five words are alike only if equal word by word; null and
    empty texts are copies of each other.
    """
    sketches = stored(_sketch(docs).withColumn("row", F.monotonically_increasing_id()), "sketches")
    texts = stored(
        sketches.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "row", "signature")).alias("s"), F.count("*").alias("copies"))
        .select("digest", "copies", "s.doc_id", "s.row", "s.signature"),
        "distinct-texts",
    )
    near = _candidate_groups(texts, threshold)
    grouped = near.union(near.select(F.col("root").alias("node"), "root").distinct())
    sizes = grouped.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = texts.select(F.col("row").alias("node"), "doc_id", "digest", "copies")
    placed = grouped.join(sizes, "root").join(own, "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    links = _exact_links(docs, placed, threshold).checkpoint()
    roots = components(links.select(F.col("node").alias("a"), F.col("anchor").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    classed = (
        texts.select("digest", "copies", "doc_id", F.col("row").alias("node"))
        .join(roots, "node", "left").join(counts, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    first = classed.groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    verdicts = classed.join(first, "root").select(
        "digest", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("keep_row"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return sketches.select("doc_id", "row", "digest", "text_key").join(verdicts, "digest").select(
        "doc_id", "class_id", "n_links", (F.col("row") == F.col("keep_row")).alias("kept"), "text_key"
    )


def drop_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of ``similar_documents``; all columns stay.

    Rows that repeat both id and text of the document kept stay with it.
    """
    kept = similar_documents(docs, threshold).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(kept, same, "left_semi")


def similarity_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_documents(table(spark, source_dir, "documents")).drop("text_key")
