"""The highest-scoring documents for each item of a query set.

Documents are reduced to the terms that any item has, and these are brought
into one order, the most frequent first.  Documents that begin alike then
share a path in a tree.  Each node knows the greatest frequency of every term
below it and the least length factor, which bounds the score of all its
documents.  An item is searched depth first, the most promising branch first,
and a branch that can't reach the worst of the best so far is left out.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.corpus import stored, table

#: Items searched in one pass over the documents; their terms are sent to every task.
ITEMS = 1_000
#: Documents in one tree, and in one of its leaves (copies can make it larger).
TREE, LEAF = 20_000, 128
#: Null ids are compared as the least number.
NULL_ID = -(1 << 63)
#: ASCII letters in lower case, digits, and all other ASCII characters as spaces; bytes beyond ASCII stay.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters and digits and of any other characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


def values(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to the score per unit of its weight; more if it is more frequent or ``m`` is less."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class DocumentTree:
    """Documents as paths of terms, searched by branch and bound.

    ``ends`` says where each document's terms and frequencies end; terms are
    numbered by frequency, so that small numbers come first in a path.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, ends: np.ndarray, term: np.ndarray, tf: np.ndarray, n_terms: int):
        sizes = np.diff(ends, prepend=0)
        by_path = np.lexsort((term, np.repeat(np.arange(len(ids)), sizes)))
        term, tf = term[by_path], tf[by_path]
        packed = term.astype(">u4").tobytes()
        paths = [packed[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist())]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__))
        self.ids, self.m, sizes = ids[order], m[order], sizes[order]
        self.ends = np.append(0, np.cumsum(sizes))
        moved = np.repeat(ends[order] - self.ends[1:], sizes) + np.arange(len(term))
        self.term, self.tf = term[moved], tf[moved]
        self._branch([paths[i] for i in order.tolist()])
        self._bound(n_terms)

    def _branch(self, paths: list[bytes]) -> None:
        """Nodes as ranges of documents; the children of a node stand in a row."""
        self.ranges, self.children = [(0, len(paths))], []
        for lo, hi in self.ranges:
            first = len(self.ranges)
            if hi - lo > LEAF and paths[lo] != paths[hi - 1]:
                # In sorted order, what the first and the last share is shared by all.
                a, b = (np.frombuffer(paths[i], ">u4") for i in (lo, hi - 1))
                short = min(len(a), len(b))
                fork = 4 * int(np.append(a[:short] != b[:short], True).argmax())
                start, now = lo, paths[lo][fork : fork + 4]
                edges = [lo]
                for i in range(lo + 1, hi):
                    if (step := paths[i][fork : fork + 4]) != now:
                        edges.append(i)
                        now = step
                edges.append(hi)
                # Small neighbours go into one leaf.
                for before, edge in zip(edges, edges[1:]):
                    if edge - start > LEAF and before > start:
                        self.ranges.append((start, before))
                        start = before
                self.ranges.append((start, hi))
            self.children.append((first, len(self.ranges)))

    def _bound(self, n_terms: int) -> None:
        """Greatest frequencies, least ``m`` and least id below each node."""
        n = len(self.ranges)
        self.most, self.least_m, self.least_id = np.zeros((n, n_terms), np.int32), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for node in range(n - 1, -1, -1):
            (lo, hi), (first, last) = self.ranges[node], self.children[node]
            if first == last:
                a, b = self.ends[lo], self.ends[hi]
                np.maximum.at(self.most[node], self.term[a:b], self.tf[a:b])
            else:
                self.most[first:last].max(0, out=self.most[node])
            self.least_m[node], self.least_id[node] = self.m[lo:hi].min(), self.ids[lo:hi].min()

    def search(self, wanted: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], limit: int) -> None:
        """Bring ``best``, a heap of (score, -id), up to date with the documents of this tree."""
        weight_of = np.zeros(self.most.shape[1], np.int64)
        weight_of[wanted] = weights
        stack = [(np.iinfo(np.int64).max, 0)]
        while stack:
            bound, node = stack.pop()
            if len(best) == limit and (bound, -int(self.least_id[node])) < best[0]:
                continue
            first, last = self.children[node]
            if first < last:
                bounds = values(self.most[first:last, wanted].astype(np.int64), self.least_m[first:last, None]) @ weights
                for i in np.argsort(bounds, kind="stable").tolist():
                    if bounds[i] > 0:
                        stack.append((int(bounds[i]), first + i))
                continue
            lo, hi = self.ranges[node]
            a, b = self.ends[lo], self.ends[hi]
            weight = weight_of[self.term[a:b]]
            hit = np.flatnonzero(weight)
            doc = np.searchsorted(self.ends[lo + 1 : hi + 1], hit + a, "right")
            scores = np.zeros(hi - lo, np.int64)
            np.add.at(scores, doc, weight[hit] * values(self.tf[a:b][hit], self.m[lo:hi][doc]))
            good = np.flatnonzero(scores > 0 if len(best) < limit else scores >= best[0][0])
            for found in zip(scores[good].tolist(), (-self.ids[lo:hi][good].astype(object)).tolist()):
                if len(best) < limit:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _search_block(docs: DataFrame, items: list[Row], limit: int) -> DataFrame:
    """The best documents for some items, by their place in the list."""
    wanted = [set(terms(item["text"])) for item in items]
    number = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                found = terms(text)
                counts = Counter(map(number.get, found))
                counts.pop(None, None)
                rows.append((len(found), np.array([*counts.keys()], "<i4").tobytes(), np.array([*counts.values()], "<i4").tobytes()))
            n, term, tf = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(term, pa.binary()), pa.array(tf, pa.binary())], ["doc_id", "n", "term", "tf"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(number), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=len(number))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "df"])

    vectors = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(restrict, "doc_id bigint, n bigint, term binary, tf binary"), "term-vectors"
    ).where("n > 0")
    n_docs, n_words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    df = np.zeros(len(number), np.int64)
    for term, n in vectors.select("term").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    place = np.argsort(np.argsort(-df, kind="stable"))  # 0 for the most frequent term
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    searches = []
    for found in wanted:
        mine = np.array(sorted(number[t] for t in found), np.int64)
        searches.append((place[mine], weights[mine]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in searches]
        for whole in batches:
            for i in range(0, len(whole), TREE):
                batch = whole.slice(i, TREE)
                term, tf = (b"".join(batch.column(c).to_pylist()) for c in (2, 3))
                ends = np.cumsum([len(t) // 4 for t in batch.column(2).to_pylist()])
                m = 50 + 50 * batch.column(1).to_numpy() * n_docs // n_words
                ids = batch.column(0).fill_null(NULL_ID).to_numpy()
                tree = DocumentTree(ids, m, ends, place[np.frombuffer(term, "<i4")], np.frombuffer(tf, "<i4").astype(np.int64), len(number))
                for (mine, weight), found in zip(searches, best):
                    tree.search(mine, weight, found, limit)
        rows = [(i, -minus, score) for i, found in enumerate(best) for score, minus in found]
        item, doc, score = zip(*rows) if rows else ((), (), ())
        doc = pa.array([None if d == NULL_ID else d for d in doc], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), doc, pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item int, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, limit: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``limit`` best documents for each row of ``items``.

    A term weighs more the fewer documents have it; its frequency in a
    document counts less and less, and less in long documents.  Equal scores
    are ranked by ascending ``doc_id``, null first; only scores above 0 count.
    Rows of ``docs`` are ranked one by one, so repeated rows appear each time,
    and a repeated item is answered each time.  A null text has no terms.
    """
    spark, out = docs.sparkSession, None
    rows = items.select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, ITEMS)):
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
        best = _search_block(docs, block, limit).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
        named = best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        out = named if out is None else out.union(named)
    if out is None:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score"))
    return out


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
