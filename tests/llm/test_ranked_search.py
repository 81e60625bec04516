"""Ranked search against scoring every document."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from storeledger.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, limit):
    counts = [(i, collections.Counter(_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_words = len(counts), sum(c.total() for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_words
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:limit], 1):
            yield item, rank, doc, -score


@pytest.fixture(scope="module")
def docs():
    """Made-up texts of frequent and rare words, with many copies and a few odd ones."""
    draw = np.random.default_rng(12)
    word = lambda: f"w{min(int(draw.pareto(0.7)), 400)}"
    texts = [" ".join(word() for _ in range(int(draw.integers(1, 60)))) for _ in range(600)]
    texts += [texts[5]] * 150 + [None, "", "...", "W1 ÄÖ\xa0x W1, É w2", "w3 " * 5_000]
    return [(i * 7 % 1000, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("leaf, limit", [(4, 50), (128, 50), (4, 3)])
def test_best_documents(spark, docs, monkeypatch, leaf, limit):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "ITEMS", 7)  # several blocks of items
    items = [(i, docs[i * 11][1]) for i in range(18)] + [(90, None), (91, "unseen"), (92, "w1 w2 w3 w1"), (93, "äÖ ÄÖ\xa0x é É")]
    found = ranked_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), limit,
    )
    assert sorted(map(tuple, found.collect())) == sorted(_brute(docs, items, limit))


def test_tree_leaves_branches_out():
    """A rare word leads to its documents without looking at most others."""
    ids = np.arange(5_000)
    term = np.stack([ids % 2, 2 + ids % 50], 1)
    tree = ranked_search.DocumentTree(ids, np.full(5_000, 100), (ids + 1) * 2, term.ravel(), np.ones(10_000, np.int64), 52)
    looked: list[int] = []

    class Ranges(list):
        def __getitem__(self, node):
            looked.append(node)
            return super().__getitem__(node)

    tree.ranges = Ranges(tree.ranges)
    best: list = []
    tree.search(np.array([7]), np.array([100]), best, 50)
    assert sorted(-minus for _, minus in best) == list(range(5, 2_500, 50)) and len(looked) < len(tree.ranges) / 4


def test_odd_and_empty_tables(spark):
    odd = spark.createDataFrame([(None, "x y"), (1, "x"), (1, "x"), (2, None), (3, "z"), (4, "z"), (5, "q")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "x"), (None, "x")], "item_id long, text string")
    rows = [(r["rank"], r.doc_id) for r in ranked_search.search_documents(odd, items).collect()]
    assert sorted(rows) == sorted([(1, 1), (2, 1), (3, None)] * 2, key=lambda r: r[0])
    for found in (ranked_search.search_documents(odd.limit(0), items), ranked_search.search_documents(odd, items.limit(0))):
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
