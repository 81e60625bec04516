"""Repeated passages that begin and end anywhere, and what is compared to find them."""

from __future__ import annotations

import random

import numpy as np

from storeledger.llm import repeated_passages
from tests.llm.test_operators import _brute_passages, _prose


def test_passages_cut_at_any_place(spark):
    """Made-up texts put together from slices of one source, just under, at and over the length that counts."""
    draw, source = random.Random(7), _prose(8, 400) + "ab" * 90 + "é" * 120
    texts = []
    for i in range(120):
        cuts = [(draw.randrange(len(source) - 30), draw.choice([20, 45, 48, 49, 50, 51, 52, 70, 85, 130])) for _ in range(4)]
        texts.append(f"<{i}>".join(source[a : a + n] for a, n in cuts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs).collect()}
    kept = list(_brute_passages(texts))
    assert [bytes(got[i].kept) for i in range(len(texts))] == kept
    assert 0 < sum(map(len, kept)) < sum(len(t.encode()) for t in texts)


def test_rows_of_one_id_keep_what_they_share(spark):
    shared, other = _prose(21, 40), _prose(22, 40)
    docs = spark.createDataFrame([(None, shared), (1, other), (1, other + "!"), (2, "x" + other), (2, shared)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in repeated_passages.drop_repeated_passages(docs).collect())
    a, b = len(shared.encode()), len(other.encode())
    assert got == sorted([(0, a, a), (1, b, b), (1, b + 1, b + 1), (2, b + 1, 1), (2, a, 0)])


def test_few_values_stand_for_a_text():
    """What is shuffled for a text is a small share of its bytes, and its stretches hold each string once."""
    raw = np.frombuffer(_prose(9, 20_000).encode(), np.uint8)
    anchor, name, start, end = repeated_passages.stretches(raw)
    assert len(name) == len(anchor) < len(raw) / 15
    assert start[0] == 0 and end[-1] == len(raw) - repeated_passages.LENGTH + 1 and (start[1:] == end[:-1]).all()
    assert (end - start).max() <= repeated_passages.RUNS
