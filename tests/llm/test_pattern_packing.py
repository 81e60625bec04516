"""Short sequences: each id lies in one piece, nothing but long documents is cut, and few sequences are used."""

from __future__ import annotations

import collections
import zlib

import numpy as np
import pytest

from storeledger.llm import pattern_packing
from storeledger.llm.byte_tokens import ByteTokenizer
from storeledger.llm.corpus import vocabulary

LENGTH = 64


def _check(rows, ids_of, length):
    """Pieces hold the ids of their documents, and sequences have neither gaps nor overlaps."""
    sequences, found = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        assert r.ids_crc32 == zlib.crc32(r.ids)
    for doc, ids in ids_of.items():
        pieces = sorted(found[doc])
        assert sum((p[2] for p in pieces), []) == ids
        assert [p[0] for p in pieces] == list(range(-(-len(ids) // length)))
        assert all(len(p[2]) == length for p in pieces[1:])
    for parts in sequences.values():
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= length
    return len(sequences)


def test_packed_pieces(spark):
    # Made-up texts, among them special-token strings, white space in a row and characters outside the vocabulary.
    texts = [None, "", " ", "a  b \n\n c ", "<|endoftext|> x<|endoftext|>", "naïve Жук 漢字 \U0001f600", "it's we'll 12345", *(f"word{i} " * (i % 90) for i in range(300))]
    file = vocabulary("byte_bpe_50k.json")
    library = ByteTokenizer(file)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(5)
    rows = pattern_packing.pack(docs, file, 2, LENGTH).collect()
    ids = {i: [*library.whole(t or ""), 2] for i, t in enumerate(texts)}
    used = _check(rows, ids, LENGTH)
    assert used <= 1.03 * sum(map(len, ids.values())) / LENGTH + 1


def test_odd_and_empty_tables(spark):
    file = vocabulary("byte_bpe_50k.json")
    odd = spark.createDataFrame([(None, "x"), (None, "x"), (1, None), (1, None)], "doc_id long, text string")
    assert pattern_packing.pack(odd, file, 2).select("sequence_id").distinct().count() == 1
    assert pattern_packing.pack(odd.limit(0), file, 2).count() == 0


@pytest.mark.parametrize("low, high, excess", [(1, 1024, 0.01), (1, 40, 0.01), (513, 1024, 0.01), (7, 8, 0.01), (1, 700, 0.01),
                                               # Three of these are a little longer than a sequence on average, so no packing is full.
                                               (200, 500, 0.03)])
def test_plans_come_close_to_the_least_number_of_sequences(low, high, excess):
    sizes = np.random.default_rng(2).integers(low, high, 50_000)
    plan = pattern_packing.plan_sequences(np.bincount(sizes, minlength=1024), 1024)
    assert not plan.left.any()
    assert sum(0 < n for n in plan.counts) <= len(plan.slots)
    # Either the tokens or the parts longer than half a sequence need so many.
    assert plan.n_sequences <= (1 + excess) * max(sizes.sum() / 1024, (sizes > 512).sum()) + 1


def test_units_equal_the_library():
    """Random strings of characters that the split pattern treats differently."""
    tokens = ByteTokenizer(vocabulary("byte_bpe_50k.json"))
    draw = np.random.default_rng(4)
    characters = list("  \n\t\r'sétrevmdlAb09_-.,¿Жж²½ª\xa0　\x1c\x85᠎漢\U0001f600<|>…́")
    for _ in range(5_000):
        text = "".join(draw.choice(characters, draw.integers(0, 14)))
        assert np.frombuffer(tokens.encode(text), tokens.dtype).tolist() == tokens.whole(text)
