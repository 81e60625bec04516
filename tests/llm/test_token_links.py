"""Token groups of two vocabularies against a version that compares bytes over the whole text."""

from __future__ import annotations

import collections
from itertools import accumulate

import numpy as np
import pytest

from storeledger.llm.corpus import vocabulary
from storeledger.llm.token_links import Aligner, align_tokens, linked_tokens


@pytest.fixture(scope="module")
def aligner():
    return Aligner(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def _groups(aligner, text):
    """Pairs of A ids and B ids of each group."""
    a = aligner.a.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text or "")
    if not text or b"".join(aligner.a_bytes[x] for x in a) != b"".join(aligner.b_bytes[x] for x in b):
        return []
    a_ends, b_ends = (list(accumulate(len(table[x]) for x in ids)) for table, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b)))
    out, i, j = [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        out.append((a[i:k], b[j:m]))
        i, j = k, m
    return out


def _text(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_groups_of_random_texts(aligner):
    draw = np.random.default_rng(6)
    characters = list("    \n\t\r'sétrevmdlAb09_-.,¿Жж²½ª\xa0　\x1c\x85᠎漢\U0001f600<|>…́▁\x00�ﬁ")
    texts = ["".join(draw.choice(characters, draw.integers(0, 16))) for _ in range(5_000)]
    texts += ["<|endoftext|> a", "<s></s><unk>", "<0x0A>", "漢字かな交じり文" * 40]
    for text, groups in zip(texts, aligner.align(texts)):
        assert groups.replace(" ", ",") == _text(_groups(aligner, text)), repr(text)


def test_counts_over_all_texts(spark, aligner):
    # Made-up texts; one has no tokens because the second vocabulary reads its mark as a space.
    texts = ["The cat sat on the mat.", "The cat, the other cat\nand the dog", "Ünïcode 漢字 \U0001f600", None, "", "a▁b", "The cat sat on the mat.", "cat " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    rows = {r.doc_id: r for r in align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).collect()}
    groups = [_groups(aligner, t) for t in texts]
    counts = collections.Counter((a[-1], b[-1]) for g in groups for a, b in g)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, found in enumerate(groups):
        row, linked = rows[i], [(a[-1], b[-1]) for a, b in found]
        assert row.groups == _text(found)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found))
        assert row.n_groups == row.n_links == len(found)
        assert row.n_best == sum(counts[x] == highest[x[1]] for x in linked)
        assert row.count_sum == sum(counts[x] for x in linked)


def test_odd_and_empty_tables(spark, tmp_path):
    odd = spark.createDataFrame([(None, "x y"), (None, "x y"), (1, None), (1, "")], "doc_id long, text string")
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    rows = linked_tokens(spark, str(tmp_path)).collect()
    assert sorted((r.n_a, r.n_best, r.count_sum, len(r.groups_sha256)) for r in rows) == [(0, 0, 0, 0)] * 2 + [(2, 2, 4, 64)] * 2
    assert align_tokens(odd.limit(0), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0
