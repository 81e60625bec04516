"""Each corpus operator against a brute-force version or an exact round trip, odd rows included."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeledger.llm import (
    curve_packing, decision_list, exact_copies, license_scan, piece_codec,
    pseudonyms, repeated_passages, similar_texts, token_store, weak_quality,
)
from storeledger.llm.corpus import vocabulary
from storeledger.session import new_work_dir

SCHEMA = "doc_id long, text string, keep_id string, row string"


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioustrné") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty, null and unusual ones."""
    base, passage = _prose(1, 200), _prose(2, 30)
    near = base.replace(base.split()[100], "changed", 1)
    long = _prose(3, 20_000)
    return [base, base, near, _prose(4, 80) + passage, passage + "\n" + _prose(5, 90), None, "", " ", "two words", "Don't\tstop   <|x|> ▁ 12345!",
            "\U0001f600é" * 9, long, long[:4000], "a" * 300, base]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, null ids and repeated ids."""
    return spark.createDataFrame([(None, "some text", None, "r"), (1, None, None, "r"), (1, None, None, "r"), (1, "other text", None, "r")], SCHEMA)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_pieces_equal_the_library(docs, odd, texts):
    import sentencepiece

    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = _by_id(piece_codec.encode_and_decode(docs, model))
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (got[i * 3].ids, got[i * 3].decoded) == (ids, library.decode(ids))
    assert piece_codec.encode_and_decode(odd, model).count() == 4


def _ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary("word_bpe_49k.json")).encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(docs, odd, texts):
    rows = curve_packing.pack(docs, vocabulary("word_bpe_49k.json"), 2, 512).collect()
    sequences, found = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(found[i * 3])), []) == [*_ids(text), 2]
    for n, parts in sequences.items():
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 512 or n == max(sequences)
    assert curve_packing.pack(odd, vocabulary("word_bpe_49k.json"), 2).count() == 4


def test_pipeline_keeps_the_token_ids(spark, docs, texts):
    found = collections.defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        assert r.ids_crc32 == zlib.crc32(r.ids)
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(found[i * 3])), []) == [*_ids(text), 2]


def test_hilbert_neighbours_are_one_step_apart():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curve_packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_token_store_reads_back_by_key(spark, docs, odd, texts):
    folder = new_work_dir(spark, "store")
    written = token_store.write_token_store(docs, folder, vocabulary("word_bpe_49k.json"), 1)
    got = _by_id(token_store.read_token_store(written, folder))
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i * 3].ids, "<u4").tolist() == [*_ids(text), 1]
    absent = written.withColumn("doc_id", F.col("doc_id") + 1)
    assert token_store.read_token_store(absent, folder).where("ids is not null").count() == 0
    folder = new_work_dir(spark, "store")
    written = token_store.write_token_store(odd, folder, vocabulary("word_bpe_49k.json"), 1)
    assert token_store.read_token_store(written, folder).where("ids is not null").count() == 4


def test_perfect_hash_fills_every_slot():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 5000, np.uint64)
    assert sorted(token_store.PerfectHash.build(keys).slots(keys)) == list(range(5000))


def _brute_passages(texts, n=50):
    seen: set = set()
    for text in texts:
        raw = (text or "").encode()
        windows, gone = [raw[i : i + n] for i in range(len(raw) - n + 1)], bytearray(len(raw))
        for i, w in enumerate(windows):
            if w in seen:
                gone[i : i + n] = b"\1" * n
        seen.update(windows)
        yield bytes(c for c, g in zip(raw, gone) if not g)


def test_repeated_passages_go(docs, odd, texts):
    got = _by_id(repeated_passages.drop_repeated_passages(docs))
    assert [got[i * 3].kept for i in range(len(texts))] == list(_brute_passages(texts))
    assert repeated_passages.drop_repeated_passages(odd).count() == 4


def test_exact_copies(docs, odd, texts):
    last = {t or "": i * 3 for i, t in enumerate(texts)}
    size = collections.Counter(t or "" for t in texts)
    for r in exact_copies.mark_copies(docs).collect():
        text = texts[r.doc_id // 3] or ""
        assert (r.keep_id, r.group_size, r.kept) == (last[text], size[text], r.doc_id == last[text])
    dropped = exact_copies.drop_copies(docs)
    assert dropped.columns == docs.columns and {r.doc_id for r in dropped.collect()} == set(last.values())
    assert exact_copies.mark_copies(odd).where("kept").count() == exact_copies.drop_copies(odd).count() == 3


def _runs(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(docs, odd, texts):
    sets = [_runs(t) for t in texts]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) if a | b else True
    links = [sum(alike(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    got = _by_id(similar_texts.similar_documents(docs))
    assert [got[i * 3].n_links for i in range(len(texts))] == links
    assert all(alike(sets[r.doc_id // 3], sets[r.class_id // 3]) for r in got.values())
    assert similar_texts.drop_similar(docs).count() == len({r.class_id for r in got.values()})
    assert similar_texts.drop_similar(odd).columns == odd.columns


def test_links_in_a_large_family_of_near_copies(spark):
    """Most variants of one text are alike only to the text itself, at 0.815."""
    draw, words = random.Random(8), _prose(9, 200).split()
    family = [words]
    for i in range(3000):
        places = draw.sample(range(4, 196, 6), 4)
        family.append([f"new{i}x{j}" if j in places else w for j, w in enumerate(words)])
    sets = [_runs(" ".join(f)) for f in family]
    shared = sorted(sets[0])
    held = np.array([[w in s for w in shared] for s in sets], np.float32)
    common, sizes = held @ held.T, np.array([len(s) for s in sets])
    links = (common >= 0.8 * (sizes[:, None] + sizes - common)).sum(1) - 1
    assert links[0] == 3000 and np.median(links) < 10
    rows = spark.createDataFrame([(i, " ".join(f)) for i, f in enumerate(family)], "doc_id long, text string").repartition(8)
    got = _by_id(similar_texts.similar_documents(rows))
    assert [got[i].n_links for i in range(len(family))] == links.tolist()
    assert {r.class_id for r in got.values()} == {0}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    rows = ["Call +1 (316) 555-2121, card 4111 1111 1111 1111.", "+1 (316) 555-2121 born 1990-02-28", "31.02.1999 4111111111111112 1.2.3.400", None, ""]
    out = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in out] == [2, 2, 0, 0, 0]
    assert out[0].text[5:22] == out[1].text[:17] != rows[1][:17]
    assert [len(r.text) for r in out[:2]] == [len(t) for t in rows[:2]] and [r.text for r in out[2:]] == rows[2:]
    days = spark.range(27 * 5411).select(pseudonyms.feistel(F.col("id"), F.lit(27), F.lit(5411), F.lit("key")).alias("p"))
    assert days.agg(F.count_distinct("p")).first()[0] == 27 * 5411


def test_license_notices(spark):
    notice = license_scan.NOTICES["GPL-3.0"]
    rows = [_prose(6, 300) + "\n" + notice + "\n" + _prose(7, 50), notice.replace("This work is", "The work was"), "the license of the work", None, ""]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "GPL-3.0"), (1, "GPL-3.0")]
    assert found[0].notice == notice.rstrip(".") and found[0].coverage == 1


@pytest.mark.parametrize("notice", ["Licensed under the MIT License", "Distributed under the MIT License"])
def test_license_notice_at_exactly_the_threshold(notice):
    found = list(license_scan.Scanner(license_scan.NOTICES, 0.8).scan(notice))
    assert [(name, coverage) for name, coverage, _, _ in found] == [("MIT", 0.8)]


def test_each_license_is_found_under_its_own_name():
    scanner = license_scan.Scanner(license_scan.NOTICES, 0.8)
    for name, notice in license_scan.NOTICES.items():
        assert [found[0] for found in scanner.scan(notice)] == [name]
    assert not scanner.scan(license_scan.NOTICES["GPL-3.0"].replace("3", "1"))


def test_counts_of_repeated_windows(spark):
    words = [f"w{i}" for i in range(30)]
    text = " ".join([*words, *words[:9]]) + "\n \nend\nend"
    row = decision_list.text_counts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (41, 1, 18)


@pytest.mark.parametrize("operator", ["rules", "weak labels"])
def test_quality_agrees_with_labels(spark, data_root, operator):
    source = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    if operator == "rules":
        # Rules from three quarters of the labels are judged on the rest.
        held = F.col("doc_id") % 4 == 0
        rated = decision_list.rate(spark.read.parquet(f"{source}/documents.parquet"), labels.where(~held)).where(~F.col("base_failed"))
        labels = labels.where(held)
    else:
        rated = weak_quality.quality_scores(spark, source)
    right = rated.join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    words = vocabulary("word_bpe_49k.json")
    for out in (
        piece_codec.encode_and_decode(empty, vocabulary("piece_bpe_32k.model")), decision_list.rate(empty, labels),
        curve_packing.pack(empty, words, 2), repeated_passages.drop_repeated_passages(empty), exact_copies.mark_copies(empty),
        exact_copies.drop_copies(empty), weak_quality.score_quality(empty), weak_quality.drop_junk(empty),
        similar_texts.similar_documents(empty), pseudonyms.pseudonymise(empty, "key"), license_scan.scan_licenses(empty),
        token_store.read_token_store(token_store.write_token_store(empty, new_work_dir(spark, "store"), words, 1), "unused"),
    ):
        assert out.count() == 0
