"""A quality classifier trained without hand-made labels.

Several heuristic labellers vote on every document: good, junk, or no
opinion.  Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeller is, and from that how likely each
pattern is a good document.  These posterior labels train a linear scorer
over hashed byte trigrams, which then scores every whole text.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.corpus import stored, table

#: Hashed trigrams, then the shares of distinct words, in tenths.
TRIGRAMS, SHARES = 2048, 11
JUNK, GOOD, SILENT = 0, 1, 2
#: Two or more marks in a row, or a bar between words.
BROKEN_WORD = re.compile(rb"[!-/:-@\[-`{-~]{2,}| \| ")
CAPITALS = bytes(range(65, 91))


def _junk_from(value: float, limit: float) -> int:
    return JUNK if value >= limit else SILENT


def votes(text: str) -> list[int]:
    """The labellers' votes on one text.  Their grounds overlap, which is what lets them check each other."""
    raw = text.encode()
    words, lines = raw.split(), raw.split(b"\n")
    n, size = max(len(words), 1), max(len(raw), 1)
    broken = len(BROKEN_WORD.findall(raw)) / n
    return [
        _junk_from(1 - len(raw.translate(None, b"#*$%&|<>")) / size, 0.03),
        GOOD if words and broken < 0.1 else _junk_from(broken, 0.25),
        _junk_from(1 - len(raw.translate(None, CAPITALS)) / size, 0.3),
        _junk_from(raw.count(b"!") / size, 0.04),
        # Long texts repeat words by nature.
        _junk_from(1 - len(set(words)) / n if 20 <= n <= 2000 else 0, 0.65),
        _junk_from(sum(map(operator.eq, words, words[1:])) / n, 0.15),
        _junk_from(1 - len(set(lines)) / len(lines) if len(lines) > 3 else 0, 0.3),
    ]


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of a good document for each vote pattern (rows of ``votes``)."""
    # Start from a plain majority; silence leans towards good, as most labellers only report junk.
    good = np.clip(0.8 - 0.35 * (votes == JUNK).sum(1), 0.05, 0.95)
    total = counts.sum()
    for _ in range(rounds):
        log_odds = 0.0
        sides = [counts * good, counts * (1 - good)]
        for j in range(votes.shape[1]):
            chance = [np.bincount(votes[:, j], side, 3) + 1 for side in sides]
            p, q = (c / c.sum() for c in chance)
            log_odds = log_odds + np.log(p[votes[:, j]] / q[votes[:, j]])
        prior = (sides[0].sum() + 1) / (total + 2)
        good = 1 / (1 + np.exp(-np.clip(log_odds + np.log(prior / (1 - prior)), -30, 30)))
    return good


def _features(texts: list[str]) -> Iterator[np.ndarray]:
    """Shares of hashed trigrams and the share of distinct words, one vector per text."""
    for text in texts:
        x = np.zeros(TRIGRAMS + SHARES, np.float32)
        raw = text.encode()
        b = np.frombuffer(raw, np.uint8).astype(np.uint32)
        if len(b) > 2:
            h = (b[:-2] * 0x1003F + b[1:-1] * 0x101 + b[2:]) * np.uint32(2654435761) >> np.uint32(21)
            x[:TRIGRAMS] = np.bincount(h, minlength=TRIGRAMS) / len(h)
        words = raw.split()
        if words:
            x[TRIGRAMS + 10 * len(set(words)) // len(words)] = 1
        yield x


def fit_scorer(x: np.ndarray, good: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model fitted to probabilities by gradient descent."""
    mean, scale = x.mean(0), x.std(0) + 1e-4
    z = (x - mean) / scale
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    speed, slope = np.zeros_like(w), 0.0
    rate = np.float32(4 / x.shape[1])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(z @ w + b, -30, 30))) - good
        speed = 0.9 * speed + (z.T @ error.astype(np.float32) / len(x) + penalty * w)
        slope = 0.9 * slope + error.mean()
        w, b = w - rate * speed * 10, b - 0.5 * slope
    return w / scale, float(b - (mean / scale) @ w)


def fit_quality_model(docs: DataFrame, max_training: int = 6_000) -> tuple[np.ndarray, float]:
    """Weights and bias of the scorer, learned from the votes on ``docs``.

    Labeller reliability is estimated over all documents; the scorer is
    trained on at most ``max_training`` of them, taken in hash order.  An
    empty table gives a scorer that finds nothing wrong.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = [votes(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(given, pa.list_(pa.int32()))], ["doc_id", "votes"])

    voted = stored(docs.select("doc_id", "text").mapInArrow(vote, f"doc_id {id_type}, votes array<int>"), "votes")
    seen = voted.groupBy("votes").count().toPandas()  # at most 3 ** labellers rows
    if not len(seen):
        return np.zeros(TRIGRAMS + SHARES, np.float32), 0.0
    patterns = np.array(seen["votes"].tolist())
    posterior = fit_label_model(patterns, seen["count"].to_numpy(float))
    known = {tuple(p): float(g) for p, g in zip(patterns.tolist(), posterior)}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            good = [known[tuple(votes(t))] for t in texts]
            x = [v.tobytes() for v in _features(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(good), pa.array(x, pa.binary())], ["good", "x"])

    chosen = F.broadcast(voted.select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id").limit(max_training))
    sample = docs.join(chosen, "doc_id", "left_semi").select("text").mapInArrow(features, "good double, x binary").toPandas()
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, TRIGRAMS + SHARES)
    return fit_scorer(x, sample["good"].to_numpy())


def _scores(texts: list[str | None], model: tuple[np.ndarray, float]) -> np.ndarray:
    weights, bias = model
    logits = np.array([x @ weights + bias for x in _features([t or "" for t in texts])], float)
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (probability of a good document) and ``kept`` (at least one half) of every row.

    A null text counts as empty.  Rows are scored one by one, so repeated
    rows score alike.
    """
    model = fit_quality_model(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1).to_pylist(), model))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
        .withColumn("kept", F.col("score") >= 0.5)
    )


def drop_junk(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``score_quality`` rejects; all columns stay."""
    model, place = fit_quality_model(docs), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place).to_pylist(), model) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents."""
    return score_quality(table(spark, source_dir, "documents"))
