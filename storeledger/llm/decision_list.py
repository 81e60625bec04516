"""Quality rules learned as an ordered decision list over text statistics.

Sequential covering: a rule grows one threshold at a time, always taking the
one with the highest information gain, until it covers no good document of
the growing set; it is then pruned on rows set aside, kept if it holds there
too, and the next rule is learned from what it leaves.  The list becomes one
Spark conditional expression, so rating the corpus needs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.corpus import stored, table

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a window of eight that occurs twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    seen: set = set()
    again = {w for w in windows if w in seen or seen.add(w)} if len(set(windows)) < len(windows) else seen
    if not again:
        return 0
    marks = np.zeros(len(words) + 1, np.int64)
    for i, w in enumerate(windows):
        if w in again:
            marks[i] += 1
            marks[min(i + WINDOW, len(words))] -= 1
    return int(np.count_nonzero(np.cumsum(marks)[:-1]))


def _counts(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    blanks = len(raw) - len(raw.translate(None, BLANKS))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), _repeated_words(words)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``COUNTS`` (bigint) for every document; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([_counts(t or "") for t in batch.column(1).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *COUNTS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def features() -> dict[str, Column]:
    """What the rules may test, each independent of the text's length."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Condition:
    """``feature`` >= or < ``threshold``."""

    feature: int
    at_least: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        above = x[:, self.feature] >= self.threshold
        return above if self.at_least else ~above


def _covers(rule: Sequence[Condition], x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for condition in rule:
        out &= condition.holds(x)
    return out


def _best_condition(x: np.ndarray, bad: np.ndarray) -> Condition | None:
    """The threshold with the highest gain in information about the bad rows it covers."""
    p0, n0 = bad.sum(), (~bad).sum()
    best, found = 1e-9, None
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        values, flags = x[order, j], bad[order]
        cuts = np.flatnonzero(np.diff(values) > 0) + 1
        if not len(cuts):
            continue
        below_p = np.cumsum(flags)[cuts - 1]
        below_n = cuts - below_p
        for at_least, p, n in ((True, p0 - below_p, n0 - below_n), (False, below_p, below_n)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(p + n, 1)) - np.log2(p0 / (p0 + n0))), 0)
            if gain.max() > best:
                k = int(gain.argmax())
                best = gain[k]
                found = Condition(j, at_least, float((values[cuts[k] - 1] + values[cuts[k]]) / 2))
    return found


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.95, seed: int = 1) -> list[list[Condition]]:
    """Ordered rules that cover bad rows; each is right on ``precision`` of the rows set aside that it covers."""
    held = np.random.default_rng(seed).random(len(x)) < 1 / 3
    grow_x, grow_bad, prune_x, prune_bad = x[~held], bad[~held], x[held], bad[held]
    rules: list[list[Condition]] = []
    while grow_bad.any():
        rule: list[Condition] = []
        inside = np.ones(len(grow_x), bool)
        while (~grow_bad[inside]).any():
            condition = _best_condition(grow_x[inside], grow_bad[inside])
            if condition is None:
                break
            rule.append(condition)
            inside &= condition.holds(grow_x)

        def worth(size: int) -> float:
            hit = prune_bad[_covers(rule[:size], prune_x)]
            return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

        rule = rule[: max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))] if rule else rule
        hit = prune_bad[_covers(rule, prune_x)]
        if not rule or not len(hit) or hit.mean() < precision:
            break
        rules.append(rule)
        left, left_held = ~_covers(rule, grow_x), ~_covers(rule, prune_x)
        grow_x, grow_bad, prune_x, prune_bad = grow_x[left], grow_bad[left], prune_x[left_held], prune_bad[left_held]
    return rules


def as_expression(rules: list[list[Condition]], columns: Sequence[Column]) -> Column:
    """Number of the first rule that holds (from 1), or 0: one ``CASE WHEN``."""
    out = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for c in rule:
            holds = holds & (columns[c.feature] >= c.threshold if c.at_least else columns[c.feature] < c.threshold)
        out = out.when(holds, number)
    return out.otherwise(0)


def rate(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Counts, ``base_failed``, ``rule`` (the rule that rejects it, or 0) and ``kept`` of every document.

    Rules are learned from at most ``max_labelled`` rows of ``labels``
    (``doc_id``, ``quality`` 0 or 1), taken in hash order; null labels are
    left out.  Without labels, or with only one kind, there are no rules and
    the base decides alone.
    """
    counts = stored(text_counts(docs), "text-counts")
    names, columns = zip(*features().items())
    rows = (
        counts.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        .select("quality", *[c.cast("double").alias(n) for n, c in zip(names, columns)]).toPandas()
    )
    rules = learn_rules(rows[list(names)].to_numpy(float), rows["quality"].to_numpy() == 0) if len(rows) else []
    return (
        counts.withColumn("base_failed", base_failed())
        .withColumn("rule", as_expression(rules, columns))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate all documents with rules learned from the labelled ones."""
    return rate(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
