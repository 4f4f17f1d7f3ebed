"""A text quality classifier: naive Bayes support vectors over n-gram indicators.

Each indicator is scaled by the log ratio of its counts in the two classes. A linear model with
hinge loss is fitted to the scaled indicators by dual coordinate descent. Its margin becomes a
probability by a logistic curve fitted to rows that the model has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh32_intdigest

from rentlens.llm.rows import map_texts, register_cache

BUCKETS = 1 << 18
#: The most labelled rows that a model is fitted to, and every how many of them set the curve.
FIT_ROWS, CURVE_EVERY = 10_000, 4
CACHED_WORDS = 1 << 18
#: Longer words, such as paragraphs of a script without spaces, count as several of this length.
WORD_CHARS = 50
_REPEATED, _AGAIN = 1, 2
_LETTERS, _DIGITS, _RUNS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+"), re.compile(r"([^\w\s])\1+")


class _Words(dict):
    """For each word, the hash of the word and of its shape: runs of letters, digits and signs."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        elif not self:
            register_cache(self.clear)
        shape = _RUNS.sub(r"\1\1", _DIGITS.sub("0", _LETTERS.sub("a", word)))
        value = self[word] = xxh32_intdigest(word) << 32 | xxh32_intdigest(shape)
        return value


_words = _Words()


def indicators(text: str) -> np.ndarray:
    """The hashed n-grams that a text has, each once.

    They are its words, and runs of one to three word shapes in which a word that repeats the
    one before it, or the second one before it, has a shape of its own."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.int64)
    if max(map(len, found)) > WORD_CHARS:
        found = [word[start:start + WORD_CHARS] for word in found for start in range(0, len(word), WORD_CHARS)]
    hashes = np.fromiter(map(_words.__getitem__, found), np.uint64, len(found))
    names, shapes = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
    shapes[2:][names[2:] == names[:-2]] = _AGAIN
    shapes[1:][names[1:] == names[:-1]] = _REPEATED
    runs, grams = shapes, [names * np.uint64(2654435761), shapes]
    for size in (1, 2):
        runs = (runs[:-1] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7)) + shapes[size:]
        grams.append(runs)
    mixed = np.concatenate(grams) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed >> np.uint64(64 - 18)).astype(np.int64)


@dataclass
class QualityModel:
    """ratios: the log-count ratio of each indicator; weights: the linear model on scaled indicators."""
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def scaled(self, present: np.ndarray) -> np.ndarray:
        """A text's indicators times their ratios, at unit length."""
        values = self.ratios[present]
        return values / max(float(np.sqrt(values @ values)), 1e-9)

    def margin(self, present: np.ndarray) -> float:
        return float(self.weights[present] @ self.scaled(present)) + self.bias

    def score(self, present: np.ndarray) -> float:
        """The probability of label 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(present) + self.offset, -500, 500))))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 30) -> QualityModel:
    """Fit a model to texts' indicators and their labels, 0 or 1. The same rows give the same model."""
    curve = np.arange(len(rows)) % CURVE_EVERY == 0
    if len(set(labels[curve])) < 2 or len(set(labels[~curve])) < 2:
        curve[:] = False
    learned = [(rows[i], labels[i]) for i in np.flatnonzero(~curve)]
    counts = np.ones((2, BUCKETS))
    for present, label in learned:
        counts[int(label), present] += 1
    shares = counts / counts.sum(1, keepdims=True)
    model = QualityModel(np.log(shares[1] / shares[0]), np.zeros(BUCKETS), 0.0)

    # Dual coordinate descent: each row's multiplier in turn takes its best value from 0 to cost.
    values = [model.scaled(present) for present, _ in learned]
    multipliers, order = np.zeros(len(learned)), np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(learned)):
            present, label = learned[i]
            sign = 1 if label else -1
            gradient = sign * (model.weights[present] @ values[i] + model.bias) - 1
            best = min(max(multipliers[i] - gradient / (values[i] @ values[i] + 1), 0.0), cost)
            step = (best - multipliers[i]) * sign
            if step:
                model.weights[present] += step * values[i]
                model.bias += step
                multipliers[i] = best
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    if curve.any():
        margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(curve)])
        model.slope, model.offset = _logistic(margins, labels[curve].astype(float))
    return model


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton's method.

    Labels are moved slightly inwards, so that separable rows have a finite curve."""
    ones = labels.sum()
    wanted = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    inputs, found = np.column_stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        spread = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        found = found - np.clip(np.linalg.solve(spread, inputs.T @ (chance - wanted)), -5, 5)
    return float(found[0]), float(found[1])


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit a model to at most fit_rows labelled documents, chosen by a hash of their ids.

    Only the sample's ids are sent to the tasks that read the texts, and only its indicators
    come back. Rows without a label or id are left out. Without any documents, the model knows
    nothing and gives every text 0.5; if there are some but none is labelled, ValueError is raised.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(fit_rows))
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(
        F.broadcast(chosen), "__id")

    def run(batch: Iterable[str]) -> Iterator[tuple]:
        for text in batch:
            yield (indicators(text).astype("<i4").tobytes(),)

    found = sorted(map(tuple, map_texts(texts, run, "present binary", "__id", "__text", ("__label",)).collect()))
    if not found and docs.isEmpty():
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0)
    if not found:
        raise ValueError("no labelled documents to learn from")
    return fit([np.frombuffer(row[2], "<i4") for row in found], np.array([row[1] for row in found]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The id of every row, the columns in keep, and score: the chance of good quality, 0 to 1.

    Only the text counts. NULL and empty texts get the score of a text without any n-gram.
    """
    def run(texts: Iterable[str]) -> Iterator[tuple]:
        for text in texts:
            yield (model.score(indicators(text)),)

    return map_texts(docs, run, "score double", id_col, text_col, keep)


def keep_good(docs: DataFrame, model: QualityModel, least_score: float = 0.7, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """The rows of docs whose text scores at least least_score, with all their columns."""
    def run(texts: Iterable[str]) -> Iterator[tuple]:
        for text in texts:
            yield (model.score(indicators(text)) >= least_score,)

    others = tuple(c for c in docs.columns if c != id_col)
    return map_texts(docs, run, "__good boolean", id_col, text_col, others).where("__good").select(docs.columns)
