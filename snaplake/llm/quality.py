"""Quality scores by logistic regression over hashed word n-grams.

Features are single words and pairs of neighbours, each as written and by its outline ("Aa", "A!"),
so that unseen words still say how a text is set. Their hashes are the columns of a sparse vector,
and a score is its dot product with the weights.

Weights are learned by follow-the-regularised-leader updates, one document at a time. The sample of
labelled documents is bounded; its parts are learned side by side and their weights averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.common import checkpointed

WIDTH = 1 << 18
PART_ROWS = 2_000
PART_UPDATES = 8_000  # small samples are passed over more often
KNOWN_WORDS = 400_000
LONGEST_KNOWN = 64
PRIOR = 1.5  # log-odds of a text of which nothing is known: good until labels say otherwise


class Hashed(dict):
    """Maps a word to the hashes of itself and of its outline."""

    def __missing__(self, word: str) -> tuple[int, int]:
        outline = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", lambda c: "A" if c[0].isupper() else "a", re.sub(r"\d", "0", word)))
        hashes = crc32(word.encode()), crc32(outline.encode(), 1)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) <= LONGEST_KNOWN:
            self[word] = hashes
        return hashes


@lru_cache(maxsize=1)
def _hashed() -> Hashed:
    return Hashed()


def features(text: str | None) -> np.ndarray:
    """The columns of a text's n-grams, one for each place; empty for a text without words."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    hashes = np.array(list(map(_hashed().__getitem__, words)), dtype=np.uint64).reshape(-1, 2)
    before, after = hashes[:-1], hashes[1:]
    pairs = before * np.uint64(0x9E3779B97F4A7C15) + after * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs[:, 1] += (before[:, 0] == after[:, 0]) * np.uint64(0x165667B19E3779F9)  # the same word again
    return np.concatenate([hashes.ravel() % np.uint64(WIDTH), (pairs >> np.uint64(40)).ravel() % np.uint64(WIDTH)]).astype(np.int64)


def log_odds(weights: np.ndarray, columns: np.ndarray) -> float:
    """The dot product of the weights (the last one is the intercept) and a text's mean n-gram."""
    return PRIOR + weights[-1] + (weights[columns].sum() / len(columns) if len(columns) else 0.0)


class FollowTheLeader:
    """Logistic regression with per-coordinate rates; small weights stay at exactly zero."""

    def __init__(self, rate: float = 2.0, smooth: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> None:
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.sums, self.squares, self.weights = (np.zeros(WIDTH + 1) for _ in range(3))

    def update(self, columns: np.ndarray, label: int) -> None:
        """Learn from one document."""
        at, counts = np.unique(columns, return_counts=True)
        at, values = np.append(at, WIDTH), np.append(counts / max(len(columns), 1), 1.0)
        slope = (_probability(log_odds(self.weights, columns)) - label) * values
        squares = self.squares[at] + slope**2
        change = (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate
        self.sums[at] += slope - change * self.weights[at]
        self.squares[at] = squares
        pull = np.sign(self.sums[at]) * self.l1 - self.sums[at]
        self.weights[at] = np.where(
            np.abs(self.sums[at]) > self.l1, pull / ((self.smooth + np.sqrt(squares)) / self.rate + self.l2), 0.0
        )


def _probability(odds: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text) that have a label in ``labels`` (doc_id, label).

    Takes at most ``max_rows`` labelled documents, chosen by a hash of the id. NULL labels are left
    out. Without any labelled document all weights are zero.
    """
    sample = checkpointed(labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    parts = sample.count() // PART_ROWS + 1
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).alias("part")
    rows = docs.join(F.broadcast(sample), "doc_id").select(part, "doc_id", "text", "label")

    def learned(group: pa.Table) -> pa.Table:
        model = FollowTheLeader()
        group = group.sort_by("doc_id")
        seen = [(features(text), label) for text, label in zip(group["text"].to_pylist(), group["label"].to_pylist())]
        order = np.random.default_rng(0)
        for _ in range(-(-PART_UPDATES // len(seen))):
            for i in order.permutation(len(seen)):
                model.update(*seen[i])
        at = np.flatnonzero(model.weights)
        return pa.table({"at": at, "weight": model.weights[at]})

    weights = np.zeros(WIDTH + 1)
    means = rows.groupBy("part").applyInArrow(learned, "at long, weight double").groupBy("at").agg(F.sum("weight") / parts)
    for at, weight in means.collect():  # at most WIDTH + 1 rows
        weights[at] = weight
    return weights


def scores(weights: np.ndarray, docs: DataFrame, text: Column) -> Column:
    """The probability that a text is good, from 0 to 1. NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([_probability(log_odds(shared.value, features(t.as_py()))) for t in texts], pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter of all ids whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_of(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = 16_000,
) -> Column:
    """The score of each of ``docs`` by weights learned from those that have a label."""
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.where(~held_out(F.col(id_col))).select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    return scores(train(plain, known, max_rows), docs, F.col(text_col))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", max_rows: int = 16_000,
) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 if the score is ``threshold`` or more).

    ``labels`` has the ids of some documents and their label, 1 for good ones. A quarter of all ids
    is held out: their labels are never learned from, so they can tell how good the scores are.
    Scores depend on the text alone. Texts without words get the score of an average text. An empty
    table gives an empty result.
    """
    score = score_of(docs, labels, id_col, text_col, label_col, max_rows)
    doc_id = F.col(id_col)
    return docs.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, **columns: str) -> DataFrame:
    """The documents that :func:`score_quality` predicts to be good, with their own columns."""
    return docs.where(score_of(docs, labels, **columns) >= threshold)
