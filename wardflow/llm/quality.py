"""Quality scores by Naive Bayes support vectors.

Texts become indicators of byte n-grams and of repeated words. Each indicator is scaled by the log ratio
of its counts in the two classes (Naive Bayes), each text is scaled to length one, and dual coordinate
descent fits a linear hinge-loss model to them. A logistic curve turns margins into scores from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, read_table, whole_text

#: Hashed indicators.
WIDTH = 1 << 18
#: Labelled texts to learn from, at most; a few tens of megabytes on the driver.
TRAINING_ROWS = 12_000
#: Lengths of the word n-grams of one repeated word that count as indicators.
REPEATS = (2, 3, 5, 8)


@lru_cache(maxsize=1)
def _last_seen() -> np.ndarray:
    return np.zeros(WIDTH, np.int32)


def longest_run(words: list[str]) -> int:
    """The most times that one word stands in a row."""
    if not any(map(str.__eq__, words, words[1:])):
        return 1
    return max(len(list(run)) for _, run in groupby(words))


def indicators(text: str) -> np.ndarray:
    """The distinct hashed n-grams of 1 to 4 bytes of a whole text, and one indicator for each of the
    word n-grams that consist of one repeated word, by length."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    found, gram = [data], data
    for n in range(1, 4):
        gram = gram[:-1] * np.uint32(0x9E3779B1) + data[n:]
        found.append((gram ^ gram >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(14))
    words = text.split()
    extra = [n for n in REPEATS if n <= longest_run(words)]
    keys = np.concatenate([*found, np.array(extra, np.uint32) + np.uint32(300)])
    # Each n-gram notes its last position in a table; those that find their own are distinct.
    at, last = np.arange(len(keys), dtype=np.int32), _last_seen()
    last[keys] = at
    return keys[last[keys] == at].astype(np.int32)


@dataclass
class SupportVectors:
    """A fitted model: weight per indicator (ratio times hinge weight), ratio, and logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float

    def margin(self, text: str) -> float:
        seen = indicators(text)
        if not len(seen):
            return 0.0
        ratios = self.ratios[seen]
        return float(self.weights[seen].sum() / (np.sqrt(ratios @ ratios) + 1e-9))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.margin(text) + self.shift))))


def logistic_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, by Newton's method, with a little shrinkage."""
    x, beta = np.c_[margins, np.ones(len(margins))], np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float, passes: int, seed: int = 0) -> np.ndarray:
    """Weights of a linear model under squared hinge loss, by dual coordinate descent."""
    w, alpha, order = np.zeros(WIDTH), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            step = (signs[i] * (w[rows[i]] @ values[i]) - 1 + alpha[i] / (2 * cost)) / (1 + 1 / (2 * cost))
            change = max(alpha[i] - step, 0.0) - alpha[i]
            if change:
                alpha[i] += change
                w[rows[i]] += change * signs[i] * values[i]
    return w


def fit(texts: list[str], labels: list[int], cost: float = 1.0, passes: int = 8) -> SupportVectors:
    """Fit the model; with labels of one class only, every text scores that class's share."""
    y = np.array(labels)
    rows = [indicators(t) for t in texts]
    counts = [np.bincount(np.concatenate([np.empty(0, int), *(r for r, k in zip(rows, y, strict=True) if k == c)]), minlength=WIDTH) + 1.0 for c in (0, 1)]
    ratios = (np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())).astype(np.float32)
    if len(set(labels)) < 2:
        return SupportVectors(np.zeros(WIDTH), ratios, 1.0, 5.0 if 1 in labels else -5.0)
    values = [(r := ratios[x]) / (np.sqrt(r @ r) + 1e-9) for x in rows]
    # The curve is fitted to margins of texts that the weights have not seen.
    half = np.arange(len(rows)) % 4 == 0
    pick = lambda m, what: [v for v, k in zip(what, m, strict=True) if k]
    trial = descend(pick(~half, rows), pick(~half, values), 2.0 * y[~half] - 1, cost, passes)
    slope, shift = logistic_curve(np.array([trial[r] @ v for r, v in zip(pick(half, rows), pick(half, values), strict=True)]), y[half])
    w = descend(rows, values, 2.0 * y - 1, cost, passes)
    return SupportVectors(w * ratios, ratios, slope, shift)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``y`` of at most ``rows`` labelled documents outside the held-out fifth, spread evenly
    over the labels.

    Documents with contradicting labels teach nothing, nor do NULL labels; repeated documents count once.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(F.col("y").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("y").alias("y"), F.max("y").alias("most")).where("y = most").drop("most")
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", whole_text().alias("text")).join(chosen, "doc_id").dropDuplicates(["doc_id"])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], list[int]]:
    """The labelled texts of :func:`labelled_texts` and their labels."""
    found = labelled_texts(docs, labels, label, rows).orderBy("doc_id").collect()
    return [r["text"] for r in found], [r["y"] for r in found]


def scorer(spark: SparkSession, model):
    """A column function that scores whole texts with a fitted model (anything with ``score(text)``)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return score


def score_texts(docs: DataFrame, model, threshold: float) -> DataFrame:
    """Scores of every whole text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    One row per input row, repeated rows included; NULL texts score as empty ones. No shuffle.
    """
    score = scorer(docs.sparkSession, model)
    scored = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), score(whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, location: str, threshold: float = 0.3, rows: int = TRAINING_ROWS) -> DataFrame:
    """Quality of all documents, learnt from the ``quality`` labels of at most ``rows`` of them."""
    docs = read_table(spark, location, "documents")
    return score_texts(docs, fit(*labelled_sample(docs, read_table(spark, location, "labels"), "quality", rows)), threshold)
