"""Quality scores learned from pairs of documents (Bradley-Terry ranking).

Of two labelled documents, the one labelled good should score higher. The
probability of that is modelled as the logistic function of the difference
of their scores, and scores are linear in features of the text, so training
is logistic regression on feature differences. Documents are then rejected
below a quantile of the scores.
"""

from __future__ import annotations

from collections import Counter
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import documents
from starmart.sources.tables import read_raw

SYMBOLS = "#*$%&|<>"
N_FEATURES = 12
# Labelled documents to learn from at most, and pairs drawn from them.
SAMPLE = 20_000
PAIRS = 60_000
# Score at which a document is as good as the quantile to reject below.
ACCEPT = 0.3


def features(text: str | None) -> list[float]:
    """Shape of a text: length, word lengths, repetition, lines, punctuation. All 0 without a word."""
    text = text or ""
    words = text.encode().split()
    n = len(words)
    if not n:
        return [0.0] * N_FEATURES
    counts = Counter(words)
    lines = text.split("\n")
    return [
        log1p(n),
        len(text) / n,
        sum(map(text.count, SYMBOLS)) / n,
        sum(times for word, times in counts.items() if len(word) <= 3) / n,
        max(counts.values()) / n,
        len(counts) / n,
        1 - len(set(lines)) / len(lines),
        log1p(n / len(lines)),
        (text.count(".") + text.count(",")) / n,
        sum(map(text.count, "0123456789")) / len(text),
        text.count("|") / n,
        1 / (1 + n / 20),
    ]


class Ranker:
    """Scores texts between 0 and 1; those under the rejected quantile score below ``ACCEPT``."""

    def __init__(self, rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS):
        """Learn from features of labelled texts. Without both labels, every text scores ``ACCEPT``."""
        self.centre = rows.mean(axis=0) if len(rows) else np.zeros(N_FEATURES)
        self.spread = rows.std(axis=0) + 1e-9 if len(rows) else np.ones(N_FEATURES)
        self.weights, self.threshold = np.zeros(2 * N_FEATURES), 0.0
        if 0 < good.sum() < len(good):
            shaped = self._shape(rows)
            random = np.random.default_rng(0)
            better, worse = (random.choice(np.flatnonzero(x), pairs) for x in (good, ~good))
            self.weights = self._fit(shaped[better] - shaped[worse])
            self.threshold = float(np.quantile(shaped @ self.weights, 1 - good.mean()))

    def _shape(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.spread, -5, 5)
        return np.hstack([scaled, scaled**2])

    @staticmethod
    def _fit(differences: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
        """Newton's method for the penalised logistic loss of pairs in which the first is better."""
        weights = np.zeros(differences.shape[1])
        for _ in range(steps):
            wrong = 1 / (1 + np.exp(differences @ weights))
            slope = differences.T @ wrong / len(differences) - penalty * weights
            bend = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / len(differences)
            step = np.linalg.solve(bend + penalty * np.eye(len(weights)), slope)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return weights

    def score(self, texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype=float)
        above = self._shape(np.array([features(text) for text in texts])) @ self.weights - self.threshold
        return pd.Series(1 / (1 + np.exp(-np.clip(above, -30, 30)) * (1 / ACCEPT - 1)))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Ranker:
    """Learn from labelled documents.

    ``labels`` holds doc_id and quality (1 good, 0 bad; other rows are left
    out). Of more than ``sample`` labels, those with the smallest hash of the
    doc_id are used.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1))
        .select(F.col("doc_id").alias("_id"), "quality")
        .orderBy(F.xxhash64("_id"), "_id", "quality")
        .limit(sample)
    )
    shape = F.pandas_udf(lambda texts: pd.Series([features(text) for text in texts]), "array<double>")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("doc_id", "quality", shape("text").alias("features"))
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    return Ranker(np.array(rows["features"].tolist()).reshape(-1, N_FEATURES), (rows["quality"] == 1).to_numpy())


def score(text: Column, ranker: Ranker) -> Column:
    """Score of a text column: 0 to 1, higher for better; NULL and empty texts are scored like any other."""
    return F.pandas_udf(ranker.score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the checksum of their id, kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def ranker_for(docs: DataFrame, source_dir: str) -> Ranker:
    """Learn from the labels beside the documents, without the held-out fifth."""
    labels = read_raw(docs.sparkSession, source_dir, "labels")
    return learn(docs, labels.where(~held_out(F.col("doc_id"))))


def score_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = documents(spark, source_dir)
    scored = docs.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score(F.col("text"), ranker_for(docs, source_dir)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
