"""Toxicity scores from a linear classifier on character n-grams.

Features are hashed n-grams of the lower-cased text's bytes, present or not.
Naive Bayes log-count ratios from labelled texts scale them, and a logistic
regression on the scaled features gives the weights, so a few telling n-grams
count in a long text. Nulls and empty texts have no features and get the score
of the intercept alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (4, 6)
BITS = 19


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each telling n-gram, by its hash."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def ngrams(text: str | None, sizes: tuple[int, ...] = SIZES) -> np.ndarray:
    """Hashes of all n-grams of a text, repeats included."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode(), np.uint8).astype(np.uint64)
    found = []
    for size in sizes:
        keys = np.zeros(max(0, len(raw) - size + 1), np.uint64)
        for k in range(size):
            keys = (keys << np.uint64(8)) | raw[k : k + len(keys)]
        found.append(((keys + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int32)


def training_rows(texts: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``texts`` has ``id, text`` and ``labels`` has ``id, label``. The picked ids
    are few by that bound, so they are broadcast and no text is shuffled.
    """
    picked = labels.dropna().orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    return texts.join(F.broadcast(picked), "id").select("text", "label")


def fit(rows: DataFrame, max_features: int = 512, ridge: float = 1.0) -> ToxicityModel:
    """Train on ``text, label`` rows; labels are 0 or 1.

    Without rows of both labels the model gives every text the share of toxic
    rows, or one half when there are no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BITS), np.int64)
        texts = np.zeros(2, np.int64)
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                seen[int(label == 1), np.unique(ngrams(text))] += 1
                texts[int(label == 1)] += 1
        present = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_pydict({
            "feature": np.append(present, -1).astype(np.int32),
            "clean": np.append(seen[0, present], texts[0]),
            "toxic": np.append(seen[1, present], texts[1]),
        })

    counts = rows.mapInArrow(count, "feature int, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).toPandas().sort_values("feature")
    totals = counts[counts.feature == -1]
    clean, toxic = int(totals.clean.sum()), int(totals.toxic.sum())
    none = np.zeros(0, np.float64)
    if not clean or not toxic:
        return ToxicityModel(none.astype(np.int32), none, float(np.log((toxic + 0.5) / (clean + 0.5))))
    counts = counts[(counts.feature >= 0) & (counts.clean + counts.toxic >= 3)]
    ratio = np.log((counts.toxic + 0.5) / (toxic + 1)) - np.log((counts.clean + 0.5) / (clean + 1))
    strength = (ratio / np.sqrt(1 / (counts.toxic + 0.5) + 1 / (counts.clean + 0.5))).abs()
    best = strength.sort_values(ascending=False, kind="stable").index[:max_features]
    features = counts.feature[best].to_numpy(np.int32)
    ratios = ratio[best].to_numpy()
    place = np.full(1 << BITS, -1, np.int32)
    place[features] = np.arange(len(features))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(place[ngrams(text)]) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "label": batch["label"].cast(pa.int32()), "found": pa.array([f[f >= 0] for f in found], pa.list_(pa.int32()))
            })

    sample = rows.mapInArrow(present, "label int, found array<int>").toPandas()
    x = np.zeros((len(sample), len(features) + 1), np.float32)
    x[:, -1] = 1
    for i, found in enumerate(sample.found):
        x[i, found] = ratios[found]
    weights = _logistic(x, (sample.label == 1).to_numpy(np.float64), ridge)
    return ToxicityModel(features, weights[:-1] * ratios, float(weights[-1]))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float, rounds: int = 25) -> np.ndarray:
    """Ridge logistic regression by damped Newton steps; the last column is the intercept."""
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6

    def loss(w: np.ndarray) -> float:
        margin = x @ w
        return float(np.sum(np.logaddexp(0, margin) - y * margin) + 0.5 * np.sum(penalty * w * w))

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-6).astype(np.float32)
        step = np.linalg.solve((x.T * curve) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        size = 1.0
        while (new := loss(w - size * step)) > now and size > 1e-4:
            size /= 2
        if now - new < 1e-6 * max(1.0, now):
            break
        w, now = w - size * step, new
    return w


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for each text, higher where it is likelier toxic."""
    features, weights, intercept = model.features, model.weights, model.intercept

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = np.zeros(1 << BITS)
        weight[features] = weights
        telling = weight != 0
        for batch in batches:
            sums = []
            for text in batch.to_pylist():
                found = ngrams(text)
                sums.append(weight[np.unique(found[telling[found]])].sum())
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums) + intercept, -700, 700))))

    return score(text)
