"""Labelled documents for fitting a model, and logistic regression over them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(key: str, parts: int):
    """CRC-32 of the key as text, modulo ``parts``; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def given_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label``: the 0/1 column named ``label``; rows where either is null are left out."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .select("doc_id", F.col(label).cast("int").alias("label")).distinct())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` are as for :func:`given_labels`. The chosen ids are few, so they travel
    to the documents and no text is shuffled.
    """
    chosen = given_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Weights of least logistic loss with an L2 ``penalty``, by accelerated gradient steps.

    ``targets`` may be probabilities.
    """
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    direction = np.ones(rows.shape[1], rows.dtype)
    for _ in range(20):  # the largest eigenvalue bounds the step
        direction = rows.T @ (rows @ direction)
        direction /= np.linalg.norm(direction) or 1
    steepest = np.linalg.norm(rows @ direction) ** 2 / 4 / max(len(rows), 1) + penalty
    for k in range(steps):
        slope = rows.T @ (sigmoid(rows @ ahead) - targets).astype(rows.dtype) / max(len(rows), 1)
        new = ahead - (slope + penalty * ahead) / steepest
        ahead = new + (new - weights) * (k / (k + 3))
        weights = new
    return weights
