"""Which labelled rows a classifier may learn from, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept for testing: crc32 of the id's text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, label_col: str, folds: int, fold: int, id_col: str = "doc_id") -> DataFrame:
    """Ids outside the held-out fold with their label, one row for each id; ids with contradicting labels are left out."""
    return (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(id_col, folds, fold))
            .groupBy(id_col).agg(F.min(label_col).alias("label"), F.max(label_col).alias("most"))
            .where("label = most").select(id_col, F.col("label").cast("int").alias("label")))


def fit_logistic(features: np.ndarray, label: np.ndarray, penalty: float = 1.0,
                 known: np.ndarray | float = 0.0) -> np.ndarray:
    """Weights (the first for the constant) of a ridge logistic regression, by Newton's method.

    ``known`` are log odds that each row has apart from its features.
    """
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3

    def loss(w: np.ndarray) -> float:
        odds = x @ w + known
        return np.logaddexp(0, odds).sum() - label @ odds + w @ ridge @ w / 2

    now = loss(weights)
    for _ in range(50):
        p = logistic(x @ weights + known)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ weights)
        # Halve steps that overshoot.
        while (then := loss(weights + step)) > now and np.abs(step).max() > 1e-8:
            step /= 2
        weights, now = weights + step, then
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
