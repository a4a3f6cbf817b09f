"""Quality scores from a regularised quadratic discriminant.

Each class of labelled documents is described by the mean and covariance of a
few transformed text statistics.  A document's score is the difference of its
two log densities, which are Mahalanobis distances under Cholesky factors
computed once, plus the log odds of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.labels import held_out, logistic, training_labels
from shopstream.llm.quality_rules import text_counts
from shopstream.llm.textbatch import slices, text_bytes
from shopstream.session import run_dir, table_path

FEATURES = ("symbols", "capitals", "repeats", "line_repeats", "separators", "mark_ends", "length", "word_length")


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; square roots and logarithms tame long tails."""
    c = text_counts(data, bounds)
    return np.column_stack([
        np.sqrt(c["symbol_share"]), np.sqrt(c["capital_share"]), np.sqrt(c["repeated_share"]),
        np.sqrt(c["duplicate_line_share"]), np.sqrt(c["separator_share"]), np.sqrt(c["mark_end_share"]),
        np.log1p(c["n_words"]), np.log1p(c["word_chars"] / np.maximum(c["n_words"], 1))])


@dataclass
class QuadraticDiscriminant:
    """Means, inverted Cholesky factors and constants of the classes 0 and 1."""

    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    constants: list[float]

    @classmethod
    def fit(cls, moments: dict[int, tuple[float, np.ndarray, np.ndarray]],
            shrinkage: float = 0.1) -> QuadraticDiscriminant:
        """Fit from each class's count, sum and sum of outer products.

        Covariances move by ``shrinkage`` towards the pooled one and get a
        small ridge; one pseudo-count keeps rare classes possible.  A class
        without rows takes the pooled moments.
        """
        count = sum(m[0] for m in moments.values())
        size = len(FEATURES)
        total = sum((m[1] for m in moments.values()), np.zeros(size)) / max(count, 1)
        pooled = np.zeros((size, size))
        own = {}
        for label in (0, 1):
            n, first, second = moments.get(label, (0, total, None))
            mean = first / n if n else total
            own[label] = n, mean, second - n * np.outer(mean, mean) if n else np.zeros((size, size))
            pooled += own[label][2]
        pooled = pooled / max(count, 1) + 1e-3 * np.eye(size)
        means, whiteners, constants = [], [], []
        for label in (0, 1):
            n, mean, spread = own[label]
            # A few documents say little about a covariance, so small classes lean on the pooled one.
            weight = max(shrinkage, size / (size + n))
            factor = np.linalg.cholesky((1 - weight) * (spread / max(n, 1) + 1e-3 * np.eye(size)) + weight * pooled)
            means.append(mean)
            whiteners.append(np.linalg.inv(factor).T)
            constants.append(np.log((n + 1) / (count + 2)) - np.log(np.diag(factor)).sum())
        return cls(means, whiteners, constants)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - 0.5 * (((features - m) @ w) ** 2).sum(axis=1)
                   for m, w, c in zip(self.means, self.whiteners, self.constants)]
        return logistic(density[1] - density[0])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        values = text_features(*text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, values.T)], ["id", *FEATURES])


def _scores(batches: Iterator[pa.RecordBatch], model: QuadraticDiscriminant) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.column_stack([batch.column(f).to_numpy() for f in FEATURES])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(values))], ["id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document with the model fitted to the labelled ones.

    ``labels`` has (``id_col``, label) with labels 0 and 1; all its rows count,
    through sums that Spark adds up.  Returns the id column and ``score``, the
    probability of label 1, for each row of ``docs``.  Null and empty texts
    have all-zero statistics and are scored like any other.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality_classifier")
    schema = "id long, " + ", ".join(f"{f} double" for f in FEATURES)
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(_features, schema).write.parquet(f"{folder}/features"))
    features = spark.read.schema(schema).parquet(f"{folder}/features")
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    sums = (features.join(labels.withColumnRenamed(id_col, "id"), "id").groupBy("label").agg(
        F.count("*").alias("n"), *(F.sum(f).alias(f) for f in FEATURES),
        *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i, j in pairs)))
    moments = {}
    for row in sums.collect():
        products = np.zeros((len(FEATURES), len(FEATURES)))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"p{i}_{j}"]
        moments[row["label"]] = float(row["n"]), np.array([row[f] for f in FEATURES]), products
    model = QuadraticDiscriminant.fit(moments)
    return (features.mapInArrow(lambda b: _scores(b, model), "id long, score double")
            .withColumnRenamed("id", id_col))


def quality_score_report(spark, data_dir: str) -> DataFrame:
    """Quality score of every document; the labels of one third stay unseen."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = training_labels(spark.read.parquet(table_path(data_dir, "labels")), "quality", 3, 1)
    return score_quality(docs, labels).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
