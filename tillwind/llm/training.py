"""Shared training utilities for text classifiers: labelled sampling and calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.frames import store, text_or_empty

FOLDS = 5


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, returning `text`, `label` and `fold`.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and text.
    Identical texts are assigned to the same fold to prevent leakage between folds.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return store(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label", F.pmod(F.hash("text"), F.lit(FOLDS)).alias("fold"))
    )


def smoothed_positive_rate(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed rate of positive labels, or 0.5 for empty input."""
    return float(labels.sum() + 1) / (len(labels) + 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a non-decreasing logistic map from scores to probabilities (Platt, 1999)."""

    slope: float = 1.0
    offset: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.offset)

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit to held-out scores. With little or no data, the fit stays near a standard sigmoid."""
        is_pos = labels == 1
        targets = np.where(
            is_pos,
            smoothed_positive_rate(labels[is_pos]),
            smoothed_positive_rate(labels[~is_pos]),
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        prior, l2_penalty = np.array([1.0, 0.0]), 0.1
        # An upper bound on the Hessian prevents overshooting (Böhning and Lindsay, 1988).
        inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + l2_penalty * np.eye(2))
        coefs = prior
        for _ in range(1000):
            errors = sigmoid(inputs @ coefs) - targets
            coefs = coefs - inv_hessian @ (
                errors @ inputs + l2_penalty * (coefs - prior)
            )
        if coefs[0] < 0:
            positive_rate = smoothed_positive_rate(labels)
            return cls(0.0, float(np.log(positive_rate / (1 - positive_rate))))
        return cls(*map(float, coefs))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
