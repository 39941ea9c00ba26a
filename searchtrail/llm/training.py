"""Sampling of labelled documents and logistic regression for training the classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by a hash of their ID, adding their ``label`` and the hash as ``draw``.

    Labels other than 0 and 1 are ignored, as are IDs with conflicting labels. Rows with the same ID are
    deduplicated by keeping the one that sorts last.
    """
    valid_labels_df = (
        labels_df.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter("label = highest")
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = (
        valid_labels_df.select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sampled_docs_df = docs_df.select("doc_id", struct("*").alias("row")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return (
        sampled_docs_df.groupBy("draw", "label")
        .agg(F.max("row").alias("row"))
        .select("row.*", "draw", "label")
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


def smoothed_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite if a class is missing."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by Newton's method, halving any step that increases the loss."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.logaddexp(0, logits).sum() - targets @ logits + penalty @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - targets) + penalty * weights
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])
