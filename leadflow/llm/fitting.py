"""Shared training utilities for the small models: bounded sampling, optimization and calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, greatest, lit, pmod, xxhash64

MAX_CLASSES = 2000


def sample_balanced(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` labeled rows by a hash of ``doc_id``, roughly balanced across classes.

    Rare classes are included in full, so no class is lost to sampling. The added ``stands_for`` column
    is the sample weight: the number of rows of its class that each sampled row represents.
    """
    labeled = df.filter(col(label_col).isNotNull())
    class_counts = labeled.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    if not class_counts:
        return labeled.withColumn("stands_for", lit(1.0))
    class_size = create_map(*(lit(value) for row in class_counts for value in row))[
        col(label_col)
    ]
    rank_in_class = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53) * class_size
    quota = max_rows / len(class_counts)
    sampled = labeled.filter(rank_in_class < quota).withColumn(
        "stands_for", greatest(class_size / quota, lit(1.0))
    )
    return sampled.orderBy(rank_in_class, *df.columns).limit(max_rows)


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int = 400,
    learning_rate: float = 0.3,
    constrain: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay; ``constrain`` projects the parameters after each step."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = constrain(params - learning_rate * (1 - step / steps) * direction)
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes held-out cross-entropy, or 1 if there are no labels.

    Targets are smoothed as in Platt scaling to avoid overconfidence when the sample has no errors.
    """
    n_samples, n_classes = logits.shape
    if not n_samples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_samples + 1) / (n_samples + n_classes)
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])


def fit_threshold(
    confidence: np.ndarray,
    is_correct: np.ndarray,
    precision: float,
    min_threshold: float = 0.5,
) -> float:
    """Return the confidence, at least ``min_threshold``, above which held-out predictions reach ``precision``."""
    order = np.argsort(-confidence, kind="stable")
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct[order]) >= precision * np.arange(1, len(order) + 1)
    )
    rejected = order[valid_cutoffs[-1] + 1 if len(valid_cutoffs) else 0 :]
    return float(confidence[rejected].max(initial=min_threshold))
