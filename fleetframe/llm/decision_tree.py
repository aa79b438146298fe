"""A binary decision tree classifier, fitted on a small labelled table and applied to batches."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. Rows with ``feature <= threshold`` go to ``low``, the rest to ``high``."""

    feature: str
    threshold: float
    low: Tree
    high: Tree


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree using the entropy criterion. Ties between splits go to the earlier feature."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = {
        name: _find_best_threshold(values, labels, min_leaf)
        for name, values in features.items()
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if np.isinf(impurity):
        return majority
    is_low = features[feature] <= threshold
    low, high = (
        fit_tree(
            {n: v[mask] for n, v in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict_tree(tree: Tree, features: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return the predicted label for each row."""
    predictions = np.zeros(len(next(iter(features.values()))), bool)
    queue = [(tree, np.arange(len(predictions)))]
    for node, rows in queue:
        if isinstance(node, bool):
            predictions[rows] = node
        elif len(rows):
            is_low = features[node.feature][rows] <= node.threshold
            queue += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
    return predictions


def _find_best_threshold(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the best split's ``(impurity, threshold)``, with infinite impurity if none is valid."""
    order = np.argsort(values)
    values = values[order]
    cumulative_true = np.cumsum(labels[order])
    n_low = np.arange(1, len(values))
    true_low = cumulative_true[:-1]
    n_high = len(values) - n_low
    true_high = cumulative_true[-1] - true_low
    impurity = _entropy(true_low, n_low) + _entropy(true_high, n_high)
    impurity[(values[:-1] == values[1:]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_idx = impurity.argmin()
    return impurity[best_idx], float(values[best_idx] + values[best_idx + 1]) / 2


def _entropy(n_true: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the total (not per-label) entropy of ``n`` labels, of which ``n_true`` are true."""
    return sum(
        count * np.log(n / np.maximum(count, 1)) for count in (n_true, n - n_true)
    )
