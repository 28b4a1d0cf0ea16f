"""A small CART classifier (Breiman, Friedman, Olshen and Stone, 1984) evaluated as a Spark column expression."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """Internal tree node. Rows with `feature` <= `threshold` go to `low`, the rest to `high`. Leaves are booleans."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree by minimizing Gini impurity. A leaf predicts its majority label, or False if tied or empty.

    A subtree is pruned unless it correctly classifies at least `min_leaf` more rows than a single leaf would.
    """
    majority = bool(2 * labels.sum() > len(labels))
    n_rows = len(labels)
    if not max_depth or labels.all() or not labels.any():
        return majority
    best = None
    for name, values in features.items():
        order = np.argsort(values)
        sorted_values = values[order]
        n_low = np.arange(1, n_rows)
        true_low = np.cumsum(labels[order])[:-1]
        true_high = labels.sum() - true_low
        impurity = true_low * (n_low - true_low) / n_low + true_high * (
            n_rows - n_low - true_high
        ) / (n_rows - n_low)
        candidates = np.flatnonzero(
            (sorted_values[:-1] < sorted_values[1:])
            & (n_low >= min_leaf)
            & (n_rows - n_low >= min_leaf)
        )
        if len(candidates):
            idx = candidates[impurity[candidates].argmin()]
            if best is None or impurity[idx] < best[0]:
                best = (
                    impurity[idx],
                    name,
                    float(sorted_values[idx] + sorted_values[idx + 1]) / 2,
                )
    if best is None:
        return majority
    _, name, threshold = best
    low, high = (
        fit_tree(
            {key: values[mask] for key, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (features[name] <= threshold, features[name] > threshold)
    )
    split = Split(name, threshold, low, high)
    gain = (_predict(split, features) == labels).sum() - (labels == majority).sum()
    return split if gain >= min_leaf else majority


def _predict(tree: Tree, features: Mapping[str, np.ndarray]) -> np.ndarray | bool:
    if isinstance(tree, bool):
        return tree
    is_low = features[tree.feature] <= tree.threshold
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def predict_column(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict_column(tree.low, features)).otherwise(
        predict_column(tree.high, features)
    )
