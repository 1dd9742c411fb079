"""A small decision tree for yes-or-no labels over a numeric table."""

from __future__ import annotations

import numpy as np


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """Split on the feature and value that leave the purest halves, until pure or ``depth`` splits deep.

    A tree is a verdict or (feature, value, tree up to the value, tree above it).
    """
    best = None
    if depth and labels.min() != labels.max():
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for value in (values[:-1] + values[1:]) / 2:
                low = rows[:, feature] <= value
                impurity = sum(side.size * side.mean() * (1 - side.mean()) for side in (labels[low], labels[~low]))
                if best is None or impurity < best[0] - 1e-9:
                    best = impurity, feature, value, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, value, low = best
    return feature, float(value), fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


def decide(tree: tuple | bool, row: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, value, low, high = tree
        tree = low if row[feature] <= value else high
    return tree
