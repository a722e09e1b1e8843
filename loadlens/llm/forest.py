"""A random forest that is trained on a small table and evaluated as a single SQL expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A decision tree node. Values up to ``threshold`` go to ``low``; leaves are probabilities."""

    feature: str
    threshold: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class RandomForest:
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        feature_names: Sequence[str],
        num_trees: int,
        max_depth: int,
    ) -> RandomForest:
        """Fit each tree on a bootstrap sample, considering a random feature subset at each split."""
        rng = np.random.default_rng(0)
        samples = (
            rng.integers(len(labels), size=len(labels)) for _ in range(num_trees)
        )
        return cls(
            tuple(
                _grow_tree(features[idx], labels[idx], feature_names, max_depth, rng)
                for idx in samples
            )
        )

    def to_sql(self, struct_column: str) -> str:
        """Return SQL for the trees' mean probability, reading features from ``struct_column``."""

        def tree_to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            condition = f"{struct_column}.`{tree.feature}` <= {tree.threshold!r}D"
            return f"if({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

        return f"({' + '.join(map(tree_to_sql, self.trees))}) / {len(self.trees)}"


def _grow_tree(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    max_depth: int,
    rng: np.random.Generator,
) -> Split | float:
    non_constant = np.flatnonzero(np.ptp(features, axis=0))
    if max_depth == 0 or labels.min() == labels.max() or not len(non_constant):
        return float(labels.mean())
    candidates = rng.permutation(non_constant)[: math.isqrt(len(feature_names)) + 1]
    _, threshold, best_feature = min(
        (*_find_best_split(features[:, idx], labels), idx) for idx in candidates
    )
    is_low = features[:, best_feature] <= threshold
    children = (
        _grow_tree(features[mask], labels[mask], feature_names, max_depth - 1, rng)
        for mask in (is_low, ~is_low)
    )
    return Split(feature_names[best_feature], threshold, *children)


def _find_best_split(column: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the lowest Gini impurity of any split on this column, and that split's threshold."""
    unique_values, inverse = np.unique(column, return_inverse=True)
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    rows_above = len(labels) - rows_below
    positives_above = labels.sum() - positives_below
    impurity = (
        labels.sum() - positives_below**2 / rows_below - positives_above**2 / rows_above
    )
    best = impurity.argmin()
    return (
        float(impurity[best]),
        float(unique_values[best] + unique_values[best + 1]) / 2,
    )
