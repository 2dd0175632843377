"""A small binary decision tree classifier, trained with greedy Gini impurity splits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts `verdict`, or an internal node that splits on `feature <= threshold`."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    at_most: DecisionTree | None = None
    above: DecisionTree | None = None

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_samples_leaf: int,
    ) -> DecisionTree:
        """Fit a tree recursively, breaking ties between splits by lowest feature index."""
        majority_label = bool(2 * labels.sum() >= len(labels))
        split = (
            _find_best_split(features, labels, min_samples_leaf) if max_depth else None
        )
        if split is None:
            return cls(majority_label)
        is_left = features[:, split[0]] <= split[1]
        children = [
            cls.fit(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
            for mask in (is_left, ~is_left)
        ]
        return (
            children[0]
            if children[0] == children[1]
            else cls(majority_label, *split, *children)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.full(len(features), self.verdict)
        if self.at_most is not None:
            is_left = features[:, self.feature] <= self.threshold
            predictions[is_left] = self.at_most.predict(features[is_left])
            predictions[~is_left] = self.above.predict(features[~is_left])
        return predictions


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[int, float] | None:
    n_samples, n_positives = len(labels), labels.sum()
    if n_positives in (0, n_samples):
        return None
    n_left = np.arange(1, n_samples)
    leaf_too_small = np.minimum(n_left, n_samples - n_left) < min_samples_leaf
    best_split = None
    min_impurity = _impurity(n_positives, n_samples)
    for feature, values in enumerate(features.T):
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_positives = np.cumsum(labels[order])[:-1]
        impurity = _impurity(left_positives, n_left) + _impurity(
            n_positives - left_positives, n_samples - n_left
        )
        impurity[(values[1:] == values[:-1]) | leaf_too_small] = np.inf
        idx = impurity.argmin()
        if impurity[idx] < min_impurity:
            best_split = (feature, float(values[idx] + values[idx + 1]) / 2)
            min_impurity = impurity[idx]
    return best_split


def _impurity(n_positives: np.ndarray, n_samples: np.ndarray) -> np.ndarray:
    return n_positives * (n_samples - n_positives) / n_samples
