"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat NumPy arrays.

Trees are built from histograms using second-order gain (Chen and Guestrin, "XGBoost", 2016). A split on a constrained
feature must order its child values in the required direction, and their mean then bounds the leaves of each subtree.
Each tree, and therefore the ensemble, is monotonic in that feature for all inputs, including unseen ones. Spark ML's
trees do not support monotonic constraints.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 256
_WIDEST_GAPS = 63


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 80
    depth: int = 3
    learning_rate: float = 0.3
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as parallel node arrays. Leaves point to themselves so traversal can be vectorized."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit to 0/1 ``labels`` with per-feature monotonic ``constraints``: 1 is non-decreasing, -1 is non-increasing.

    With no training rows, the model always predicts 0.5. With a single class, it always favours that class.
    """
    grower = _TreeGrower(features, np.array(constraints), settings)
    bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margins, roots = np.full(len(labels), bias), []
    for _ in range(settings.trees):
        predicted = _sigmoid(margins)
        roots.append(
            grower.add_tree(predicted - labels, predicted * (1 - predicted), margins)
        )
    return BoostedTrees(
        np.array(roots), *map(np.array, zip(*grower.nodes)), settings.depth, bias
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate split midpoints: an even sample, plus those in the widest gaps, which may separate classes."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    gaps = np.diff(distinct)
    if len(midpoints) < _BINS:
        return midpoints
    sample_indices = np.linspace(
        0, len(midpoints) - 1, _BINS - 1 - _WIDEST_GAPS
    ).astype(int)
    return midpoints[
        np.union1d(sample_indices, np.argsort(gaps, kind="stable")[-_WIDEST_GAPS:])
    ]


class _TreeGrower:
    """Builds trees into a shared list of (feature, threshold, left, right, value) nodes."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingSettings
    ):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._directions = constraints
        self._settings = settings
        self._thresholds = [_thresholds(column) for column in features.T]
        self._bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._thresholds, features.T)]
        )

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray, margins: np.ndarray
    ) -> int:
        """Grow one tree, add its predictions to ``margins`` in place, and return its root index."""

        def grow(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            node = len(self.nodes)
            leaf_value = np.clip(
                -gradients[rows].sum() / (hessians[rows].sum() + self._settings.l2),
                low,
                high,
            )
            self.nodes.append(
                (0, 0.0, node, node, self._settings.learning_rate * leaf_value)
            )
            split = depth and self._best_split(
                self._bins[rows], gradients[rows], hessians[rows], low, high
            )
            if not split:
                margins[rows] += self.nodes[node][-1]
                return node
            feature, split_bin, midpoint = split
            lower_range = (low, midpoint)
            upper_range = (midpoint, high)
            full_range = (low, high)
            child_bounds = {
                1: (lower_range, upper_range),
                -1: (upper_range, lower_range),
                0: (full_range, full_range),
            }
            left_bounds, right_bounds = child_bounds[self._directions[feature]]
            left_mask = self._bins[rows, feature] <= split_bin
            children = grow(rows[left_mask], depth - 1, *left_bounds), grow(
                rows[~left_mask], depth - 1, *right_bounds
            )
            self.nodes[node] = (
                feature,
                self._thresholds[feature][split_bin],
                *children,
                0.0,
            )
            return node

        return grow(np.arange(len(margins)), self._settings.depth, -math.inf, math.inf)

    def _best_split(
        self,
        bins: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, mean child value), or None if no valid split has gain."""
        n_rows, n_cols = bins.shape
        indices = (bins + _BINS * np.arange(n_cols)).ravel()

        def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
            return (
                np.bincount(indices, np.repeat(weights, n_cols), n_cols * _BINS)
                .reshape(n_cols, _BINS)
                .cumsum(axis=1)
            )

        def compute_value_and_gain(
            gradient: np.ndarray, hessian: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            value = np.clip(-gradient / (hessian + self._settings.l2), low, high)
            return value, -value * (
                2 * gradient + (hessian + self._settings.l2) * value
            )

        left_gradient, left_hessian, left_count = map(
            cumulative_histogram, (gradients, hessians, np.ones(n_rows))
        )
        left_value, left_gain = compute_value_and_gain(left_gradient, left_hessian)
        right_value, right_gain = compute_value_and_gain(
            gradients.sum() - left_gradient, hessians.sum() - left_hessian
        )
        gain = (
            left_gain
            + right_gain
            - compute_value_and_gain(gradients.sum(), hessians.sum())[1]
        )
        gain[
            np.minimum(left_count, n_rows - left_count) < self._settings.min_leaf_rows
        ] = 0
        gain[self._directions[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*map(int, best), (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-6
            else None
        )
