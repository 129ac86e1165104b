"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 128
_L2 = 1.0
_MIN_CHILD_HESSIAN = 0.05


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-wise traversal vectorized over rows and trees."""
        (n_trees, n_internal), row_idx = (
            self.feature.shape,
            np.arange(len(features))[:, None],
        )
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[row_idx, self.feature[tree, node]]
                    > self.threshold[tree, node]
                )
            )
        return sigmoid(self.base + self.leaf[tree, node - n_internal].sum(axis=1))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges midway between adjacent values, at quantiles and the widest gaps. Unused edges are infinite."""
    sorted_values = np.sort(values)
    edges = np.full(_N_BINS, np.inf)
    distinct = np.unique(sorted_values)
    if len(distinct) > 1:
        n_gaps = _N_BINS // 8
        quantile_idx = np.searchsorted(
            distinct,
            sorted_values[
                np.linspace(0, len(values) - 1, _N_BINS - n_gaps - 1).astype(int)
            ],
        )
        lower_idx = np.union1d(
            quantile_idx.clip(max=len(distinct) - 2),
            np.argsort(np.diff(distinct))[-n_gaps:],
        )
        edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
):
    """Return the split feature and last left-child bin for each node in a level. The highest bin means no split."""

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * _N_BINS).reshape(n_nodes, _N_BINS)
            for idx in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    histogram_idx = bins + node * _N_BINS
    g = compute_left_sums(gradient)
    h = compute_left_sums(hessian)
    total_g, total_h = g[:, :, -1:], h[:, :, -1:]
    gain = (
        g**2 / (h + _L2)
        + (total_g - g) ** 2 / (total_h - h + _L2)
        - total_g**2 / (total_h + _L2)
    )
    gain = np.where(np.minimum(h, total_h - h) >= _MIN_CHILD_HESSIAN, gain, 0).reshape(
        n_nodes, -1
    )
    return np.divmod(
        np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), _N_BINS - 1), _N_BINS
    )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit trees by minimizing logistic loss with Newton steps. With no training rows, the model predicts 0.5."""
    edges = np.array([_compute_bin_edges(column) for column in features.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    splits_shape = (n_trees, 2**depth - 1)
    forest = Forest(
        base_margin,
        np.zeros(splits_shape, np.int64),
        np.zeros(splits_shape),
        np.zeros((n_trees, 2**depth)),
    )
    margin = np.full(len(labels), base_margin)
    row_idx = np.arange(len(labels))
    for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf):
        prob = sigmoid(margin)
        gradient = prob - labels
        hessian = prob * (1 - prob)
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            split_feature, split_bin = _find_best_splits(
                bins, node, n_nodes, gradient, hessian
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            feature[level], threshold[level] = (
                split_feature,
                edges[split_feature, split_bin],
            )
            node = 2 * node + (bins[split_feature[node], row_idx] > split_bin[node])
        leaf[:] = (
            -learning_rate
            * np.bincount(node, gradient, len(leaf))
            / (np.bincount(node, hessian, len(leaf)) + _L2)
        )
        margin += leaf[node]
    return forest
