"""Gradient-boosted trees and isotonic calibration, fitted to a bounded table of dense features."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
LEAF_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. The prior plus leaf values gives label 1's log odds."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each sample."""
        scores = np.full(len(samples), self.prior)
        row_indices = np.arange(len(samples))
        num_internal_nodes = self.features.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            node = np.zeros(len(samples), int)
            for _ in range(num_internal_nodes.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (samples[row_indices, features[node]] > thresholds[node])
                )
            scores += leaves[node - num_internal_nodes]
        return scores


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from model score to positive-class probability."""

    outputs: np.ndarray
    shares: np.ndarray

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, clipping `scores` to the fitted range."""
        return np.interp(scores, self.outputs, self.shares)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.15,
) -> BoostedTrees:
    """Fit boosted trees on the logistic loss, using Newton steps and quantile histogram splits."""
    num_samples, num_features = samples.shape
    prior = float(np.log((labels.sum() + 0.5) / (num_samples - labels.sum() + 0.5)))
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
    )
    split_shape = (num_trees, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(split_shape, int),
        np.zeros(split_shape),
        np.zeros((num_trees, 2**depth)),
    )

    scores = np.full(num_samples, prior)
    row_indices = np.arange(num_samples)
    for tree in range(num_trees):
        probabilities = 1 / (1 + np.exp(-scores))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node = np.zeros(num_samples, int)
        for nodes in 2 ** np.arange(depth):
            gains = [
                _compute_split_gains(node * NUM_BINS + bins, nodes, residuals, hessians)
                for bins in binned
            ]
            feature, split_bin = np.unravel_index(
                np.hstack(gains).argmax(axis=1), (num_features, NUM_BINS)
            )
            level = slice(nodes - 1, 2 * nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, weights, 2**depth) for weights in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sum / (hessian_sum + LEAF_L2_PENALTY)
        )
        scores += model.leaves[tree, node]
    return model


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. With no labels, scores map to 0."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, size in zip(
        unique_scores, np.bincount(inverse, labels), counts, strict=True
    ):
        low = score
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, score, positives, size))
    points = {
        bound: positives / size
        for low, high, positives, size in pools
        for bound in (low, high)
    } or {0: 0}
    return Calibration(
        np.array(list(points), float), np.array(list(points.values()), float)
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges. The minimum gets its own bin because most rows may share it."""
    min_value = column.min(initial=np.inf)
    above_min = column[column > min_value]
    if not len(above_min):
        return np.full(NUM_BINS, np.inf)
    quantiles = np.quantile(above_min, np.arange(1, NUM_BINS - 1) / (NUM_BINS - 1))
    return np.concatenate([[min_value], quantiles, [np.inf]])


def _compute_split_gains(
    histogram_indices: np.ndarray,
    nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return each node's gain from splitting after each bin of one feature."""
    left_residual, left_hessian = (
        np.bincount(histogram_indices, weights, nodes * NUM_BINS)
        .reshape(nodes, NUM_BINS)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    right_residual = left_residual[:, -1:] - left_residual
    right_hessian = left_hessian[:, -1:] - left_hessian
    return left_residual**2 / (
        left_hessian + LEAF_L2_PENALTY
    ) + right_residual**2 / (right_hessian + LEAF_L2_PENALTY)
