"""Gradient-boosted trees (Friedman 2001), trained on a bounded sample and small enough to serialize with each task."""

from dataclasses import dataclass

import numpy as np

MAX_BINS = 32
LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order.

    Node ``n`` routes values above its split threshold to child ``2n + 2`` and all others to child ``2n + 1``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(samples), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[np.arange(len(samples)), self.features[nodes]]
                    > self.cuts[nodes]
                )
            )
        return self.leaves[nodes - len(self.cuts)]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def predict_margins(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    """Return the ensemble's predicted log odds for each sample."""
    return sum((tree.predict(samples) for tree in trees), np.zeros(len(samples)))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    count: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit ``count`` trees by Newton boosting on the logistic loss, choosing splits from quantile-binned histograms."""
    bin_edges = np.quantile(
        samples, np.linspace(0, 1, MAX_BINS), axis=0, method="nearest"
    ).T
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        axis=1,
    )
    trees, margins = [], np.zeros(len(samples))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _fit_tree(
                bins,
                bin_edges,
                labels - probs,
                probs * (1 - probs),
                depth,
                learning_rate,
            )
        )
        margins += trees[-1].predict(samples)
    return trees


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept (Platt 1999)."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _fit_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    num_samples, num_features = bins.shape
    flat_bins = bins + np.arange(num_features) * MAX_BINS
    nodes, features, thresholds = np.zeros(num_samples, np.int64), [], []
    for level in range(depth):
        hist_indices, shape = (
            nodes[:, None] * num_features * MAX_BINS + flat_bins
        ).ravel(), (1 << level, num_features, MAX_BINS)
        resid_sum, hess_sum = (
            np.bincount(hist_indices, np.repeat(values, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gains = resid_sum**2 / (hess_sum + LEAF_L2_PENALTY) + (
            resid_sum[..., -1:] - resid_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + LEAF_L2_PENALTY)
        split_feature, split_bin = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), MAX_BINS
        )
        features.append(split_feature)
        thresholds.append(bin_edges[split_feature, split_bin])
        nodes = 2 * nodes + (
            bins[np.arange(num_samples), split_feature[nodes]] > split_bin[nodes]
        )
    resid_sum, hess_sum = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
    )
    return Tree(
        np.concatenate(features),
        np.concatenate(thresholds),
        learning_rate * resid_sum / (hess_sum + LEAF_L2_PENALTY),
    )
