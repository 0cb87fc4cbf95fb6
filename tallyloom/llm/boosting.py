"""Histogram-based gradient boosting for binary classification, with trees stored in flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree samples ``feature_share`` of the features, so that no feature dominates."""

    trees: int = 60
    depth: int = 4
    bins: int = 256
    learning_rate: float = 0.2
    l2: float = 0.1
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the node's threshold. An infinite threshold means no split.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability. Each tree level is vectorized over all rows and trees."""
        rows = np.arange(len(values))[:, None]
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(values), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    values: np.ndarray, targets: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit boosted trees by minimizing log loss with Newton steps. With no training rows, the model predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        features=np.zeros((params.trees, num_internal_nodes), np.intp),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
        prior=float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))),
    )
    if len(targets) == 0:
        return forest
    edges = np.array([_bin_edges(column, params.bins) for column in values.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ]
    )
    rows = np.arange(len(targets))
    margins = np.full(len(targets), forest.prior)
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        sampled_features = rng.permutation(len(binned))[
            : math.ceil(params.feature_share * len(binned))
        ]
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - targets, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(targets), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            histograms = [
                _histograms(
                    binned[sampled_features], nodes, weights, num_nodes, params.bins
                )
                for weights in (gradients, hessians)
            ]
            best_indices, split_bins = _best_splits(*histograms, params)
            split_features = sampled_features[best_indices]
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_features
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], rows] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edge of each quantile bin, midway between adjacent values. The last edge is infinite."""
    distinct = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _histograms(
    binned: np.ndarray,
    nodes: np.ndarray,
    weights: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Return cumulative histograms of ``weights``, indexed by node, feature and bin."""
    offsets = nodes * num_bins
    sums = [
        np.bincount(offsets + feature, weights, num_nodes * num_bins).reshape(
            num_nodes, num_bins
        )
        for feature in binned
    ]
    return np.stack(sums, axis=1).cumsum(axis=2)


def _best_splits(
    gradients: np.ndarray, hessians: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin. If no split has positive gain, all bins go left."""

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.l2) / 2

    grad_sum = gradients[..., -1:]
    hess_sum = hessians[..., -1:]
    gains = (
        score(gradients, hessians)
        + score(grad_sum - gradients, hess_sum - hessians)
        - score(grad_sum, hess_sum)
    )
    gains = gains.reshape(len(gains), -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(gains.max(axis=1) > 0, split_bins, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
