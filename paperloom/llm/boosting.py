"""Histogram-based gradient-boosted decision trees for binary classification (Friedman 2001)."""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each tree is trained on a random subsample of rows and features."""

    trees: int = 80
    depth: int = 6
    learning_rate: float = 0.2
    row_share: float = 0.2
    feature_share: float = 0.5
    penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. The root is node 1; node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "BoostedTrees":
        """Fit the ensemble using Newton steps on the logistic loss."""
        rng = np.random.default_rng(config.seed)
        n_leaves = 1 << config.depth
        bin_edges = np.array([_compute_bin_edges(column) for column in matrix.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, matrix.T)], np.uint8
        )
        shape = config.trees, n_leaves
        model = cls(
            np.zeros(shape, np.intp), np.zeros(shape, matrix.dtype), np.zeros(shape)
        )
        logits = np.zeros(len(labels))
        for tree in range(config.trees):
            rows = np.flatnonzero(rng.random(len(labels)) < config.row_share)
            columns = rng.permutation(len(bins))[
                : max(1, round(config.feature_share * len(bins)))
            ]
            probabilities = 0.5 + 0.5 * np.tanh(logits[rows] / 2)
            residuals = labels[rows] - probabilities
            hessians = probabilities * (1 - probabilities)
            column_idx, bin_idx, leaf_values = _grow_tree(
                bins[columns].take(rows, axis=1), residuals, hessians, config
            )
            model.features[tree], model.leaves[tree] = (
                columns[column_idx],
                config.learning_rate * leaf_values,
            )
            model.thresholds[tree] = bin_edges[columns[column_idx], bin_idx]
            logits += model._output(tree, matrix)
        return model

    def logits(self, matrix: np.ndarray) -> np.ndarray:
        return sum(self._output(tree, matrix) for tree in range(len(self.leaves)))

    def _output(self, tree: int, matrix: np.ndarray) -> np.ndarray:
        features = self.features[tree]
        thresholds = self.thresholds[tree]
        leaves = self.leaves[tree]
        values = matrix.ravel()
        row_starts = np.arange(len(matrix)) * matrix.shape[1]
        node = np.ones(len(matrix), np.intp)
        for _ in range(len(leaves).bit_length() - 1):
            node = 2 * node + (values[row_starts + features[node]] > thresholds[node])
        return leaves[node - len(leaves)]


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's inclusive upper edge. The last bin is unbounded, so a split there sends every row left."""
    values = np.unique(column)
    if len(values) >= _N_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _N_BINS - 1), method="lower")
        )
    return np.pad(values, (0, _N_BINS - len(values)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return each split's feature and last left-hand bin, and the leaf values."""
    splits, node = [np.zeros(1, np.intp)], np.zeros(len(residuals), np.intp)
    for level in range(config.depth):
        hist_indices = node * _N_BINS + bins
        resid_sum, hess_sum = (
            np.stack(
                [
                    np.bincount(idx, weights, _N_BINS << level).reshape(-1, _N_BINS)
                    for idx in hist_indices
                ],
                1,
            ).cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gain = resid_sum**2 / (hess_sum + config.penalty)
        gain += (resid_sum[..., -1:] - resid_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + config.penalty
        )
        splits.append(gain.reshape(1 << level, -1).argmax(axis=1))
        column_idx, bin_idx = np.divmod(splits[-1][node], _N_BINS)
        node = 2 * node + (bins[column_idx, np.arange(len(node))] > bin_idx)
    resid_sum, hess_sum = (
        np.bincount(node, weights, 1 << config.depth)
        for weights in (residuals, hessians)
    )
    return *np.divmod(np.concatenate(splits), _N_BINS), resid_sum / (
        hess_sum + config.penalty
    )
