"""Gradient-boosted trees and isotonic calibration, for a bounded sample and for scoring inside tasks."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n has the children 2n + 1 and, above its threshold, 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each row of features."""
        trees = np.arange(len(self.leaves))
        n_inner = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(n_inner.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_inner].sum(axis=1)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    rate: float = 0.3,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Minimise logistic loss by Newton steps, growing each tree level by level from histograms of the features."""
    cuts = np.quantile(rows, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower").T
    cells = np.column_stack(
        [np.searchsorted(cut, values) for cut, values in zip(cuts, rows.T)]
    )
    cells += np.arange(len(cuts)) * _NUM_BINS
    n_inner = 2**depth - 1
    model = BoostedTrees(
        np.zeros((n_trees, n_inner), int),
        np.zeros((n_trees, n_inner)),
        np.zeros((n_trees, 2**depth)),
    )
    margins = np.zeros(len(rows))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        chances = 1 / (1 + np.exp(-margins))
        slopes, curvatures = labels - chances, chances * (1 - chances)
        nodes = np.zeros(len(rows), np.int64)
        for width in (2**level for level in range(depth)):
            places = (nodes[:, None] * cuts.size + cells).ravel()
            slope, curvature = (
                np.bincount(places, each.repeat(len(cuts)), width * cuts.size)
                .reshape(width, -1, _NUM_BINS)
                .cumsum(axis=2)
                for each in (slopes, curvatures)
            )
            gains = slope**2 / (curvature + penalty)
            gains += (slope[..., -1:] - slope) ** 2 / (
                curvature[..., -1:] - curvature + penalty
            )
            feature, cut = np.divmod(gains.reshape(width, -1).argmax(axis=1), _NUM_BINS)
            (
                features[width - 1 : 2 * width - 1],
                thresholds[width - 1 : 2 * width - 1],
            ) = (feature, cuts[feature, cut])
            nodes = 2 * nodes + (
                rows[np.arange(len(rows)), feature[nodes]] > cuts[feature, cut][nodes]
            )
        leaves[:] = (
            rate
            * np.bincount(nodes, slopes, 2**depth)
            / (np.bincount(nodes, curvatures, 2**depth) + penalty)
        )
        margins += leaves[nodes]
    return model


@dataclass(frozen=True)
class Calibration:
    """A rising curve from margins to the share of true cases that was observed at them."""

    margins: np.ndarray
    shares: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Isotonic regression: pool neighbouring margins until their shares of true cases rise."""
    distinct, group, sizes = np.unique(margins, return_inverse=True, return_counts=True)
    pools = []
    for pool in np.column_stack([sizes, np.bincount(group, labels), distinct * sizes]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, true_cases, margin_totals = np.array(pools).T
    return Calibration(margin_totals / sizes, true_cases / sizes)
