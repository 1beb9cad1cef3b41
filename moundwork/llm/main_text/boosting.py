"""Gradient-boosted trees for two classes, as plain arrays that a task can score batches with."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
# The L2 penalty on leaf values.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Split n leads to 2n, or to 2n + 1 above its threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
    ) -> "BoostedTrees":
        """Newton boosting of the logistic loss, with splits chosen from histograms."""
        cuts = np.quantile(
            points, np.arange(1, _BINS) / _BINS, axis=0, method="lower"
        ).T
        bins = np.array(
            [cut.searchsorted(x) for cut, x in zip(cuts, points.T, strict=True)]
        )
        shape = (trees, 2**depth)
        model = cls(
            np.zeros(shape, np.intp), np.zeros(shape, points.dtype), np.zeros(shape)
        )
        log_odds = np.zeros(len(labels))
        rows = np.arange(len(labels))
        for tree in range(trees):
            predicted = np.exp(-np.logaddexp(0, -log_odds))
            errors, weights = labels - predicted, predicted * (1 - predicted)
            places = np.zeros(len(labels), np.intp)
            for level in range(depth):
                feature, cut = _find_best_splits(
                    bins, places, 2**level, errors, weights
                )
                splits = slice(2**level, 2 ** (level + 1))
                model.features[tree, splits] = feature
                model.thresholds[tree, splits] = cuts[feature, cut]
                places = 2 * places + (bins[feature[places], rows] > cut[places])
            error, weight = (
                np.bincount(places, each, 2**depth) for each in (errors, weights)
            )
            model.leaves[tree] = rate * error / (weight + _L2_PENALTY)
            log_odds += model.leaves[tree, places]
        return model

    def log_odds(self, points: np.ndarray) -> np.ndarray:
        """How much likelier the true class is than the false one, for each row."""
        cells = points.ravel()
        row_starts = np.arange(len(points)) * points.shape[1]
        total = np.zeros(len(points))
        width = self.leaves.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            split = np.ones(len(points), np.intp)
            for _ in range(width.bit_length() - 1):
                above = cells.take(row_starts + features.take(split)) > thresholds.take(
                    split
                )
                split = 2 * split + above
            total += leaves.take(split - width)
        return total


def _find_best_splits(
    bins: np.ndarray,
    places: np.ndarray,
    width: int,
    errors: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each of a level's ``width`` nodes, the feature and the bin after which to split it."""
    offsets = places * _BINS
    histograms = [
        [np.bincount(cells, each, width * _BINS) for each in (errors, weights)]
        for cells in (offsets + feature for feature in bins)
    ]
    error, weight = (
        np.reshape(histograms, (-1, 2, width, _BINS)).cumsum(3).transpose(1, 2, 0, 3)
    )
    gains = error**2 / (weight + _L2_PENALTY)
    gains += (error[..., -1:] - error) ** 2 / (weight[..., -1:] - weight + _L2_PENALTY)
    return np.divmod(gains[..., :-1].reshape(width, -1).argmax(axis=1), _BINS - 1)
