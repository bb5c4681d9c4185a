"""Gradient-boosted decision trees in numpy, for classifiers that run inside Spark tasks.

Trees are complete binary trees of one fixed depth, so a whole forest is three arrays (split
feature, split threshold, leaf value) and scoring a batch is ``depth`` indexing steps for all
rows and trees at once. Chosen features can be held monotonic: the score then never falls (or
never rises) when only that feature grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A fitted model: ``feature`` and ``threshold`` are (trees, 2**depth - 1), ``leaf`` is
    (trees, 2**depth). A node sends a row right if its feature exceeds the threshold."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of a (rows, features) matrix."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        return self.bias + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(rows)))


def fit(
    rows: np.ndarray, labels: np.ndarray, monotonic: dict[int, int] | None = None,
    trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 2.0,
) -> Forest:
    """Fit a forest to 0/1 ``labels`` by Newton boosting of the logistic loss.

    ``monotonic`` maps a feature's index to +1 (score may only rise with it) or -1. Splits
    against that direction are refused, and both children inherit bounds on their values from
    the split's midpoint, so that deeper splits keep the order too. With no rows or a single
    class, the model is constant.
    """
    rows, labels = np.asarray(rows, dtype=np.float64), np.asarray(labels, dtype=np.float64)
    inner, width = 2**depth - 1, rows.shape[1]
    rate_of_ones = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    direction = np.zeros(width)
    for column, sign in (monotonic or {}).items():
        direction[column] = sign
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(labels) == 0 or labels.min() == labels.max():
        return Forest(bias, feature, threshold, leaf)

    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], rows[:, j]) for j in range(width)], axis=1)
    columns = np.arange(width) * bins
    margin = np.full(len(labels), bias)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + columns + binned).ravel()
            size = count * width * bins
            g, h = (
                np.bincount(cell, np.repeat(x, width), size).reshape(count, width, bins).cumsum(axis=2)
                for x in (slope, curve)
            )
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            floor, ceiling = (x[first : first + count, None, None] for x in (low, high))
            left = np.clip(g / (h + ridge), floor, ceiling)
            right = np.clip((g_all - g) / (h_all - h + ridge), floor, ceiling)

            def loss(total, curvature, value):
                return -total * value + 0.5 * (curvature + ridge) * value**2

            whole = np.clip(g_all / (h_all + ridge), floor, ceiling)
            gain = loss(g_all, h_all, whole) - loss(g, h, left) - loss(g_all - g, h_all - h, right)
            refused = (right - left) * direction[None, :, None] < 0
            gain[refused | (h < 1) | (h_all - h < 1)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                column, at = divmod(int(best[k]), bins)
                i = first + k
                low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
                if gain[k, column, at] <= 1e-9:
                    continue
                feature[tree, i], threshold[tree, i] = column, edges[at, column]
                middle = (left[k, column, at] + right[k, column, at]) / 2
                if direction[column] > 0:
                    high[2 * i + 1] = low[2 * i + 2] = middle
                elif direction[column] < 0:
                    low[2 * i + 1] = high[2 * i + 2] = middle
            side = np.take_along_axis(rows, feature[tree, node][:, None], axis=1)[:, 0] > threshold[tree, node]
            node = 2 * node + 1 + side
        place = node - inner
        total, curvature = (np.bincount(place, x, inner + 1) for x in (slope, curve))
        leaf[tree] = rate * np.clip(total / (curvature + ridge), low[inner:], high[inner:])
        margin += leaf[tree, place]
    return Forest(bias, feature, threshold, leaf)
