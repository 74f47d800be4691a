"""Gradient-boosted trees on numpy arrays, with features that may only pull one way."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """All trees in flat arrays, one row a tree: scoring walks every row of the input at once.

    A node sends a row left if its ``feature`` is at most ``threshold``; the children of
    node i are 2i + 1 and 2i + 2. Leaves have feature -1 and a ``value``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while True:
                asks = feature[node]
                inner = asks >= 0
                if not inner.any():
                    break
                right = x[rows, np.maximum(asks, 0)] > threshold[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 40, depth: int = 3,
               rate: float = 0.2, bins: int = 32, ridge: float = 1.0) -> Forest:
    """Fit trees to 0/1 labels by the logistic loss.

    ``monotone`` has for each feature 1 (the score may only rise with it), -1 (only fall)
    or 0. A split on such a feature is taken only if its sides are in that order, and all
    leaves below each side stay on their side of the middle between them.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    total, size = np.full(len(y), bias), 2 ** (depth + 1) - 1
    forest = Forest(np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size)), bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        waiting = [(0, np.arange(len(y)), -np.inf, np.inf)]
        while waiting:
            node, rows, low, high = waiting.pop()
            best = _best_split(binned[rows], gradient[rows], weight[rows], monotone, bins, ridge) \
                if 2 * node + 2 < size and len(rows) > 1 else None
            if best is None:
                leaf = np.clip(gradient[rows].sum() / (weight[rows].sum() + ridge), low, high)
                forest.value[t, node] = rate * leaf
                total[rows] += rate * leaf
                continue
            f, cut, left, right = best
            forest.feature[t, node], forest.threshold[t, node] = f, edges[f][cut]
            goes = binned[rows, f] > cut
            middle = np.clip((left + right) / 2, low, high)
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                int(monotone[f]), ((low, high), (low, high)))
            waiting += [(2 * node + 1, rows[~goes], *bounds[0]), (2 * node + 2, rows[goes], *bounds[1])]
    return forest


def _best_split(binned, gradient, weight, monotone, bins, ridge):
    """The feature and bin that lower the loss most, with the values of both sides."""
    best, gain = None, 1e-6
    all_g, all_w = gradient.sum(), weight.sum()
    for f in range(binned.shape[1]):
        g = np.cumsum(np.bincount(binned[:, f], gradient, bins))[:-1]
        w = np.cumsum(np.bincount(binned[:, f], weight, bins))[:-1]
        n = np.cumsum(np.bincount(binned[:, f], minlength=bins))[:-1]
        left, right = g / (w + ridge), (all_g - g) / (all_w - w + ridge)
        gains = g * left + (all_g - g) * right - all_g ** 2 / (all_w + ridge)
        gains[(n == 0) | (n == len(binned)) | (monotone[f] * (right - left) < 0)] = -np.inf
        cut = int(np.argmax(gains))
        if gains[cut] > gain:
            best, gain = (f, cut, left[cut], right[cut]), gains[cut]
    return best
