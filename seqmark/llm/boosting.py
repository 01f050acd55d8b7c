"""Gradient-boosted trees for small feature tables, in numpy.

Trees are grown on a bounded sample and kept as flat arrays, one row per tree,
so that a batch of rows walks down all trees in a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: the children of node i are 2i + 1 and 2i + 2;
    a row goes right when its feature is above the node's threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class per row."""
        total = np.full(len(rows), self.base)
        depth = self.leaf.shape[1].bit_length() - 1
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(grad, hess, codes, n_bins, monotone, low, high, least, ridge):
    """(gain, feature, bin, left value, right value) of the best split that
    keeps to the constraints; the first feature wins a tie."""
    best = (1e-6, -1, 0, 0.0, 0.0)
    whole = grad.sum() ** 2 / (hess.sum() + ridge)
    for f in range(codes.shape[1]):
        g = np.bincount(codes[:, f], grad, n_bins).cumsum()
        h = np.bincount(codes[:, f], hess, n_bins).cumsum()
        gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
        left, right = np.clip(-gl / (hl + ridge), low, high), np.clip(-gr / (hr + ridge), low, high)
        gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - whole
        allowed = (hl >= least) & (hr >= least) & (monotone[f] * (right - left) >= 0)
        gain = np.where(allowed, gain, -1.0)
        b = int(gain.argmax())
        if gain[b] > best[0]:
            best = (float(gain[b]), f, b, float(left[b]), float(right[b]))
    return best


def fit_trees(rows: np.ndarray, positive: np.ndarray, monotone: tuple[int, ...] | None = None,
              trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, least: float = 2.0,
              ridge: float = 1.0) -> BoostedTrees:
    """Fit to 0/1 labels by the logistic loss.

    ``monotone`` holds per feature 1 (the score must not fall as it rises), -1
    (must not rise) or 0. A split on such a feature also bounds what the two
    branches may reach further down, so the whole tree keeps to it.
    """
    n, width = rows.shape
    monotone = monotone or (0,) * width
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1)
             for f in range(width)]
    codes = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], 1)
    share = min(max(positive.mean() if n else 0.5, 1e-3), 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(n, base), 2**depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        grad, hess = chance - positive, np.maximum(chance * (1 - chance), 1e-6)
        node = np.zeros(n, np.int64)
        bounds = {0: (-np.inf, np.inf)}
        values = {0: 0.0}
        for i in range(inner):
            low, high = bounds[i]
            inside = np.flatnonzero(node == i)
            gain, f, b, left, right = _best_split(grad[inside], hess[inside], codes[inside], bins, monotone,
                                                  low, high, least, ridge) if len(inside) else (0, -1, 0, 0, 0)
            bounds[2 * i + 1], bounds[2 * i + 2] = (low, high), (low, high)
            values[2 * i + 1] = values[2 * i + 2] = values[i]
            node[inside] = 2 * i + 1
            if f < 0:
                continue
            features[t, i], thresholds[t, i] = f, edges[f][min(b, len(edges[f]) - 1)]
            node[inside] += codes[inside, f] > b
            values[2 * i + 1], values[2 * i + 2] = left, right
            if monotone[f]:
                middle = (left + right) / 2
                below, above = (low, middle), (middle, high)
                bounds[2 * i + 1], bounds[2 * i + 2] = (below, above) if monotone[f] > 0 else (above, below)
        leaves[t] = [rate * values[inner + i] for i in range(inner + 1)]
        total += leaves[t][node - inner]
    return BoostedTrees(features, thresholds, leaves, base)
