"""Gradient-boosted trees kept as flat node arrays, with monotonic constraints.

Every tree is a complete binary tree of one depth. Node ``i`` of a tree has the children
``2i+1`` and ``2i+2``, so a model is four arrays and all rows of a batch descend together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf, and the log-odds to start from."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.bias)
        inner = self.feature.shape[1]
        at = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, rises: list[int], trees: int = 40, depth: int = 3,
              rate: float = 0.3, ridge: float = 1.0, min_gain: float = 1e-3) -> Trees:
    """Fit trees to 0/1 ``labels`` by logistic loss.

    ``rises`` has a number for each feature: 1 if the score may only rise with it, -1 if it
    may only fall, 0 if it is free. A split that breaks this is not taken, and the two sides
    keep to values below and above the middle of the split, which holds for whole trees.
    Without rows, or with one label only, the model is a constant.
    """
    inner, leaves = 2 ** depth - 1, 2 ** depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return Trees(feature, threshold, value, bias)
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    bins = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], axis=1)
    total = np.full(len(rows), bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            here = node == i
            low, high = bounds[i]
            found = _best_split(bins[here], slope[here], bend[here], cuts, rises, low, high, ridge, min_gain)
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if found:
                feature[t, i], cut, left, right = found
                threshold[t, i] = cuts[feature[t, i]][cut]
                middle = (left + right) / 2
                if rises[feature[t, i]]:
                    sides = ((low, middle), (middle, high))
                    bounds[2 * i + 1], bounds[2 * i + 2] = sides if rises[feature[t, i]] > 0 else ((middle, high), (low, middle))
            node[here] = 2 * i + 1 + (rows[here, feature[t, i]] > threshold[t, i])
        for k in range(leaves):
            here = node == inner + k
            value[t, k] = rate * np.clip(slope[here].sum() / (bend[here].sum() + ridge), *bounds[inner + k])
        total += value[t, node - inner]
    return Trees(feature, threshold, value, bias)


def _best_split(bins, slope, bend, cuts, rises, low, high, ridge, min_gain):
    """Feature, cut and the two sides' values of the split that lowers the loss most, or None."""
    best, most = None, min_gain
    whole = slope.sum() ** 2 / (bend.sum() + ridge)
    for f, cut in enumerate(cuts):
        g = np.bincount(bins[:, f], slope, len(cut) + 1).cumsum()
        h = np.bincount(bins[:, f], bend, len(cut) + 1).cumsum()
        left = np.clip(g[:-1] / (h[:-1] + ridge), low, high)
        right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + ridge), low, high)
        gain = 2 * left * g[:-1] - left ** 2 * (h[:-1] + ridge) + 2 * right * (g[-1] - g[:-1]) - right ** 2 * (h[-1] - h[:-1] + ridge) - whole
        gain[rises[f] * (right - left) < 0] = -np.inf
        if len(gain) and gain.max() > most:
            at = int(gain.argmax())
            best, most = (f, at, left[at], right[at]), gain[at]
    return best
