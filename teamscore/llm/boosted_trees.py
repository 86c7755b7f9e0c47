"""Gradient-boosted trees on a few dense features, with isotonic calibration."""

from __future__ import annotations

import numpy as np


class Trees:
    """Binary classifier; features are cut into quantile bins, trees are complete to ``depth``."""

    def __init__(self, count: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, least: float = 3.0):
        self.count, self.depth, self.rate, self.bins, self.least = count, depth, rate, bins, least

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, x[:, f], "right") for f, cut in enumerate(self.cuts)], 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(x[:, f], quantiles)) for f in range(x.shape[1])]
        binned = self._binned(x)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        score = np.full(len(y), self.base)
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, p - y, p * (1 - p))
            self.trees.append(tree)
            score += self._leaves(tree, binned)
        return self

    def _grow(self, binned: np.ndarray, g: np.ndarray, h: np.ndarray):
        """Feature and bin of each inner node, in level order, and the leaves' values."""
        node = np.zeros(len(g), np.int64)
        splits = []
        for level in range(self.depth):
            nodes = 1 << level
            best = np.full(nodes, 1e-9)
            feature, cut = np.zeros(nodes, np.int64), np.full(nodes, self.bins)
            for f in range(binned.shape[1]):
                at = node * self.bins + binned[:, f]
                sums = [np.bincount(at, w, nodes * self.bins).reshape(nodes, self.bins).cumsum(1) for w in (g, h)]
                (gl, hl), (ga, ha) = sums, (x[:, -1:] for x in sums)
                gain = gl ** 2 / (hl + 1) + (ga - gl) ** 2 / (ha - hl + 1) - ga ** 2 / (ha + 1)
                gain[(hl < self.least * 0.1) | (ha - hl < self.least * 0.1)] = 0
                where = gain.argmax(1)
                value = gain[np.arange(nodes), where]
                better = value > best
                best[better], feature[better], cut[better] = value[better], f, where[better]
            splits.append((feature, cut))
            node = 2 * node + (binned[np.arange(len(node)), feature[node]] > cut[node])
        leaves = 1 << self.depth
        return splits, -self.rate * np.bincount(node, g, leaves) / (np.bincount(node, h, leaves) + 1)

    def _leaves(self, tree, binned: np.ndarray) -> np.ndarray:
        splits, values = tree
        node = np.zeros(len(binned), np.int64)
        for feature, cut in splits:
            node = 2 * node + (binned[np.arange(len(node)), feature[node]] > cut[node])
        return values[node]

    def score(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.base + sum((self._leaves(t, binned) for t in self.trees), np.zeros(len(x)))


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing function of the score that fits ``y`` best."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []  # sum of y, count, sum of scores
    for s, v in zip(score[order].tolist(), y[order].tolist()):
        blocks.append([v, 1, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total, count, place = np.array(blocks).T
    return place / count, total / count


class Classifier:
    """Trees whose scores are turned into probabilities learned from rows they had not seen."""

    def __init__(self, x: np.ndarray, y: np.ndarray, folds: int = 3):
        fold = np.arange(len(y)) % folds
        unseen = np.zeros(len(y))
        for k in range(folds):
            if (fold != k).any():
                unseen[fold == k] = Trees().fit(x[fold != k], y[fold != k]).score(x[fold == k])
        self.places, self.values = isotonic(unseen, y)
        self.trees = Trees().fit(x, y)

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = self.trees.score(x)
        # A trace of the raw score keeps the order inside flat parts.
        return 0.99 * np.interp(score, self.places, self.values) + 0.01 / (1 + np.exp(-score))
