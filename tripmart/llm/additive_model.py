"""A generalised additive model with pairwise interactions (GA2M) on binned features.

Cyclic boosting fits one shallow tree after another, each on one feature's bins, and
adds it to that feature's lookup table; then the pairs of features that explain most of
what is left get tables of their own. Scoring adds one table entry per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15
#: Added to a leaf's curvature, so that leaves with few rows stay near zero.
SHRINKAGE = 5.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and a table per pair of features."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``features``."""
        bins = binned(features, self.edges)
        total = np.full(len(features), self.bias)
        for column, table in zip(bins.T, self.tables):
            total += table[column]
        for (i, j), table in self.pairs.items():
            total += table[coarse(bins[:, i]), coarse(bins[:, j])]
        return sigmoid(total)


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    columns = [np.searchsorted(e, x, side="right") for e, x in zip(edges, features.T)]
    return np.stack(columns, axis=1)


def coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _halves(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, int]:
    """The gain of the best split of a run of bins in two, and where it is."""
    g, h = np.cumsum(gradient), np.cumsum(curvature)
    fit = lambda a, b: a**2 / (b + SHRINKAGE)
    gains = fit(g[:-1], h[:-1]) + fit(g[-1] - g[:-1], h[-1] - h[:-1]) - fit(g[-1], h[-1])
    best = int(np.argmax(gains))
    return float(gains[best]), best + 1


def tree(gradient: np.ndarray, curvature: np.ndarray, leaves: int = 4) -> np.ndarray:
    """The values that a tree with up to ``leaves`` leaves gives a feature's bins."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        splits = [
            (*_halves(gradient[a:b], curvature[a:b]), a, b) for a, b in parts if b - a > 1
        ]
        if not splits or max(splits)[0] <= 1e-9:
            break
        _, at, a, b = max(splits)
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    values = np.zeros(len(gradient))
    for a, b in parts:
        values[a:b] = gradient[a:b].sum() / (curvature[a:b].sum() + SHRINKAGE)
    return values


def _cell_tree(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, np.ndarray]:
    """The best four-leaf tree that splits each feature of a pair once: its gain and values."""
    corners = lambda t: np.cumsum(np.cumsum(t, axis=0), axis=1)
    g, h = corners(gradient), corners(curvature)

    def quadrants(t: np.ndarray) -> np.ndarray:
        inner, rows, columns, total = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1], t[-1, -1]
        return np.stack([inner, rows - inner, columns - inner, total - rows - columns + inner])

    value = quadrants(g) / (quadrants(h) + SHRINKAGE)
    gains = (value * quadrants(g)).sum(axis=0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    out = np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value[:, i, j]
    return float(gains[i, j]), out


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model to rows of finite ``features`` and ``labels`` of 0 and 1.

    With labels of one kind only, every score is near that label; without rows it is 1.
    """
    count, width = features.shape
    share = (labels.sum() + 0.5) / (count + 1) if count else 1 - 1e-6
    bias = float(np.log(share / (1 - share)))
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(x, quantiles)) if count else np.array([]) for x in features.T]
    model = AdditiveModel(bias, edges, [np.zeros(BINS) for _ in range(width)], {})
    if not count or labels.min() == labels.max():
        return model
    bins, total = binned(features, edges), np.full(count, bias)
    for _ in range(ROUNDS):
        for column, table in zip(bins.T, model.tables):
            p = sigmoid(total)
            step = RATE * tree(
                np.bincount(column, labels - p, BINS), np.bincount(column, p * (1 - p), BINS)
            )
            table += step
            total += step[column]
    small = coarse(bins)
    cells = {pair: small[:, pair[0]] * PAIR_BINS + small[:, pair[1]] for pair in combinations(range(width), 2)}

    def best(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        p, shape = sigmoid(total), (PAIR_BINS, PAIR_BINS)
        sums = [np.bincount(cells[pair], w, PAIR_BINS**2).reshape(shape) for w in (labels - p, p * (1 - p))]
        return _cell_tree(*sums)

    for pair in sorted(cells, key=lambda c: -best(c)[0])[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 3):
        for pair, table in model.pairs.items():
            step = RATE * best(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model
