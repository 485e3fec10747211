"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups, with one table per feature and one per selected feature pair. The
tables are learnt by boosting trees with one split per feature, cycling through the terms at a low learning
rate so that the effect is distributed across correlated features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 256
PAIR_BINS = 32

_L2_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin `edges` for each feature and lookup `tables` keyed by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds, with shape (n_terms, n_samples)."""
        bins = _bin_features(features, self.edges)
        return np.array(
            [
                table.ravel()[_cell_indices(bins, term)]
                for term, table in self.tables.items()
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        return sigmoid(self.intercept + self.contributions(features).sum(axis=0))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    n_rounds: int = 120,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit the main effects, then the top `pairs` interactions on the residuals. Empty input gives all-zero tables."""
    edges = [_compute_bin_edges(column) for column in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables = _boost_terms(
        [(index,) for index in range(len(edges))],
        bins,
        labels,
        log_odds,
        n_rounds,
        learning_rate,
    )

    derivatives = _compute_loss_derivatives(labels, log_odds)
    gains = {
        pair: _fit_best_tree(_cell_indices(bins, pair), pair, *derivatives)[1]
        for pair in combinations(range(len(edges)), 2)
    }
    top_pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    return AdditiveModel(
        edges,
        intercept,
        tables
        | _boost_terms(top_pairs, bins, labels, log_odds, n_rounds, learning_rate),
    )


def _boost_terms(
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> dict[Term, np.ndarray]:
    """Fit a lookup table for each term by cyclic boosting. `log_odds` is updated in place."""
    tables = {term: np.zeros(_table_shape(term)) for term in terms}
    cells = {term: _cell_indices(bins, term) for term in terms}
    for term in terms * n_rounds:
        step = (
            learning_rate
            * _fit_best_tree(
                cells[term], term, *_compute_loss_derivatives(labels, log_odds)
            )[0]
        )
        tables[term] += step
        log_odds += step.ravel()[cells[term]]
    return tables


def _compute_loss_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals (negative gradients) and Hessians of the logistic loss."""
    probabilities = sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _fit_best_tree(
    cells: np.ndarray, term: Term, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split per feature in the term. Return its table of Newton steps and its gain."""
    shape = _table_shape(term)
    residual_sums, hessian_sums = (
        _compute_leaf_sums(np.bincount(cells, values, np.prod(shape)).reshape(shape))
        for values in (residuals, hessians)
    )
    steps = residual_sums / (hessian_sums + _L2_PENALTY)
    gains = (residual_sums * steps).reshape(*shape, -1).sum(axis=-1)
    best_splits = np.unravel_index(gains.argmax(), shape)
    leaf_indices = [
        (np.arange(size) > split).astype(int) for size, split in zip(shape, best_splits)
    ]
    return steps[best_splits][np.ix_(*leaf_indices)], gains[best_splits]


def _compute_leaf_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the leaf sums for every combination of splits. Each input axis adds a trailing left/right axis."""
    sums = histogram
    for axis in range(histogram.ndim):
        left_sums = sums.cumsum(axis)
        sums = np.stack([left_sums, left_sums.take([-1], axis) - left_sums], axis=-1)
    return sums


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between each quantile and the next distinct value. Tied quantiles leave empty bins."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    lower_indices = np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, features.T)
        ]
    )


def _table_shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    shape = _table_shape(term)
    return np.ravel_multi_index(bins[list(term)] * shape[0] // BINS, shape)
