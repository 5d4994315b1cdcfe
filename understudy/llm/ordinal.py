"""Cumulative-link regression on sparse binary features.

Follows McCullagh, "Regression Models for Ordinal Data" (1980): all grades share one score, the sum of
a row's feature weights, and P(grade >= j) = sigmoid(score - threshold j) for ordered thresholds.
An L1 penalty keeps most weights at 0, so the solver uses a small active set of features and expands it
until no other feature could improve the fit.
"""

import warnings
from dataclasses import dataclass

import numpy as np

from understudy.llm.arrays import slice_by_cost, is_run_start
from understudy.llm.hashing import HashTable

FEATURES_PER_LOOKUP = 200_000
FEATURES_PER_PASS = 100
MAX_ITERATIONS = 200
DAMPING = 1e-3

# The fit has converged when no gradient violates its optimality condition by more than this fraction of its penalty.
TOLERANCE = 0.05


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the sorted observed ``grades``, the ``thresholds`` between them, and the non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: HashTable

    def scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        weights = self.weights.get(features)
        nonzero_idx = np.flatnonzero(weights)
        return np.bincount(
            np.searchsorted(offsets, nonzero_idx, "right") - 1,
            weights[nonzero_idx],
            len(offsets) - 1,
        )


def fit_ordinal(
    features: np.ndarray, offsets: np.ndarray, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit the ratings by penalised maximum likelihood. ``offsets`` delimits each row's distinct features.

    Spurious correlation with the ratings grows with the square root of a feature's count, so its penalty does too.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), HashTable(features[:0], np.zeros(0)))
    vocab, counts, row, column = _find_recurring_features(features, offsets)
    penalties = 1 + penalty * np.sqrt(counts)
    cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.zeros(len(vocab))
    for _ in range(MAX_ITERATIONS):
        nll = _NegativeLogLikelihood(
            np.bincount(row, weights[column], len(labels)), thresholds, labels
        )
        grad_ratio = (
            np.abs(np.bincount(column, nll.slopes[row], len(vocab)))
            / penalties
            * (weights == 0)
        )
        new_features = np.argsort(-grad_ratio, kind="stable")[
            : min(FEATURES_PER_PASS, np.sum(grad_ratio > 1 + 2 * TOLERANCE))
        ]
        if not len(new_features):
            break
        active = weights != 0
        active[new_features] = True
        active_entries = active[column]
        design = np.zeros((len(labels), active.sum()))
        design[row[active_entries], (np.cumsum(active) - 1)[column[active_entries]]] = 1
        thresholds, weights[active] = _fit_proximal_newton(
            design, labels, thresholds, weights[active], penalties[active]
        )
    else:
        warnings.warn(
            f"the ordinal regression did not settle in {MAX_ITERATIONS} passes",
            stacklevel=2,
        )
    return OrdinalModel(
        grades, thresholds, HashTable(vocab[weights != 0], weights[weights != 0])
    )


def _find_recurring_features(
    features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the features found in multiple rows, their counts, and the row and column index of each occurrence.

    A feature's gradient is bounded by its count, so a feature that occurs once can never exceed its penalty.
    """
    sorted_features = np.sort(features)
    run_starts = np.flatnonzero(is_run_start(sorted_features))
    counts = np.diff(run_starts, append=len(features))
    vocab = sorted_features[run_starts[counts > 1]]
    counts = counts[counts > 1]
    feature_to_id = HashTable(vocab, np.arange(1, len(vocab) + 1, dtype=np.int32))
    rows = []
    columns = []
    for chunk in slice_by_cost(np.diff(offsets), FEATURES_PER_LOOKUP):
        ids = feature_to_id.get(features[offsets[chunk.start] : offsets[chunk.stop]])
        rows.append(
            np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int32),
                np.diff(offsets)[chunk],
            )[ids > 0]
        )
        columns.append(ids[ids > 0] - 1)
    return vocab, counts, np.concatenate(rows), np.concatenate(columns)


class _NegativeLogLikelihood:
    """The negative log-likelihood of the ordinal labels, and its derivatives.

    A label's probability is the product of the probability of exceeding its lower threshold, that of not
    exceeding its upper threshold, and a factor that depends only on their gap and keeps them ordered.
    """

    def __init__(
        self, scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
    ) -> None:
        threshold_idx = np.arange(len(thresholds))
        signs = (labels[:, None] == threshold_idx).astype(float) - (
            labels[:, None] == threshold_idx + 1
        )
        losses = np.logaddexp(0, signs * (scores[:, None] - thresholds)) * (signs != 0)
        error_probs = -np.expm1(-losses)
        self.pulls = signs * error_probs
        self.curvatures = error_probs * (1 - error_probs)
        self.slopes = self.pulls.sum(axis=1)
        self.apart = -np.expm1(-np.diff(thresholds))
        self.n_between = np.bincount(labels)[1:-1]
        self.loss = (
            losses.sum() - self.n_between @ np.log(self.apart)
            if np.all(self.apart > 0)
            else np.inf
        )

    def derivatives(self, design: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian with respect to the thresholds followed by the weights."""
        diff_matrix = np.diff(np.eye(len(self.apart) + 1), axis=0)
        odds = self.n_between * (1 - self.apart) / self.apart
        gradient = np.append(
            -self.pulls.sum(axis=0) - odds @ diff_matrix, self.slopes @ design
        )
        threshold_block = (
            np.diag(self.curvatures.sum(axis=0))
            + diff_matrix.T * (odds / self.apart) @ diff_matrix
        )
        cross_block = -self.curvatures.T @ design
        scaled = design * np.sqrt(self.curvatures.sum(axis=1, keepdims=True))
        return gradient, np.block(
            [[threshold_block, cross_block], [cross_block.T, scaled.T @ scaled]]
        )


def _fit_proximal_newton(
    design: np.ndarray,
    labels: np.ndarray,
    thresholds: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> list[np.ndarray]:
    """Optimise the thresholds and weights for the features in ``design`` with the proximal Newton method."""
    n_thresholds = len(thresholds)
    params, l1_penalties = np.append(thresholds, weights), np.append(
        np.zeros(n_thresholds), penalties
    )

    def evaluate_nll(params: np.ndarray) -> _NegativeLogLikelihood:
        return _NegativeLogLikelihood(
            design @ params[n_thresholds:], params[:n_thresholds], labels
        )

    for _ in range(MAX_ITERATIONS):
        nll = evaluate_nll(params)
        gradient, hessian = nll.derivatives(design)
        if _is_optimal(params, gradient, l1_penalties, TOLERANCE):
            break
        step = (
            _minimise_quadratic(
                params, gradient, hessian + DAMPING * np.eye(len(params)), l1_penalties
            )
            - params
        )
        while evaluate_nll(params + step).loss + l1_penalties @ np.abs(
            params + step
        ) > nll.loss + l1_penalties @ np.abs(params):
            step /= 2
        params = params + step
    return np.split(params, [n_thresholds])


def _is_optimal(
    params: np.ndarray, gradient: np.ndarray, penalties: np.ndarray, tolerance: float
) -> bool:
    violations = np.where(
        params == 0,
        np.abs(gradient) - penalties,
        np.abs(gradient + penalties * np.sign(params)),
    )
    return bool(np.all(violations <= tolerance * np.maximum(penalties, 1)))


def _minimise_quadratic(
    initial: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Approximately minimise an L1-penalised quadratic with accelerated proximal gradient descent."""
    step_sizes = 1 / np.abs(hessian).sum(axis=1)
    params = initial
    lookahead = initial
    momentum_steps = 0
    for _ in range(10 * MAX_ITERATIONS):
        unpenalised = lookahead - step_sizes * (
            gradient + hessian @ (lookahead - initial)
        )
        updated = np.sign(unpenalised) * np.maximum(
            np.abs(unpenalised) - step_sizes * penalties, 0
        )
        if momentum_steps % 10 == 0 and _is_optimal(
            updated, gradient + hessian @ (updated - initial), penalties, TOLERANCE / 2
        ):
            return updated
        momentum_steps = (
            momentum_steps + 1
            if (updated - lookahead) / step_sizes @ (updated - params) > 0
            else 0
        )
        params, lookahead = updated, updated + momentum_steps / (momentum_steps + 3) * (
            updated - params
        )
    return params
