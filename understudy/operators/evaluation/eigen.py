"""Compute the leading eigenvectors of a covariance matrix of any size from its sparse cross-product matrix.

The highest-variance features form the *head*, whose block is solved directly. The *tail* of rare
indicators stays distributed and is represented by a few trial vectors, iteratively refined using their
residuals, as in LOBPCG (Knyazev, "Toward the Optimal Preconditioned Eigensolver", 2001). Rare indicators
contribute little variance, so few iterations are needed; a matrix without a tail needs none.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    desc,
    lit,
    max_by,
    posexplode,
    transform,
    try_divide,
    when,
    zip_with,
)

from understudy.functions import draws
from understudy.functions.columns import collection_literal
from understudy.session import run_in_parallel, create_local_dataframe, materialise

HEAD_DIMENSIONS = 512
OVERSAMPLING_VECTORS = 6
RANK_TOLERANCE = 1e-12

# Index of the intercept, a feature that is always 1, so its cross products are the sums of the other features.
INTERCEPT_INDEX = -1

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Components:
    """Explained variances in descending order and their unit eigenvectors; both are 0 beyond the matrix rank.

    ``weights`` has one row per feature index in ``head``. The `INTERCEPT_INDEX` row comes first and centres
    the projection. ``tail`` holds rows (place, weights) for any remaining features, where ``place`` is the index.
    """

    variances: np.ndarray
    head: list[int]
    weights: np.ndarray
    tail: DataFrame | None = None

    def table(self) -> DataFrame:
        """Return the union of the head and tail weights as rows (place, weights)."""
        rows = zip(self.head, self.weights.tolist())
        return create_local_dataframe(
            self.tail.sparkSession, rows, "place bigint, weights array<double>"
        ).union(self.tail)


def dense_components(
    products: list[tuple[int, int, float]], n_features: int, count: int
) -> Components:
    """Compute the leading components from all entries (place, other, value) of a matrix with no tail."""
    head = [INTERCEPT_INDEX, *range(n_features)]
    variances, weights = _solve_eigenproblem(_collect_submatrix(products, head), count)
    return Components(variances, head, weights * _canonical_signs(weights))


def sparse_components(
    products: DataFrame, count: int, tolerance: float, max_steps: int = 200
) -> Components:
    """Compute the leading components from the entries (place, other, value) of a sparse symmetric matrix.

    Iterates until the relative residual is within ``tolerance``, or logs a warning after ``max_steps``.
    """
    n_vectors = count + OVERSAMPLING_VECTORS
    diagonal_df = products.where(
        (col("place") == col("other")) & (col("place") != INTERCEPT_INDEX)
    )
    head = [
        INTERCEPT_INDEX,
        *sorted(
            row.place
            for row in diagonal_df.orderBy(desc("value"), "place").take(HEAD_DIMENSIONS)
        ),
    ]
    in_head = col("place").isin(head)
    head_block = _collect_submatrix(
        products.where(in_head & col("other").isin(head)).collect(), head
    )

    initial_weights = (
        draws.uniform(0, f"eigen/{index}", col("place")) - 0.5
        for index in range(n_vectors)
    )
    trials_df = diagonal_df.where(~in_head).select(
        "place", array(*initial_weights).alias("weights")
    )
    n_trials = n_vectors
    for _ in range(max_steps):
        estimate = _solve_in_subspace(
            products, head, head_block, trials_df, n_trials, n_vectors
        )
        scale = collection_literal(
            (estimate.variances * max(head_block[0, 0] - 1, 1)).tolist(),
            "array<double>",
        )
        residual = (
            try_divide(col("image")[i], scale[i]) - col("weights")[i]
            for i in range(n_vectors)
        )
        residual = array(*(coalesce(element, lit(0.0)) for element in residual))
        previous_df = trials_df.select(
            "place", F.slice("weights", 1, n_vectors).alias("earlier")
        )
        trials_df = _multiply_vectors(products, estimate.table(), n_vectors).join(
            previous_df, "place"
        )
        trials_df = materialise(
            trials_df.select(
                "place", concat("weights", residual, "earlier").alias("weights")
            )
        )
        squared_errors = (
            F.sum(col("weights")[n_vectors + i] ** 2) for i in range(count)
        )
        largest_weights = (
            max_by(col("weights")[i], F.abs(col("weights")[i])) for i in range(count)
        )
        squared_errors, largest_weights = np.nan_to_num(
            np.array(
                trials_df.agg(array(*squared_errors), array(*largest_weights)).first(),
                float,
            )
        )
        n_trials = 3 * n_vectors
        if squared_errors.max() <= tolerance**2:
            break
    else:
        logger.warning(
            "the principal components are still off by %.1e after %d steps",
            squared_errors.max() ** 0.5,
            max_steps,
        )
    signs = _canonical_signs(np.vstack([estimate.weights[:, :count], largest_weights]))
    tail_df = trials_df.select(
        "place", _transform_weights(np.eye(n_trials, count) * signs).alias("weights")
    )
    return Components(
        estimate.variances[:count], head, estimate.weights[:, :count] * signs, tail_df
    )


def _solve_in_subspace(
    products: DataFrame,
    head: list[int],
    head_block: np.ndarray,
    trials_df: DataFrame,
    n_trials: int,
    count: int,
) -> Components:
    """Run a Rayleigh-Ritz step in the subspace spanned by the head features and the tail's trial vectors."""
    multiplied_df = materialise(_multiply_vectors(products, trials_df, n_trials))
    in_head = col("place").isin(head)
    exploded_df = multiplied_df.where(~in_head).select(
        posexplode("weights"), concat("weights", "image").alias("both")
    )
    dot_products = array(
        *(F.sum(col("col") * col("both")[i]) for i in range(2 * n_trials))
    )
    actions = (
        multiplied_df.where(in_head).select("place", "image").collect,
        exploded_df.groupBy("pos").agg(dot_products).collect,
    )
    head_rows, tail_rows = run_in_parallel(products.sparkSession, *actions)
    gram, tail_block = np.hsplit(
        _stack_rows(dict(tail_rows), range(n_trials), 2 * n_trials), 2
    )
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    rank_mask = eigenvalues > RANK_TOLERANCE**0.5
    basis = (
        eigenvectors[:, rank_mask] / np.sqrt(eigenvalues[rank_mask]) / norms[:, None]
    )
    cross_block = _stack_rows(dict(head_rows), head, n_trials) @ basis
    variances, weights = _solve_eigenproblem(
        np.block(
            [[head_block, cross_block], [cross_block.T, basis.T @ tail_block @ basis]]
        ),
        count,
    )
    tail_df = trials_df.select(
        "place", _transform_weights(basis @ weights[len(head) :]).alias("weights")
    )
    return Components(variances, head, weights[: len(head)], tail_df)


def _multiply_vectors(
    products: DataFrame, vectors_df: DataFrame, n_vectors: int
) -> DataFrame:
    """Multiply the sparse matrix by vectors stored as rows (place, weights).

    Returns rows (place, weights, image), where ``image`` holds the matrix-vector products.
    """
    grouped = products.join(
        vectors_df.withColumnRenamed("place", "other"), "other"
    ).groupBy("place")
    weights = [col("weights")[i] for i in range(n_vectors)]
    input_weights = array(
        *(F.sum(when(col("place") == col("other"), weight)) for weight in weights)
    )
    return grouped.agg(
        input_weights.alias("weights"),
        array(*(F.sum(col("value") * weight) for weight in weights)).alias("image"),
    )


def _transform_weights(coefficients: np.ndarray) -> Column:
    """Multiply each row's ``weights`` vector by the coefficient matrix."""

    def dot(column: Column) -> Column:
        return aggregate(
            zip_with(column, "weights", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return transform(
        collection_literal(coefficients.T.tolist(), "array<array<double>>"), dot
    )


def _stack_rows(
    rows_by_key: dict[int, list[float]], keys: list[int] | range, n_columns: int
) -> np.ndarray:
    return np.array([rows_by_key.get(key, [0.0] * n_columns) for key in keys])


def _collect_submatrix(
    products: list[tuple[int, int, float]], indices: list[int]
) -> np.ndarray:
    submatrix = np.zeros((len(indices), len(indices)))
    positions = {index: i for i, index in enumerate(indices)}
    for row_index, col_index, value in products:
        submatrix[positions[row_index], positions[col_index]] = value
    return submatrix


def _canonical_signs(weights: np.ndarray) -> np.ndarray:
    """Return the signs that make each column's largest-magnitude entry positive, ignoring the intercept row."""
    entries = np.vstack([np.zeros(weights.shape[1]), weights[1:]])
    return np.sign(entries[np.abs(entries).argmax(axis=0), np.arange(weights.shape[1])])


def _solve_eigenproblem(
    products: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute variances and weights from a dense cross-product matrix whose first feature is the intercept.

    In a large table, an id column's variance can exceed the others by more than double precision can
    resolve. The rank is therefore determined from the correlation matrix, and the components from a
    square root of the covariance matrix, which spans half as many orders of magnitude.
    """
    n_rows, totals = products[0, 0], products[0, 1:]
    covariance = (products[1:, 1:] - np.outer(totals, totals / n_rows)) / max(
        n_rows - 1, 1
    )
    stds = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stds, stds))
    rank_mask = eigenvalues > RANK_TOLERANCE
    _, singular_values, axes = np.linalg.svd(
        (eigenvectors[:, rank_mask] * np.sqrt(eigenvalues[rank_mask])).T * stds, False
    )
    n_padding = max(count - len(axes), 0)
    axes = np.pad(axes[:count], [(0, n_padding), (0, 0)]).T
    return np.pad(singular_values[:count] ** 2, (0, n_padding)), np.vstack(
        [-totals / n_rows @ axes, axes]
    )
