"""Metric expressions: aggregates over paired values and association measures derived from counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    covar_pop,
    greatest,
    least,
    lit,
    log,
    rint,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from understudy.functions.columns import snap_to_zero


def accuracy(truth: Column, estimate: Column) -> Column:
    """Compute the fraction of correct predictions, which equals micro-averaged F1 for single-label data."""
    return avg(truth.eqNullSafe(estimate).cast("double"))


def mean_absolute_error(truth: Column, estimate: Column) -> Column:
    return avg(F.abs(truth - estimate))


def root_mean_squared_error(truth: Column, estimate: Column) -> Column:
    return sqrt(avg(F.pow(truth - estimate, 2)))


def euclidean_distance(truth: Column, estimate: Column) -> Column:
    return sqrt(F.sum(F.pow(truth - estimate, 2)))


def relative_error(truth: Column, estimate: Column) -> Column:
    return F.abs(try_divide(truth - estimate, truth))


def mean_relative_error(truth: Column, estimate: Column) -> Column:
    """Compute the mean of |truth - estimate| / |truth|, or null if it is undefined for any row."""
    error = relative_error(truth, estimate)
    return when(bool_and(error.isNotNull()), avg(error))


def cosine_similarity(left: Column, right: Column) -> Column:
    return try_divide(
        F.sum(left * right), sqrt(F.sum(left * left) * F.sum(right * right))
    )


def cosine_distance(left: Column, right: Column) -> Column:
    return 1 - cosine_similarity(left, right)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high] to guard against rounding errors, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def pearson(left: Column, right: Column) -> Column:
    """Compute Pearson's correlation, or null if either column is constant. Both must be null in the same rows."""
    correlation = try_divide(
        covar_pop(left, right), stddev_pop(left) * stddev_pop(right)
    )
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        clamp(correlation, -1.0, 1.0),
    )


def entropy(count: Column, multiplicity: Column | int = 1) -> Column:
    """Compute the entropy in nats of a group of positive counts, each occurring ``multiplicity`` times.

    The high-order bits of the terms sum exactly and are aggregated separately from the remainders,
    so equal counts give equal entropies regardless of row order.
    """
    term = count * log(count)
    total = F.sum(count * multiplicity)
    high_part = rint(term * 2.0**16) / 2.0**16
    term_sum = F.sum(high_part * multiplicity) + F.sum(
        (term - high_part) * multiplicity
    )
    return when(F.max(count) < total, log(total) - term_sum / total).otherwise(0.0)


def normalised_mutual_information(
    entropy_a: Column, entropy_b: Column, joint_entropy: Column
) -> Column:
    """Compute mutual information divided by the mean of the two entropies, or 1 if both columns are constant."""
    entropy_sum = entropy_a + entropy_b
    return when(entropy_sum == 0, 1.0).otherwise(
        snap_to_zero(
            clamp(try_divide(entropy_sum - joint_entropy, entropy_sum / 2), 0.0, 1.0)
        )
    )


def theils_u(entropy_a: Column, entropy_b: Column, joint_entropy: Column) -> Column:
    """Compute Theil's U, the fraction of column a's entropy explained by column b, or 1 if a is constant."""
    explained_fraction = try_divide(entropy_a - (joint_entropy - entropy_b), entropy_a)
    return when(entropy_a == 0, 1.0).otherwise(
        snap_to_zero(clamp(explained_fraction, 0.0, 1.0))
    )


def cramers_v(
    chi_square: Column, n_rows: Column, cardinality_a: Column, cardinality_b: Column
) -> Column:
    """Compute Cramer's V with the bias correction of Bergsma (2013), or null if the corrected value is undefined."""
    sample_dof = n_rows - 1.0
    dof_a = cardinality_a - 1.0
    dof_b = cardinality_b - 1.0
    corrected_phi2 = greatest(
        try_divide(chi_square, n_rows) - try_divide(dof_a * dof_b, sample_dof), lit(0.0)
    )
    min_corrected_dof = least(
        *(dof - try_divide(dof * dof, sample_dof) for dof in (dof_a, dof_b))
    )
    return when(
        min_corrected_dof > 0, sqrt(try_divide(corrected_phi2, min_corrected_dof))
    )
