import string

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_follows_distribution,
    assert_independent,
    empirical_distribution,
)
from understudy.functions import draws
from understudy.operators.synthesis.attributes import Attribute, Domains
from understudy.operators.synthesis.bin_draws import BinDrawer
from understudy.schema import DataType


def evaluate_columns(spark, n_rows, *expressions):
    return [
        np.array(column)
        for column in zip(*spark.range(n_rows).select(*expressions).collect())
    ]


def test_samples_are_independent_across_streams_seeds_and_adjacent_rows(spark):
    seed_stream_pairs = [(0, "a"), (0, "b"), (1, "a")]
    baseline, *others = evaluate_columns(
        spark,
        30_000,
        *(draws.uniform_integer(-2, 7, *pair, col("id")) for pair in seed_stream_pairs),
    )
    assert_follows_distribution(baseline, empirical_distribution(range(-2, 8)))
    for other in (*others, np.roll(baseline, 1)):
        assert_independent(baseline, other)


def test_uniform_integer_supports_full_bigint_range(spark):
    (samples,) = evaluate_columns(
        spark, 4_000, draws.uniform_integer(-(2**63), 2**63 - 1, 0, "wide", col("id"))
    )
    assert_follows_distribution(samples >> 61, empirical_distribution(range(-4, 4)))


def test_laplace_noise_has_symmetric_exponential_tails(spark):
    (noise,) = evaluate_columns(spark, 30_000, draws.laplace(0, "noise", col("id")))
    probabilities = {
        bucket: (np.exp(-bucket) - np.exp(-bucket - 1)) / 2 for bucket in range(40)
    }
    assert_follows_distribution(
        np.floor(noise),
        probabilities
        | {-bucket - 1: probability for bucket, probability in probabilities.items()},
    )


def test_random_letters_are_uniform_per_position_and_have_requested_length(spark):
    text_exprs = (
        draws.random_letters(length, 0, "text", col("id"))
        for length in (lit(12), col("id") % 31)
    )
    fixed_length_texts, variable_length_texts = evaluate_columns(
        spark, 5_000, *text_exprs
    )
    assert list(map(len, variable_length_texts)) == [
        row_id % 31 for row_id in range(5_000)
    ]
    for letters_at_position in zip(*fixed_length_texts):
        assert_follows_distribution(
            letters_at_position, empirical_distribution(string.ascii_lowercase)
        )


@pytest.mark.parametrize("size", [1, 2, 10_007])
def test_permute_index_returns_permutation_independent_of_input_order(spark, size):
    (permuted_indices,) = evaluate_columns(
        spark, size, draws.permute_index(col("id"), size, 0, "shuffle")
    )
    assert sorted(permuted_indices) == list(range(size))
    assert_independent(permuted_indices * 10 // size, np.arange(size) * 10 // size)


@pytest.mark.parametrize(
    "weights", [[3], [0, 5, 0, 0, 1, 994, 0], [1, 2, 3, 4, 5, 6, 7, 8]]
)
def test_evenly_spaced_quantiles_reproduce_exact_bin_weights(
    spark, frame, at_any_size, weights
):
    total = sum(weights)
    edges = tuple(range(len(weights)))
    domains = Domains(
        {
            "x": Attribute(
                "x", DataType.FLOAT, minimum=0, maximum=9, missing_rate=0, edges=edges
            )
        },
        total,
    )
    marginal_rows = (
        ("x", index, weight / total) for index, weight in enumerate(weights)
    )
    sampler = BinDrawer.of_marginals(
        frame("column_name string, bin int, probability double", *marginal_rows),
        domains,
    )
    sampled_df, bin_col = sampler.draw(
        spark.range(total), "x", (col("id") + 0.5) / total
    )
    assert (
        np.bincount(
            [row[0] for row in sampled_df.select(bin_col).collect()],
            minlength=len(weights),
        ).tolist()
        == weights
    )
