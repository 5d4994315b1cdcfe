"""Test Laplace noise, the exponential mechanism and privacy budget accounting."""

import logging
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_follows_distribution,
    joint_entropy,
    collect_sorted,
    connect_duckdb,
)
from understudy.operators.synthesis import network
from understudy.operators.synthesis.description import Mode, Settings, describe
from understudy.operators.synthesis.distributions import with_probability
from understudy.queries import description, description_sql
from understudy.queries.inputs import load_clean_census
from understudy.schema import ColumnSpec, DataType

SPECS = [ColumnSpec(name, DataType.INTEGER, is_categorical=True) for name in "abc"]


@pytest.fixture
def rows(spark):
    return spark.range(6_000).selectExpr("id % 2 AS a", "id % 4 AS b", "id % 3 AS c")


def test_weights_are_normalised_to_probabilities(frame, at_any_size):
    groups = {
        "plain": [3.0, -2.0, 1.0],
        "none": [-1.0, 0.0],
        "endless": [math.inf, 5.0, math.inf],
    }
    records = (
        (name, i, weight)
        for name, weights in groups.items()
        for i, weight in enumerate(weights)
    )
    actual_df = with_probability(
        frame("name string, place int, w double", *records),
        ["name"],
        col("w"),
        most_bins=3,
    )
    assert [row[-1] for row in collect_sorted(actual_df)] == [
        0.5,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        0,
        0.25,
    ]


def test_marginals_have_laplace_noise_of_reported_scale(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "understudy"):
        noisy = description.compute_private_marginals(spark, tables).toPandas()
    assert "budget of 0.1; not protected: row count, ranges, categories" in caplog.text
    exact = connect_duckdb(tables).sql(description_sql.DISTRIBUTIONS).df()
    merged = noisy.merge(exact, on=["column_name", "bin"], suffixes=("", "_exact"))
    (n_rows,) = (
        connect_duckdb(tables).sql("SELECT count(*) FROM incidents").fetchall()[0]
    )
    assert len(merged) == len(exact) == len(noisy)
    assert merged.noise_scale.tolist() == pytest.approx([220 / n_rows] * len(merged))
    noise = (merged.noisy_share - merged.probability_exact) / merged.noise_scale
    assert abs(noise.abs().mean() - 1) < 4 / math.sqrt(len(merged)) and abs(
        noise.mean()
    ) < 6 / math.sqrt(len(merged))
    clipped = merged.noisy_share.clip(lower=0)
    by_column = clipped.groupby(merged.column_name)
    expected = (clipped / by_column.transform("sum")).fillna(
        1 / by_column.transform("size")
    )
    assert merged.probability.tolist() == pytest.approx(expected.tolist())


def test_joint_distribution_adds_noise_to_zero_count_cells(spark, tables):
    noisy = description.compute_private_joint_distribution(spark, tables).toPandas()
    merged = noisy.merge(
        connect_duckdb(tables).sql(description_sql.JOINT_COUNTS).df(), how="outer"
    )
    assert (
        (merged.noisy_share - merged.n / merged.n.sum()).abs() < 30 * merged.noise_scale
    ).all()
    noise = (merged.noisy_share / merged.noise_scale)[merged.n == 0]
    assert [(noise == 0).mean(), noise.mean()] == pytest.approx(
        [0.5, 0.5], abs=4 / math.sqrt(len(noise))
    )


def test_larger_privacy_budget_reduces_error(spark, tables):
    distance = (
        description.sweep_privacy_budgets(spark, tables)
        .toPandas()
        .groupby("budget")
        .distance.mean()
    )
    assert 0 == distance["0"] < distance["10"] < distance["1"] < distance["0.1"] <= 1


def test_private_conditional_tables_are_close_to_exact_for_large_input(spark, tmp_path):
    incidents_df = spark.range(400_000).selectExpr(
        "id % 3 AS geo_precision",
        "id % 6 % 4 AS time_precision",
        "id % 5 = 0 AS in_country",
        "id % 10 AS fatalities",
    )
    incidents_df.write.parquet(str(tmp_path / "incidents.parquet"))
    actual = description.compute_private_conditional_tables(
        spark, str(tmp_path)
    ).toPandas()
    assert actual.groupby(
        ["child", "parent_bins"]
    ).probability.sum().tolist() == pytest.approx([1] * (1 + 3 + 60 + 6))
    probabilities = actual.set_index(["child", "parent_bins", "child_bin"]).probability
    expected = {
        ("geo_precision", "", 0): 1 / 3,
        ("in_country", "0,19", 1): 0.2,
        ("fatalities", "2,1", 11): 0.5,
    }
    for cell, exact in expected.items():
        assert 0 < abs(probabilities[cell] - exact) < 0.08


def test_private_network_reports_edge_selection_probabilities(spark, tables):
    census = load_clean_census(spark, tables).toPandas().fillna("missing")
    steps = description.learn_private_bayes_network(spark, tables).collect()
    assert [row.n_candidates for row in steps] == [5, 4, 9, 12, 10]
    assert sorted([steps[0].parents, *(row.child for row in steps)]) == sorted(
        description.CENSUS_CATEGORIES
    )

    def edge_weight(child, root=steps[0].parents, n=len(census)):
        mutual_info = (
            joint_entropy(census[child])
            + joint_entropy(census[root])
            - joint_entropy(census[child], census[root])
        )
        sensitivity = 2 / n * math.log((n + 1) / 2) + (n - 1) / n * math.log(
            (n + 1) / (n - 1)
        )
        if min(census[child].nunique(), census[root].nunique()) <= 2:
            sensitivity = math.log(n) / n + (n - 1) / n * math.log(n / (n - 1))
        return math.exp(mutual_info * 0.05 / (10 * sensitivity))

    assert steps[0].probability == pytest.approx(
        edge_weight(steps[0].child) / sum(edge_weight(row.child) for row in steps)
    )


def test_edge_sampling_matches_probabilities_even_with_large_exponents(rows):
    dependence = network.dependence_from_labels(rows, degree=1)
    for epsilon in (0.01, 1e9):
        candidates = network.exponential_mechanism(
            dependence, dependence.candidates(["a"], 1), epsilon
        )
        samples = (
            network.learn_network(dependence, 1, epsilon, seed, root="a").edges[0].child
            for seed in range(2_000)
        )
        assert_follows_distribution(
            samples, {edge.child: edge.probability for edge in candidates}
        )


@pytest.mark.parametrize(
    ("n_rows", "degree"), [(3_520, 3), (4_000, 1), (10_000, 2), (20_000, 3), (10**9, 3)]
)
def test_automatic_degree_selection(n_rows, degree):
    assert network.choose_degree(n_rows, 11) == degree


@pytest.mark.parametrize(
    ("mode", "settings", "spent"),
    [
        (Mode.INDEPENDENT, Settings(), 0.1),
        (Mode.CORRELATED, Settings(), None),
        (Mode.CORRELATED, Settings(epsilon=1), 2),
        (Mode.CORRELATED, Settings(epsilon=1, split_budget=True), 1),
        (Mode.CORRELATED, Settings(epsilon=1, noise_on_counts=True), 3_001.5),
    ],
)
def test_description_reports_epsilon_spent(rows, mode, settings, spent):
    assert describe(rows, SPECS, mode, settings).epsilon_spent == spent


def test_noise_is_reproducible_only_with_explicit_seed(rows):
    def collect_marginals(df, seed):
        result = describe(df, SPECS, Mode.INDEPENDENT, Settings(seed=seed))
        return np.array(
            [probability for *_, probability in collect_sorted(result.marginals)]
        )

    assert collect_marginals(rows, 5) == pytest.approx(
        collect_marginals(rows.repartition(17), 5), abs=1e-15
    )
    assert (collect_marginals(rows, None) != collect_marginals(rows, None)).all()
