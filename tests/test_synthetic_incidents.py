"""Test the three synthesis modes on enough incidents to detect a small bias, without using the library's binning."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_follows_distribution,
    assert_independent,
    connect_duckdb,
    empirical_distribution,
)
from understudy.queries import description_sql, synthesis

TIMESTAMPS = ["event_date", "updated_at"]
NUMERIC_COLUMNS = ["data_id", "time_precision", "fatalities", *TIMESTAMPS]
COLUMNS = [
    *NUMERIC_COLUMNS,
    "race",
    "gender",
    "in_country",
    "event_year",
    "geo_precision",
    "iso3",
]
MISSING = "missing"


class SourceDistribution:
    def __init__(self, data_dir):
        self.rows = self.plain(pd.read_parquet(f"{data_dir}/incidents.parquet"))
        self.ranges = {
            name: (int(self.rows[name].min()), int(self.rows[name].max()))
            for name in NUMERIC_COLUMNS
        }
        self.bins = self.binned(self.rows)

    @staticmethod
    def plain(pdf):
        epoch_seconds = {
            name: (pdf[name] - pd.Timestamp(0)).dt.total_seconds()
            for name in TIMESTAMPS
        }
        return pdf.assign(**epoch_seconds)[COLUMNS]

    def bin_of(self, name, values):
        low, high = self.ranges[name]
        return np.where(values == high, 19, 20 * (values - low) // (high - low))

    def binned(self, pdf):
        bins = pdf.assign(
            **{name: self.bin_of(name, pdf[name]) for name in NUMERIC_COLUMNS}
        ).astype(object)
        return bins.where(bins.notna() & (bins != ""), MISSING)

    def after_rounding(self, name, sampled_bin):
        """Return the distribution over bins after values sampled from one bin are rounded to integers."""
        if name not in NUMERIC_COLUMNS or name in TIMESTAMPS or sampled_bin == MISSING:
            return {sampled_bin: 1.0}
        low, high = self.ranges[name]
        values = (
            low
            + (sampled_bin + np.linspace(1e-9, 1 - 1e-9, 10_000)) * (high - low) / 20
        )
        return empirical_distribution(self.bin_of(name, np.rint(values)).tolist())

    def chances(self, *columns):
        rounded = {
            (name, bin_id): self.after_rounding(name, bin_id)
            for name in columns
            for bin_id in set(self.bins[name])
        }
        distribution = Counter()
        for sampled_bins, probability in empirical_distribution(
            zip(*(self.bins[name] for name in columns))
        ).items():
            for outcome in product(
                *(rounded[key].items() for key in zip(columns, sampled_bins))
            ):
                bins, rounding_probabilities = zip(*outcome)
                distribution[bins] += probability * np.prod(rounding_probabilities)
        return distribution


@pytest.fixture(scope="module")
def source(large_tables):
    return SourceDistribution(large_tables)


@pytest.fixture
def made_by(spark, large_tables, source):
    def run(query):
        pdf = query(spark, large_tables).toArrow().to_pandas()
        assert len(pdf) == len(source.rows) and pdf[
            ["source_name", "notes"]
        ].isna().all(axis=None)
        return source.binned(source.plain(pdf))

    return run


def test_random_mode(source, made_by):
    synthetic = made_by(synthesis.synthesise_random)
    for name, (low, high) in source.ranges.items():
        values = np.arange(low, high + 1, 1_000 if name in TIMESTAMPS else 1)
        assert_follows_distribution(
            synthetic[name],
            empirical_distribution(source.bin_of(name, values).tolist()),
        )
    for name in COLUMNS[len(NUMERIC_COLUMNS) :]:
        assert_follows_distribution(
            synthetic[name], empirical_distribution(set(source.bins[name]) - {MISSING})
        )
    for col_a, col_b in combinations(COLUMNS, 2):
        assert_independent(synthetic[col_a], synthetic[col_b])


def test_independent_mode(source, made_by):
    synthetic = made_by(synthesis.synthesise_independent)
    for name in COLUMNS:
        expected, actual = source.chances(name), Counter(
            empirical_distribution(zip(synthetic[name]))
        )
        non_null_fraction = 1 - expected.pop((MISSING,), 0)
        distance = (
            sum(
                abs(actual[key] - expected[key] / non_null_fraction)
                for key in actual | expected
            )
            / 2
        )
        n_bins = 20 if name in NUMERIC_COLUMNS else len(expected)
        assert (MISSING,) not in actual and distance < 220 / len(synthetic) * (
            n_bins + 4
        ) + np.sqrt(n_bins / len(synthetic))
    for col_a, col_b in combinations(COLUMNS, 2):
        assert_independent(synthetic[col_a], synthetic[col_b])


def test_correlated_mode(source, made_by, large_tables):
    synthetic = made_by(synthesis.synthesise_correlated)
    for _, child, parent, _ in (
        connect_duckdb(large_tables).sql(description_sql.ONE_PARENT_NETWORK).fetchall()
    ):
        assert_follows_distribution(zip(synthetic[child]), source.chances(child))
        assert_follows_distribution(
            zip(synthetic[child], synthetic[parent]), source.chances(child, parent)
        )


def test_private_correlated_mode_adds_noise_but_approximates_marginals(source, made_by):
    synthetic = made_by(synthesis.synthesise_correlated_private)
    for name in COLUMNS:
        expected, actual = source.chances(name), Counter(
            empirical_distribution(zip(synthetic[name]))
        )
        assert (
            sum(abs(actual[key] - expected[key]) for key in actual | expected) / 2 < 0.3
        )
    # Nearly all fatalities are in the first bin. Noise of scale 20 / (n / 2) inflates the other 19 bins of each distribution.
    assert (~synthetic.fatalities.isin([0, MISSING])).sum() > (
        ~source.bins.fatalities.isin([0, MISSING])
    ).sum() + 19 * 20


def test_histogram_counts_match_source_and_synthetic_rows(
    spark, source, made_by, large_tables
):
    synthetic = made_by(synthesis.synthesise_correlated)
    bins = synthesis.compare_synthetic_histograms(spark, large_tables).collect()

    def normalise_label(value):
        return str(value).lower().removesuffix(".0")

    for name, (count_col, pdf) in product(
        COLUMNS, {"real_n": source.bins, "synthetic_n": synthetic}.items()
    ):
        actual = Counter()
        for row in (row for row in bins if row.column_name == name):
            actual[
                normalise_label(
                    row.label or MISSING if row.left_edge is None else row.bin
                )
            ] += row[count_col]
        assert actual == Counter(map(normalise_label, pdf[name]))
