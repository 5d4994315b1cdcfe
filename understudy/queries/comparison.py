"""Queries comparing the real and synthetic ledgers: distributions, exact row matches and associations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from understudy.operators.evaluation import (
    agreement,
    associations,
    distributions,
    matches,
    scores,
    sorted_columns,
)
from understudy.operators.evaluation.comparison import (
    FAKE,
    KIND,
    REAL,
    Comparison,
    filter_by_kind,
    run_name,
)
from understudy.queries.inputs import (
    RECORD_FIELDS,
    load_ledger_comparison,
    read_tables,
    load_trial_comparison,
)
from understudy.schema import ROW_ID
from understudy.sources.tables import read_table


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in both ledgers: ``[NAN]`` for categorical columns, the column mean for numeric ones."""
    return load_ledger_comparison(spark, folder).filled


def compare_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compare category frequencies between the real and synthetic ledgers."""
    return distributions.category_shares(load_ledger_comparison(spark, folder))


def compare_numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute density histograms of both ledgers' numeric columns, over per-ledger and shared ranges."""
    return distributions.numeric_histograms(load_ledger_comparison(spark, folder))


def cumulative_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full empirical CDF of every column in both ledgers."""
    return distributions.cumulative_distributions(load_ledger_comparison(spark, folder))


def log_mean_std(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log-scale means and standard deviations for the real ledger, the synthetic ledger and each trial run."""
    fake_df = read_table(spark, folder, "fake_transactions")
    return distributions.log_mean_std(
        load_trial_comparison(spark, folder).including(fake_df, lit(FAKE))
    )


def basic_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric column's mean, median, standard deviation and variance, and their rank correlation between ledgers."""
    return distributions.basic_statistics(load_ledger_comparison(spark, folder)).drop(
        KIND
    )


def column_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each column's sorted real and sorted synthetic values."""
    return sorted_columns.column_correlations(
        load_ledger_comparison(spark, folder)
    ).drop(KIND)


def sorted_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sorted categorical columns using bias-corrected Cramér's V, which unlike Theil's U is symmetric."""
    comparison = load_ledger_comparison(spark, folder)
    return sorted_columns.column_correlations(
        comparison.only(comparison.categorical), "cramers_v"
    ).drop(KIND)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate rows within the real ledger and within the synthetic ledger."""
    return matches.find_duplicate_rows(load_ledger_comparison(spark, folder))


def copied_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find synthetic transactions that are exact copies of real ones, the most direct form of privacy leak."""
    comparison = load_ledger_comparison(spark, folder)
    copies_df = matches.find_copied_rows(
        filter_by_kind(comparison.rows, FAKE),
        filter_by_kind(comparison.rows, REAL),
        comparison.columns,
    )
    return copies_df.drop(KIND, "first_real_id")


def compare_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the normalised mutual information of every column pair in the real and synthetic ledgers."""
    return associations.compare_mutual_information(
        load_ledger_comparison(spark, folder)
    ).drop(KIND)


def association_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the association of every column pair in both ledgers, and the difference between them."""
    return associations.compare_associations(
        load_ledger_comparison(spark, folder)
    ).drop(KIND)


def trial_association_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each trial run's pairwise associations with those of the real ledger."""
    matrix_df = associations.compare_associations(
        load_trial_comparison(spark, folder)
    ).withColumnRenamed("fake_value", "run_value")
    return matrix_df.select(
        run_name(), *associations.PAIR, "real_value", "run_value", "difference"
    )


def association_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute four distance metrics between the real and synthetic association matrices."""
    return agreement.distances(
        associations.compare_associations(load_ledger_comparison(spark, folder)), by=[]
    )


def association_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well the synthetic ledger preserves the real associations, using three correlation measures."""
    return scores.association_agreement(
        associations.compare_associations(load_ledger_comparison(spark, folder))
    ).drop(KIND)


def evaluate_name_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compare real and generated cases on names and descriptions, which are high-cardinality categorical columns."""
    tables = (
        df.select(ROW_ID, *RECORD_FIELDS)
        for df in read_tables(spark, folder, "case_records", "donor_cases")
    )
    return scores.compare_label_tables(Comparison.of(*tables))


def rank_trial_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Rank trial runs by similarity to the real ledger, and report how many real rows each one copies."""
    return scores.rank_runs(load_trial_comparison(spark, folder))
