"""Column profiling queries: statistics, type inference and role inference for a single table."""

from pyspark.sql import DataFrame, SparkSession

from understudy.operators import codebooks, inference, profiling
from understudy.operators.evaluation import associations
from understudy.operators.evaluation.comparison import Comparison
from understudy.plans.catalog import profile_table
from understudy.queries.inputs import (
    load_clean_census,
    get_incident_specs,
    get_numeric_incident_specs,
    create_temp_warehouse,
)
from understudy.schema import data_columns
from understudy.session import repartition_if_small
from understudy.sources.tables import read_table


def dataset_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mode, moments and exact percentiles of each modelled incident column."""
    return profile_table(
        create_temp_warehouse(spark, folder, incidents="raw"), "raw", "incidents"
    )


def estimate_dataset_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the numeric ledger columns in one pass, with exact moments and percentiles within 0.1% rank error."""
    ledger = read_table(spark, folder, "real_transactions")
    return profiling.approximate_statistics(ledger, Comparison.of_real(ledger).numeric)


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest data type that fits all values of each census column."""
    return inference.infer_types(repartition_if_small(load_clean_census(spark, folder)))


def infer_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Infer which census columns are keys, categorical or free text, and which a Bayesian network can model."""
    return inference.infer_roles(load_clean_census(spark, folder))


def estimate_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each incident column's cardinality to distinguish categorical columns from likely keys."""
    return inference.estimate_roles(read_table(spark, folder, "incidents"))


def crosstab_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases by gender and disposition."""
    return profiling.crosstab(
        read_table(spark, folder, "case_records"), ["gender", "disposition"]
    )


def histogram_auto_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Build histograms of transaction amounts, balances and dates, binned by the Freedman-Diaconis rule."""
    columns = ["trans_amount", "balance_after_trans", "trans_date"]
    return profiling.automatic_histograms(
        read_table(spark, folder, "real_transactions"), columns
    )


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Pearson correlations for the numeric and timestamp incident columns."""
    return associations.pearson_matrix(
        read_table(spark, folder, "incidents"), get_numeric_incident_specs()
    )


def cramers_v_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bias-corrected Cramer's V for each pair of categorical incident columns."""
    columns = [spec.name for spec in get_incident_specs() if spec.is_categorical]
    return associations.cramers_v_matrix(
        read_table(spark, folder, "incidents"), columns
    )


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode the case records, replacing each value with its zero-based dense rank within its column."""
    cases = read_table(spark, folder, "case_records")
    return codebooks.label_encode(cases, data_columns(cases))[0]
