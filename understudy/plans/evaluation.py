"""Evaluating synthetic tables and writing the reports."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from understudy.operators.alignment import align_schemas
from understudy.operators.evaluation import (
    associations,
    components,
    distributions,
    scores,
)
from understudy.operators.evaluation.baselines import baseline_accuracies
from understudy.operators.evaluation.comparison import (
    KIND,
    SIDES,
    Comparison,
    filter_by_kind,
)
from understudy.operators.evaluation.encoding import Encoding
from understudy.operators.evaluation.estimators import TargetType
from understudy.operators.evaluation.models import Training
from understudy.operators.evaluation.splits import equal_samples
from understudy.operators.profiling import crosstab
from understudy.operators.reshape import union_all
from understudy.schema import ROW_ID, data_columns
from understudy.session import run_in_parallel
from understudy.sources.tables import read_rows
from understudy.sources.warehouse import DataFrameSource, Warehouse


def read_pair(
    spark: SparkSession,
    real_path: str,
    fake_path: str,
    categorical: Sequence[str] = (),
    category_threshold: int = 0,
    drop_columns: Sequence[str] = (),
    real_separator: str | None = None,
    fake_separator: str | None = None,
    multiline: bool = True,
) -> Comparison:
    """Read a real and a synthetic table from Parquet or CSV, and align both to the real table's schema."""
    readers = (
        partial(read_rows, spark, real_path, real_separator, multiline, categorical),
        partial(read_rows, spark, fake_path, fake_separator, multiline, typed=False),
    )
    real_df, fake_df = align_schemas(
        *run_in_parallel(spark, *readers), drop_columns, keep_non_finite=True
    )
    return Comparison.of(real_df, fake_df, categorical, category_threshold)


def write_reports(
    warehouse: Warehouse, name: str, tables: dict[str, DataFrameSource]
) -> dict[str, DataFrame]:
    """Write tables in parallel under ``reports/<name>``, overwriting previous versions, and read them back."""

    def write_report(report_name: str) -> DataFrame:
        report = warehouse.report(f"{name}/{report_name}")
        report.write(tables[report_name])
        return report.read()

    return dict(
        zip(
            tables,
            run_in_parallel(
                warehouse.spark,
                *(partial(write_report, report_name) for report_name in tables),
            ),
        )
    )


def evaluate_pair(
    warehouse: Warehouse,
    name: str,
    comparison: Comparison,
    target: str,
    target_type: TargetType | str = TargetType.CLASS,
    measure: str = "pearson",
    include_pca: bool = False,
    seed: int = 0,
    training: Training = Training(),
) -> DataFrame:
    """Write the similarity report and estimator scores for a real/synthetic pair, and return the report."""
    evaluation = scores.evaluate(
        comparison, target, target_type, measure, include_pca, seed, training
    )
    tables = {
        "similarity": evaluation.report,
        "estimator_scores": evaluation.estimator_scores,
    }
    return write_reports(warehouse, name, tables)["similarity"]


def evaluate_pair_for_targets(
    warehouse: Warehouse,
    name: str,
    comparison: Comparison,
    targets: Sequence[str],
    measure: str = "pearson",
    seed: int = 0,
    training: Training = Training(),
) -> DataFrame:
    """Write the similarity report and per-target classifier scores; return the scores with the report's metrics added."""
    evaluation = scores.evaluate_for_targets(
        comparison, targets, measure, seed, training
    )
    tables = {
        "similarity": evaluation.report,
        "estimator_scores": evaluation.estimator_scores,
    }
    report_df, scores_df = write_reports(warehouse, name, tables).values()
    metrics = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(report_df.schema, report_df.first())
    }
    return scores_df.withColumns(metrics)


def compare_pair(
    warehouse: Warehouse,
    name: str,
    comparison: Comparison,
    categorical_measure: str = associations.THEILS_U,
) -> DataFrame:
    """Write and return a comparison of both tables' associations, with missing value counts per column."""
    matrix_df = associations.with_missing_counts(
        associations.compare_associations(comparison, categorical_measure), comparison
    )
    return write_reports(warehouse, name, {"associations": matrix_df.drop(KIND)})[
        "associations"
    ]


def write_chart_tables(
    warehouse: Warehouse, name: str, comparison: Comparison
) -> DataFrame:
    """Write the data for all comparison charts and return one (table_name, n_rows) row per table."""
    encoding = Encoding.fit(comparison)
    tables: dict[str, Callable[[], DataFrame]] = {
        "cumulative_distributions": partial(
            distributions.cumulative_distributions, comparison
        ),
        "association_matrix": lambda: associations.compare_associations(
            comparison
        ).drop(KIND),
        "pca_projection": partial(components.projection, encoding),
    }
    if comparison.numeric:
        tables["log_mean_std"] = partial(distributions.log_mean_std, comparison)
        tables["compare_numeric_histograms"] = partial(
            distributions.numeric_histograms, comparison
        )
    if comparison.categorical:
        tables["compare_category_shares"] = partial(
            distributions.category_shares, comparison
        )
    return union_all(
        df.agg(lit(report_name).alias("table_name"), count("*").alias("n_rows"))
        for report_name, df in write_reports(warehouse, name, tables).items()
    )


def sample_pair(
    warehouse: Warehouse,
    name: str,
    comparison: Comparison,
    size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write equal-sized uniform samples of both tables and return (kind, id, chosen) for every input row."""
    is_sampled = equal_samples(comparison, size, seed)
    samples = {
        f"{kind}_sample": filter_by_kind(comparison.rows.where(is_sampled), kind).drop(
            KIND
        )
        for kind in SIDES
    }
    write_reports(warehouse, name, samples)
    return comparison.rows.select(KIND, ROW_ID, is_sampled.alias("chosen"))


def score_baselines(
    warehouse: Warehouse,
    name: str,
    path: str,
    target: str,
    features: Sequence[str] = (),
    count_by: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write and return the accuracies of three baseline classifiers on a Parquet or CSV table.

    ``features`` defaults to all data columns except the target. If ``count_by`` is set, a crosstab
    of that column against the target is also written.
    """
    df = read_rows(warehouse.spark, path)
    features = features or [column for column in data_columns(df) if column != target]
    tables = {"baselines": partial(baseline_accuracies, df, features, target, seed)}
    if count_by:
        tables["counts"] = partial(crosstab, df, [count_by, target])
    return write_reports(warehouse, name, tables)["baselines"]
