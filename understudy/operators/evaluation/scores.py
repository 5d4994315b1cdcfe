"""Combine the evaluation metrics into one similarity score per synthetic table, alongside its privacy metrics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from understudy.operators.evaluation import agreement, estimators
from understudy.operators.evaluation.associations import compare_associations
from understudy.operators.evaluation.comparison import (
    FAKE,
    KIND,
    REAL,
    Comparison,
    filter_by_kind,
    run_name,
)
from understudy.operators.evaluation.components import compare_variances
from understudy.operators.evaluation.disclosure import distance_summary
from understudy.operators.evaluation.distributions import basic_statistics
from understudy.operators.evaluation.estimators import Experiment, TargetType
from understudy.operators.evaluation.matches import match_counts
from understudy.operators.evaluation.models import Training
from understudy.operators.evaluation.sorted_columns import column_correlations
from understudy.operators.reshape import merge_rows, union_all
from understudy.session import run_in_parallel, materialise

LIKENESS_SCORES = ("statistics_score", "association_score", "column_score")
ADDITIONAL_METRICS = (
    "pca_score",
    "association_rmse",
    "association_mae",
    "duplicates_real",
    "duplicates_fake",
    "copies",
    "nearest_mean",
    "nearest_std",
)


@dataclass(frozen=True)
class Evaluation:
    report: DataFrame
    estimator_scores: DataFrame


def _mean(columns: Sequence[str]) -> Column:
    return sum(map(col, columns)) / len(columns)


def association_agreement(
    matrix_df: DataFrame, measures: Sequence[str] = tuple(agreement.CORRELATIONS)
) -> DataFrame:
    """Correlate the real and synthetic off-diagonal associations returned by `compare_associations`."""
    return agreement.correlations(
        matrix_df.where(col("measure") != "self"), measures, [KIND]
    )


def _compute_concurrently(
    comparison: Comparison, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialise summaries concurrently, so one job's stages can use executors left idle by another."""
    return run_in_parallel(
        comparison.spark,
        *(partial(_materialise_summary, builder) for builder in builders),
    )


def _materialise_summary(summary: Callable[[], DataFrame]) -> DataFrame:
    """Materialise a summary and coalesce it to one partition, as it has at most one row per table and column pair."""
    return materialise(summary()).coalesce(1)


def likeness(comparison: Comparison, measure: str = "pearson") -> DataFrame:
    """Compute the three target-independent scores and the association RMSE and MAE for each synthetic table."""
    agreement.require_correlation(measure)
    if not comparison.n_rows(REAL):
        raise ValueError("the real table is empty")

    def score_associations() -> DataFrame:
        matrix_df = _materialise_summary(partial(compare_associations, comparison))
        score_df = association_agreement(matrix_df, [measure]).withColumnRenamed(
            measure, "association_score"
        )
        error_columns = (
            col(name).alias(f"association_{name}") for name in ("rmse", "mae")
        )
        return union_all(
            [
                score_df,
                agreement.distances(matrix_df, [KIND]).select(KIND, *error_columns),
            ],
            fill_missing=True,
        )

    correlations_df, stats_df, associations_df = _compute_concurrently(
        comparison,
        partial(column_correlations, comparison),
        partial(basic_statistics, comparison),
        score_associations,
    )
    stats_df = stats_df.select(KIND, col("spearman").alias("statistics_score"))
    correlations_df = correlations_df.select(
        KIND, col("mean_correlation").alias("column_score")
    )
    return merge_rows([stats_df, associations_df, correlations_df], [KIND])


def evaluate(
    comparison: Comparison,
    target: str,
    target_type: TargetType | str = TargetType.CLASS,
    measure: str = "pearson",
    include_pca: bool = False,
    seed: int = 0,
    training: Training = Training(),
) -> Evaluation:
    """Score the fake table against the real one, using all rows of both.

    ``similarity_score`` is the mean of the three `LIKENESS_SCORES`, the estimator score and, if
    ``include_pca`` is set, the PCA score. ``measure`` is the correlation method used to compare the
    associations and, for a numeric target, the regressors' errors.
    """
    target_type = estimators.require_target(comparison, target, target_type)
    experiment = _build_experiment(comparison, measure, seed, training)

    def score_estimators() -> DataFrame:
        if target_type is TargetType.CLASS:
            return estimators.classifier_scores(experiment, target)
        return estimators.regressor_scores(experiment, target, measure)

    estimator_scores_df, metrics_df = run_in_parallel(
        comparison.spark,
        partial(_materialise_summary, score_estimators),
        partial(_compute_report_metrics, experiment, measure),
    )
    score_columns = [
        *LIKENESS_SCORES,
        "estimator_score",
        *(["pca_score"] if include_pca else []),
    ]
    report_df = merge_rows(
        [
            metrics_df,
            estimator_scores_df.select(col("similarity").alias("estimator_score")),
        ]
    )
    overall_score = _mean(score_columns).alias("similarity_score")
    return Evaluation(
        report_df.select(
            *LIKENESS_SCORES, "estimator_score", overall_score, *ADDITIONAL_METRICS
        ),
        estimator_scores_df,
    )


def evaluate_for_targets(
    comparison: Comparison,
    targets: Sequence[str],
    measure: str = "pearson",
    seed: int = 0,
    training: Training = Training(),
) -> Evaluation:
    """Compute the target-independent metrics of `evaluate` once, and classifier scores for each of ``targets``."""
    for target in targets:
        estimators.require_target(comparison, target, TargetType.CLASS)
    experiment = _build_experiment(comparison, measure, seed, training)
    estimator_scores = partial(
        _materialise_summary, partial(_scores_by_target, experiment, targets)
    )
    metrics_df, estimator_scores = run_in_parallel(
        comparison.spark,
        partial(_compute_report_metrics, experiment, measure),
        estimator_scores,
    )
    return Evaluation(
        metrics_df.select(*LIKENESS_SCORES, *ADDITIONAL_METRICS), estimator_scores
    )


def _build_experiment(
    comparison: Comparison, measure: str, seed: int, training: Training
) -> Experiment:
    agreement.require_correlation(measure)
    experiment = Experiment.of(comparison, seed, training)
    for kind in (REAL, FAKE):
        if not comparison.n_rows(kind):
            raise ValueError(f"the {kind} table is empty")
    return experiment


def _compute_report_metrics(experiment: Experiment, measure: str) -> DataFrame:
    """Return one row with all target-independent report metrics."""
    comparison = experiment.comparison
    scores_df, variances_df, matches_df, distances_df = _compute_concurrently(
        comparison,
        partial(likeness, comparison, measure),
        partial(compare_variances, experiment.encoding),
        partial(match_counts, comparison),
        partial(distance_summary, experiment.encoding, REAL, FAKE),
    )
    metric_dfs = [
        scores_df,
        variances_df.select(col("similarity").alias("pca_score")),
        filter_by_kind(matches_df, REAL).select(
            col("duplicates").alias("duplicates_real")
        ),
        filter_by_kind(matches_df, FAKE).select(
            col("duplicates").alias("duplicates_fake"), col("shared").alias("copies")
        ),
        distances_df,
    ]
    return merge_rows(metric_dfs)


def _scores_by_target(experiment: Experiment, targets: Sequence[str]) -> DataFrame:
    def score_target(target: str) -> DataFrame:
        return estimators.classifier_scores(experiment, target).select(
            lit(target).alias("target"), "*"
        )

    score_dfs = run_in_parallel(
        experiment.comparison.spark,
        *(partial(score_target, target) for target in targets),
    )
    return union_all(score_dfs).withColumnRenamed("similarity", "estimator_score")


def evaluate_targets(
    comparison: Comparison,
    measure: str = "pearson",
    seed: int = 0,
    training: Training = Training(),
) -> DataFrame:
    """Compute classifier scores and the resulting similarity score with each categorical column as the target."""
    if not comparison.categorical:
        raise ValueError("there is no categorical column to predict")
    experiment = _build_experiment(comparison, measure, seed, training)

    def compute_shared_score() -> float | None:
        return (
            likeness(comparison, measure).agg(F.max(_mean(LIKENESS_SCORES))).first()[0]
        )

    score_targets = partial(_scores_by_target, experiment, comparison.categorical)
    shared_score, scores_df = run_in_parallel(
        comparison.spark, compute_shared_score, score_targets
    )
    overall_score = (
        len(LIKENESS_SCORES) * col("shared_score") + col("estimator_score")
    ) / (len(LIKENESS_SCORES) + 1)
    return scores_df.withColumn(
        "shared_score", lit(shared_score).cast("double")
    ).withColumn("similarity_score", overall_score)


def rank_runs(comparison: Comparison, measure: str = "pearson") -> DataFrame:
    """Rank trial runs by the mean of their `LIKENESS_SCORES`, and count each run's copies of real rows."""
    counts_df = match_counts(comparison).where(col(KIND) != REAL)
    runs_df = merge_rows(
        _compute_concurrently(
            comparison, partial(likeness, comparison, measure), lambda: counts_df
        ),
        [KIND],
    ).select(
        run_name(),
        "n_rows",
        *LIKENESS_SCORES,
        _mean(LIKENESS_SCORES).alias("score"),
        col("shared").alias("copies"),
    )
    return runs_df.withColumn(
        "place", row_number().over(Window.orderBy(desc_nulls_last("score"), "run_name"))
    )


def compare_label_tables(comparison: Comparison) -> DataFrame:
    """Compute Theil's U for categorical-only tables, within each table and between their sorted columns.

    Returns rows (column_a, column_b, real_u, fake_u, sorted_u). No step assumes low cardinality.
    """
    matrix_df = compare_associations(comparison).select(
        "column_a",
        "column_b",
        col("real_value").alias("real_u"),
        col("fake_value").alias("fake_u"),
    )
    diagonal_df = column_correlations(comparison).select(
        "column_name", "column_name", "correlation"
    )
    return merge_rows(
        [matrix_df, diagonal_df.toDF("column_a", "column_b", "sorted_u")],
        ["column_a", "column_b"],
    )
