"""Evaluation queries: sampling, feature encoding, PCA, nearest neighbours, model scoring and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from understudy.operators.evaluation import (
    baselines,
    components,
    disclosure,
    encoding,
    estimators,
    scores,
    splits,
)
from understudy.operators.evaluation.comparison import FAKE, KIND, REAL, Comparison
from understudy.operators.evaluation.encoding import Encoding
from understudy.operators.neighbours.search import NEIGHBOUR_ID
from understudy.plans import evaluation
from understudy.queries.inputs import (
    SEED,
    load_ledger_comparison,
    create_temp_warehouse,
)
from understudy.schema import ROW_ID
from understudy.session import run_in_parallel
from understudy.sources.tables import read_table, get_table_path

CASE_FEATURES = ["gender", "race", "age", "prior_cases", "severity"]
NEIGHBOUR_DISTANCE_TOLERANCE = 0.05


def sample_to_equal_size(spark: SparkSession, folder: str) -> DataFrame:
    """Uniformly downsample both ledgers to the size of the smaller one and return which rows were sampled."""
    return evaluation.sample_pair(
        create_temp_warehouse(spark, folder),
        "ledgers",
        load_ledger_comparison(spark, folder),
        seed=SEED,
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flag 20% of each ledger's rows as the test set."""
    comparison = load_ledger_comparison(spark, folder)
    return comparison.rows.select(
        KIND, ROW_ID, splits.held_out_rows(comparison, SEED).alias("is_test")
    )


def numeric_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode both ledgers as numeric and one-hot features, and save their shared layout as a report."""
    fitted_encoding = Encoding.fit(load_ledger_comparison(spark, folder))
    create_temp_warehouse(spark, folder).report("ledgers/indicator_layout").write(
        fitted_encoding.layout(), form="json"
    )
    return encoding.numeric_rows(fitted_encoding)


def indicator_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source column and label for each position in the ledgers' one-hot vector."""
    real = Comparison.of_real(read_table(spark, folder, "real_transactions"))
    return Encoding.fit(real.only(real.categorical)).layout()


def standardise_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the numeric columns of both ledgers to mean 0 and standard deviation 1."""
    comparison = load_ledger_comparison(spark, folder)
    return encoding.standardised(comparison).select(KIND, ROW_ID, *comparison.numeric)


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each transaction onto the first two principal components of its own ledger."""
    return components.projection(Encoding.fit(load_ledger_comparison(spark, folder)))


def compute_pca_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the explained variance of the first five principal components between the two ledgers."""
    return components.compare_variances(
        Encoding.fit(load_ledger_comparison(spark, folder))
    ).drop(KIND)


def nearest_fake_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distance from each real transaction to its nearest synthetic neighbour."""
    return disclosure.find_nearest_rows(
        Encoding.fit(load_ledger_comparison(spark, folder)), REAL, FAKE
    ).drop(NEIGHBOUR_ID)


def estimate_nearest_real_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find each synthetic transaction's approximate nearest real neighbour, within 5% of the minimum distance."""
    neighbours = disclosure.find_nearest_rows(
        Encoding.fit(load_ledger_comparison(spark, folder)),
        FAKE,
        REAL,
        NEIGHBOUR_DISTANCE_TOLERANCE,
    )
    return neighbours.withColumnRenamed(NEIGHBOUR_ID, "real_id")


def privacy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit disclosure risk in both directions: duplicates, shared rows and nearest-neighbour distances."""
    return disclosure.audit_disclosure_risk(
        Encoding.fit(load_ledger_comparison(spark, folder))
    )


def cross_evaluate_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Train four transaction type classifiers on each ledger and evaluate them on both."""
    return estimators.classifier_scores(
        estimators.Experiment.of(load_ledger_comparison(spark, folder), SEED),
        "trans_type",
    )


def cross_evaluate_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """Train four balance regressors on each ledger and evaluate them on both."""
    return estimators.regressor_scores(
        estimators.Experiment.of(load_ledger_comparison(spark, folder), SEED),
        "balance_after_trans",
    )


def evaluate_synthetic_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the synthetic ledger's full evaluation report: similarity, ML utility and disclosure risk."""
    comparison = evaluation.read_pair(
        spark,
        get_table_path(folder, "real_transactions"),
        get_table_path(folder, "fake_transactions"),
    )
    return evaluation.evaluate_pair(
        create_temp_warehouse(spark, folder),
        "ledgers",
        comparison,
        "trans_type",
        seed=SEED,
    )


def evaluate_numeric_target(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full evaluation report with the balance as the target, using regressors and Spearman correlation."""
    warehouse = create_temp_warehouse(spark, folder)
    comparison = load_ledger_comparison(spark, folder)
    return evaluation.evaluate_pair(
        warehouse,
        "ledgers",
        comparison,
        "balance_after_trans",
        "regr",
        "spearman",
        seed=SEED,
    )


def evaluate_each_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the synthetic ledger's similarity score with each categorical column as the target."""
    return scores.evaluate_targets(load_ledger_comparison(spark, folder), seed=SEED)


def evaluate_personal_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full report and chart tables for generated case records, with each name column as the target."""
    warehouse = create_temp_warehouse(spark, folder)
    comparison = evaluation.read_pair(
        spark,
        get_table_path(folder, "case_records"),
        get_table_path(folder, "donor_cases"),
    )
    report, _ = run_in_parallel(
        spark,
        partial(
            evaluation.evaluate_pair_for_targets,
            warehouse,
            "cases",
            comparison,
            ["firstname", "lastname"],
            seed=SEED,
        ),
        partial(evaluation.write_chart_tables, warehouse, "cases", comparison),
    )
    return report.drop("statistics_score")


def write_visual_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six tables used by the ledger comparison charts and return their sizes."""
    return evaluation.write_chart_tables(
        create_temp_warehouse(spark, folder),
        "ledgers",
        load_ledger_comparison(spark, folder),
    )


def evaluate_baseline_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate naive Bayes, linear SVM and k-NN (k=3) baselines for predicting case disposition."""
    warehouse = create_temp_warehouse(spark, folder)
    cases_path = get_table_path(folder, "case_records")
    return evaluation.score_baselines(
        warehouse, "cases", cases_path, "disposition", CASE_FEATURES, "gender", SEED
    )


def predict_knn_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test case's disposition by majority vote of its three nearest training cases."""
    cases = read_table(spark, folder, "case_records")
    return baselines.predict_knn(cases, CASE_FEATURES, "disposition", SEED)
