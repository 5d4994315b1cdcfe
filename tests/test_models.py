"""Test trained models against the exact optimum where one exists, otherwise by held-out accuracy."""

from collections import Counter

import numpy as np
import pytest

from tests.support import connect_duckdb
from understudy.functions import draws
from understudy.operators.evaluation import baselines
from understudy.queries import profiling_sql, scoring


@pytest.fixture
def examples(frame):
    def build(features, labels):
        return frame(
            "features array<double>, label double",
            *zip(features.tolist(), labels.astype(float).tolist())
        )

    return build


def test_linear_svm_minimises_squared_hinge_loss(frame):
    rng = np.random.default_rng(4)
    features = rng.integers(0, 30, (400, 2))
    labels = np.digitize(features @ [1, -1] + rng.normal(0, 3, 400), [-9, 4])
    counts = rng.integers(1, 9, 400)
    train_df = frame(
        "a int, b int, label bigint, weight bigint",
        *np.column_stack([features, labels, counts]).tolist()
    )
    for label, weights in enumerate(
        baselines.linear_svm(train_df, ["a", "b"], [0, 1, 2])
    ):
        candidates = weights + np.vstack([np.zeros(3), rng.normal(0, 0.01, (200, 3))])
        margins = np.where(labels == label, 1, -1) * (
            candidates[:, :1] + candidates[:, 1:] @ features.T
        )
        losses = (candidates**2).sum(1) / 2 + np.maximum(1 - margins, 0) ** 2 @ counts
        assert losses[0] <= losses.min() * 1.001


def test_regressors_beat_mean_baseline_and_similarity_is_rmse_correlation(
    spark, tables
):
    scores = scoring.cross_evaluate_regressors(spark, tables).toPandas()
    (stddev,) = (
        connect_duckdb(tables)
        .sql("SELECT stddev(balance_after_trans) FROM real_transactions")
        .fetchall()[0]
    )
    assert (
        sorted(set(scores.model)) == ["elastic_net", "forest", "lasso", "ridge"]
        and len(scores) == 8
    )
    assert (scores[scores.tested_on == "real"].real_rmse < stddev).all()
    assert scores.similarity.tolist() == pytest.approx(
        [scores.real_rmse.corr(scores.fake_rmse)] * 8
    )


def test_baseline_classifiers_match_brute_force(spark, awkward_tables):
    predictions = (
        scoring.predict_knn_outcomes(spark, awkward_tables).toPandas().sort_values("id")
    )
    codes = (
        connect_duckdb(awkward_tables)
        .sql(profiling_sql.LABEL_CODES)
        .df()
        .sort_values("id")
    )
    features = codes[scoring.CASE_FEATURES].to_numpy(float)
    is_test = predictions.is_test.to_numpy()
    y_train = predictions.disposition[~is_test].to_numpy()
    y_test = predictions.disposition[is_test].to_numpy()
    assert (
        is_test.sum() == np.ceil(len(features) / 5)
        and predictions.predicted[~is_test].isna().all()
    )

    def predict_knn(point):
        votes = Counter(
            y_train[
                np.argsort(((features[~is_test] - point) ** 2).sum(1), kind="stable")[
                    :3
                ]
            ]
        )
        return min(votes, key=lambda label: (-votes[label], label))

    def joint_log_likelihood(point, label):
        class_rows = features[~is_test][y_train == label]
        variance = class_rows.var(0) + 1e-9 * features[~is_test].var(0).max()
        return (
            np.log(len(class_rows))
            - (np.log(variance) + (point - class_rows.mean(0)) ** 2 / variance).sum()
            / 2
        )

    knn_labels = list(map(predict_knn, features[is_test]))
    bayes_labels = [
        max(set(y_train), key=lambda label: joint_log_likelihood(point, label))
        for point in features[is_test]
    ]
    assert predictions.predicted[is_test].tolist() == knn_labels

    accuracy = dict(
        scoring.evaluate_baseline_classifiers(spark, awkward_tables)
        .select("model", "accuracy")
        .collect()
    )
    assert accuracy["neighbours"] == pytest.approx(np.mean(y_test == knn_labels))
    assert accuracy["naive_bayes"] == pytest.approx(np.mean(y_test == bayes_labels))
    assert accuracy["linear_svm"] >= max(Counter(y_test).values()) / len(
        y_test
    ) - 1 / np.sqrt(len(y_test))
