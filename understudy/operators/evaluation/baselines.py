"""How well three simple classifiers predict one column of a table from its label-encoded other columns."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    count,
    element_at,
    inline,
    lit,
    mode,
    transform,
    when,
)

from understudy.functions.columns import col, collection_literal
from understudy.operators import codebooks
from understudy.operators.codebooks import Codebook
from understudy.operators.neighbours.search import FeatureSpace, nearest_neighbours
from understudy.operators.reshape import union_all
from understudy.operators.sampling import held_out
from understudy.schema import ROW_ID, require_columns
from understudy.session import run_in_parallel, materialise

NEIGHBOURS = 3
MAX_NEWTON_STEPS = 100
LOSS_TOLERANCE = 1e-4

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Examples:
    """A label-encoded dataset. ``rows`` has id, is_test, label and ``features`` columns; ``classes`` decodes the label."""

    rows: DataFrame
    features: list[str]
    classes: Codebook

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], target: str, seed: int = 0
    ) -> "Examples":
        require_columns(df, [*features, target])
        feature_aliases = [f"feature{index}" for index in range(len(features))]
        renamed_df = df.select(ROW_ID, *map(col, [*features, target])).toDF(
            ROW_ID, *feature_aliases, "label"
        )
        renamed_df = renamed_df.withColumn("label", F.col("label").cast("string"))
        (encoded_df, column_codebooks), is_test = run_in_parallel(
            df.sparkSession,
            lambda: codebooks.label_encode(renamed_df, [*feature_aliases, "label"]),
            lambda: held_out(df, seed),
        )
        return cls(
            encoded_df.withColumn("is_test", is_test),
            feature_aliases,
            column_codebooks["label"],
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def tests(self) -> DataFrame:
        return self.rows.where("is_test")


def predict_by_majority_vote(examples: Examples, k: int = NEIGHBOURS) -> DataFrame:
    """Return (id, predicted) per test row by majority vote of its k nearest training rows; ties go to the smallest label."""
    neighbours_df = nearest_neighbours(
        examples.tests,
        examples.training,
        FeatureSpace(examples.features),
        k,
        carry=["label"],
    )
    return neighbours_df.groupBy(ROW_ID).agg(
        mode("label", deterministic=True).alias("predicted")
    )


def predict_knn(
    df: DataFrame, features: Sequence[str], target: str, seed: int = 0
) -> DataFrame:
    """Return (id, is_test, <target>, predicted) for every row. The prediction is null for training rows."""
    examples = Examples.of(df, features, target, seed)
    predictions_df = examples.rows.select(ROW_ID, "is_test", "label").join(
        predict_by_majority_vote(examples), ROW_ID, "left"
    )
    decoded_df = codebooks.decode(
        predictions_df, dict.fromkeys(["label", "predicted"], examples.classes)
    )
    return decoded_df.withColumnRenamed("label", target)


def _predict_naive_bayes(
    examples: Examples, weighted_train_df: DataFrame, labels: list[int]
) -> DataFrame:
    feature_vector = array_to_vector(array(*examples.features).cast("array<double>"))
    estimator = NaiveBayes(
        modelType="gaussian", weightCol="weight", probabilityCol="", rawPredictionCol=""
    )
    model = estimator.fit(weighted_train_df.withColumn("features", feature_vector))
    # The model only indexes classes seen in training, so map its predictions back to label codes.
    predicted = collection_literal(labels, "array<bigint>")[
        F.col("prediction").cast("int")
    ]
    return model.transform(
        examples.tests.withColumn("features", feature_vector)
    ).withColumn("predicted", predicted)


def linear_svm(
    weighted_train_df: DataFrame, features: Sequence[str], labels: Sequence[int]
) -> np.ndarray:
    """Fit a one-vs-rest linear SVM and return the intercept and weights for each label.

    Minimises |w|^2/2 + sum(weight * max(0, 1 - y * wx)^2). With the standard hinge loss of Spark's LinearSVC,
    a class that is never the local majority gets all-zero weights, so such classes cannot be ranked.
    Squared hinge loss converges in a few Newton steps, each a single aggregation over all classes.
    """
    terms = [lit(1.0), *(F.col(name).cast("double") for name in features)]
    upper_indices = np.triu_indices(len(terms))
    sign = when(F.col("label") == F.col("side"), 1.0).otherwise(-1.0)
    slack = 1 - sign * sum(F.col("w")[index] * term for index, term in enumerate(terms))
    weighted_slack = F.col("weight") * F.col("shortfall")
    agg_exprs = [
        F.sum(weighted_slack * F.col("shortfall")),
        array(*(F.sum(weighted_slack * sign * term) for term in terms)),
        array(
            *(
                F.sum(F.col("weight") * a * b)
                for a, b in combinations_with_replacement(terms, 2)
            )
        ),
    ]

    best = {label: (np.inf, np.zeros(len(terms))) for label in labels}
    candidates = {label: weights for label, (_, weights) in best.items()}
    for _ in range(MAX_NEWTON_STEPS):
        candidate_rows = [
            {"side": label, "w": weights.tolist()}
            for label, weights in candidates.items()
        ]
        exploded_df = weighted_train_df.select(
            "*",
            inline(
                collection_literal(
                    candidate_rows, "array<struct<side:bigint,w:array<double>>>"
                )
            ),
        )
        violations_df = exploded_df.withColumn("shortfall", slack).where(
            F.col("shortfall") > 0
        )
        stats_by_label = {
            label: stats
            for label, *stats in violations_df.groupBy("side").agg(*agg_exprs).collect()
        }
        for label, weights in list(candidates.items()):
            data_loss, gradient_sums, cross_products = stats_by_label.get(
                label, (0.0, 0.0, 0.0)
            )
            loss = weights @ weights / 2 + data_loss
            gradient = weights - 2 * np.array(gradient_sums)
            if loss > best[label][0]:
                candidates[label] = (weights + best[label][1]) / 2
                continue
            gram_matrix = np.zeros((len(terms), len(terms)))
            gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = cross_products
            step = np.linalg.solve(np.eye(len(terms)) + 2 * gram_matrix, gradient)
            best[label], candidates[label] = (loss, weights), weights - step
            if gradient @ step <= LOSS_TOLERANCE * loss:
                del candidates[label]
        if not candidates:
            break
    else:
        logger.warning(
            "the linear SVM has not settled for %d classes after %d steps",
            len(candidates),
            MAX_NEWTON_STEPS,
        )
    return np.array([best[label][1] for label in labels])


def _predict_svm(
    examples: Examples, weighted_train_df: DataFrame, labels: list[int]
) -> DataFrame:
    weights = collection_literal(
        linear_svm(weighted_train_df, examples.features, labels).tolist(),
        "array<array<double>>",
    )

    def compute_margin(w: Column) -> Column:
        return w[0] + sum(
            w[index + 1] * F.col(name) for index, name in enumerate(examples.features)
        )

    argmax_position = array_position("margins", array_max("margins")).cast("int")
    scored_df = examples.tests.withColumn("margins", transform(weights, compute_margin))
    return scored_df.withColumn(
        "predicted",
        element_at(collection_literal(labels, "array<bigint>"), argmax_position),
    )


def baseline_accuracies(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    seed: int = 0,
    max_classes: int = 10_000,
) -> DataFrame:
    """Return (model, n_train, n_test, accuracy) for Gaussian naive Bayes, a linear SVM and k-NN (k=3)."""
    examples = Examples.of(df, features, target, seed)
    if examples.classes.size > max_classes:
        raise ValueError(
            f"{target!r} has {examples.classes.size:,} values, too many to be a class"
        )
    weighted_train_df = materialise(
        examples.training.groupBy("label", *examples.features).agg(
            count("*").alias("weight")
        )
    )
    class_counts = dict(
        sorted(weighted_train_df.groupBy("label").sum("weight").collect())
    )
    if not class_counts:
        raise ValueError("the table has too few rows to train and test on")

    models = {
        "naive_bayes": lambda: _predict_naive_bayes(
            examples, weighted_train_df, list(class_counts)
        ),
        "linear_svm": lambda: _predict_svm(
            examples, weighted_train_df, list(class_counts)
        ),
        "neighbours": lambda: examples.tests.join(
            predict_by_majority_vote(examples), ROW_ID
        ),
    }
    predictions_df = union_all(
        scored_df.select(
            lit(name).alias("model"),
            (F.col("predicted") == F.col("label")).cast("double").alias("right"),
        )
        for name, scored_df in zip(
            models, run_in_parallel(df.sparkSession, *models.values())
        )
    )
    n_train = lit(sum(class_counts.values())).cast("bigint").alias("n_train")
    return predictions_df.groupBy("model").agg(
        n_train, count("*").alias("n_test"), avg("right").alias("accuracy")
    )
