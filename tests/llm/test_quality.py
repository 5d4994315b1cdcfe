import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import collect_row_counts, create_corpus_df, random_text
from understudy.llm import queries
from understudy.llm.arrays import lengths_to_offsets
from understudy.llm.ordinal import fit_ordinal
from understudy.llm.quality import (
    drop_low_grades,
    fit_quality_model,
    grade_documents,
    text_features,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((30_000, 6)) < 0.4
    weights = [2, -1.5, 1, 0, 0, -0.5]
    thresholds = [-1, 0.5, 2]
    ratings = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    model = fit_ordinal(
        feature_matrix.nonzero()[1].astype(np.uint64),
        lengths_to_offsets(feature_matrix.sum(axis=1)),
        ratings,
        penalty=0.02,
    )
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert model.weights.get(np.arange(6, dtype=np.uint64)) == pytest.approx(
        weights, abs=0.1
    )


def test_text_features_are_independent_of_batching():
    texts = [b"", b"Same", b"same same, SAME!", b"", b"...", "é 12 | x".encode(), b""]
    features, offsets = text_features(texts)
    for text, doc_features in zip(
        texts, np.split(features, offsets[1:-1]), strict=True
    ):
        assert doc_features.tolist() == text_features([text])[0].tolist()


def test_model_learns_ordered_grades_and_scores_edge_case_rows(spark, frame):
    rng = random.Random(0)
    keyword_by_grade = {1: "awful", 3: "middling", 8: "superb"}
    grades = [rng.choice(list(keyword_by_grade)) for _ in range(300)]
    rows = [
        (doc_id, f"{random_text(rng, 20)} {keyword_by_grade[grade]}")
        for doc_id, grade in enumerate(grades)
    ]
    edge_case_rows = [
        (None, "superb"),
        (400, None),
        (401, ""),
        rows[0],
        (402, f"{random_text(rng, 100_000)} awful"),
    ]
    docs_df = create_corpus_df(spark, rows + edge_case_rows)
    model = fit_quality_model(
        docs_df,
        frame(
            RATINGS_SCHEMA,
            *enumerate(grades[:200]),
            (0, 99),
            (None, 50),
            (1, None),
            (999, 70),
        ),
    )
    assert (
        model.grades.tolist() == [1, 3, 8] and model.thresholds[0] < model.thresholds[1]
    )

    graded_df = grade_documents(docs_df, model, min_grade=2)
    rows_by_id = {row.doc_id: row for row in graded_df.collect()}
    assert [rows_by_id[doc_id].kept for doc_id in range(200, 300)] == [
        grade >= 2 for grade in grades[200:]
    ]
    assert [
        rows_by_id[doc_id].expected_grade for doc_id in range(200, 300)
    ] == pytest.approx(grades[200:], abs=0.6)
    assert (
        rows_by_id[400].tail_probability == rows_by_id[401].tail_probability
        and rows_by_id[None].kept
        and not rows_by_id[402].kept
    )
    assert collect_row_counts(
        drop_low_grades(docs_df, model, 2), "doc_id", "kept"
    ) == collect_row_counts(graded_df.where("kept"), "doc_id", "doc")


def test_model_handles_fewer_than_two_distinct_grades(spark, frame):
    docs_df = create_corpus_df(spark, [(1, "one"), (2, "two")])
    empty_df = create_corpus_df(spark, [])
    columns = "expected_grade", "tail_probability", "kept"
    untrained_model = fit_quality_model(empty_df, frame(RATINGS_SCHEMA, (1, 4)))
    assert collect_row_counts(
        grade_documents(docs_df, untrained_model, 2), *columns
    ) == {(None, None, True): 2}
    assert grade_documents(empty_df, untrained_model, 2).collect() == []
    single_doc_model = fit_quality_model(
        docs_df, frame(RATINGS_SCHEMA, (1, 4), (2, 5)), max_documents=1
    )
    assert collect_row_counts(
        grade_documents(docs_df, single_doc_model, 6), *columns
    ) == {(single_doc_model.grades[0], 0.0, False): 2}


def test_toxic_documents_get_lowest_grade_regardless_of_quality(spark, frame, tmp_path):
    flags = [(1, 1), (0, 1), (None, 1), (0, 0), (0, None), (1, 0), (1, None), (None, 0)]
    labels_df = frame(
        "doc_id bigint, quality int, toxic int",
        *((doc_id, *pair) for doc_id, pair in enumerate(flags)),
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    grades = [
        row.grade
        for row in queries.ratings(spark, str(tmp_path)).orderBy("doc_id").collect()
    ]
    assert grades == [0, 0, 0, 1, 1, 2, None, None]


def test_holdout_predictions_match_labels(spark, large_tables):
    docs_df = queries.documents(spark, large_tables)
    ratings_df = queries.ratings(spark, large_tables)
    is_holdout = col("doc_id") % 4 == 0
    graded_df = grade_documents(
        docs_df,
        fit_quality_model(docs_df, ratings_df.where(~is_holdout)),
        queries.CLEAN,
    )
    holdout_df = graded_df.join(ratings_df.where(is_holdout), "doc_id")
    retention_rates = dict(
        holdout_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        retention_rates[queries.CLEAN] > 0.99
        and retention_rates[queries.TOXIC] < 0.1
        and retention_rates[queries.JUNK] < 0.05
    )
