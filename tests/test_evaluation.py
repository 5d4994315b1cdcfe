"""Tests for PCA, column type inference, schema alignment and the aggregate evaluation reports."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import collect_sorted, connect_duckdb
from understudy.operators.alignment import align_schemas
from understudy.operators.evaluation import associations, distributions, scores
from understudy.operators.evaluation.comparison import FAKE, REAL, Comparison
from understudy.operators.evaluation.sorted_columns import column_correlations
from understudy.plans import evaluation
from understudy.queries import comparison_sql, scoring, scoring_sql
from understudy.queries.inputs import load_ledger_comparison
from understudy.queries.inputs_sql import NUMERIC_COLUMNS
from understudy.sources.csv_files import write_csv


@pytest.fixture
def shop(spark):
    """Return a small DataFrame whose column names all collide with names the library uses internally."""
    return spark.range(300).selectExpr(
        "id",
        "id % 17 AS n",
        "sqrt(id) + id % 17 AS value",
        "id % 3 AS `a.count`",
        "string(id % 17 > 8) AS label",
    )


def test_pca_matches_dense_svd(spark, awkward_tables):
    encoded_pdf = (
        connect_duckdb(awkward_tables)
        .sql(scoring_sql.ENCODED_ROWS)
        .df()
        .sort_values("id")
    )
    projection_pdf = (
        scoring.pca_projection(spark, awkward_tables).toPandas().sort_values("id")
    )
    similarity_pdf = (
        scoring.compute_pca_similarity(spark, awkward_tables)
        .toPandas()
        .sort_values("component")
    )
    for kind, group in encoded_pdf.groupby("kind"):
        vectors = np.hstack([group[NUMERIC_COLUMNS], np.stack(group.indicators)])
        _, singular_values, axes = np.linalg.svd(
            vectors - vectors.mean(0), full_matrices=False
        )
        axes = np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
        )
        actual = projection_pdf[projection_pdf.kind == kind][["pc1", "pc2"]].to_numpy()
        assert actual == pytest.approx((vectors - vectors.mean(0)) @ axes.T, abs=1e-5)
        assert similarity_pdf[f"{kind}_variance"].tolist() == pytest.approx(
            singular_values[:5] ** 2 / (len(group) - 1)
        )
    errors = (similarity_pdf.fake_variance / similarity_pdf.real_variance - 1).abs()
    assert similarity_pdf.similarity[0] == pytest.approx(1 - errors.mean())


def assert_principal_components(vectors, variances, coordinates):
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(0), full_matrices=False
    )
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    assert list(variances) == pytest.approx(
        singular_values[:5] ** 2 / (len(vectors) - 1)
    )
    assert np.array(coordinates) == pytest.approx(
        (vectors - vectors.mean(0)) @ axes.T, abs=1e-6
    )


def test_full_report_supports_high_cardinality_personal_records(spark, tables):
    actual = scoring.evaluate_personal_records(spark, tables).toPandas()
    columns = ["firstname", "lastname", "description"]
    real, fake = (
        pd.read_parquet(f"{tables}/{name}.parquet")[columns]
        for name in ("case_records", "donor_cases")
    )
    real_vectors = pd.get_dummies(real.fillna("[NAN]"), dtype=float)
    fake_vectors = pd.get_dummies(fake.fillna("[NAN]"), dtype=float).reindex(
        columns=real_vectors.columns, fill_value=0
    )
    distances = [
        np.linalg.norm(fake_vectors.to_numpy() - vector, axis=1).min()
        for vector in real_vectors.to_numpy()
    ]
    real_variances, fake_variances = (
        np.linalg.eigvalsh(pdf.cov())[-5:] for pdf in (real_vectors, fake_vectors)
    )
    pairs = connect_duckdb(tables).sql(comparison_sql.NAME_TABLE_SCORES).df()
    expected = {
        "association_score": pairs.query("column_a != column_b")[["real_u", "fake_u"]]
        .corr()
        .iloc[0, 1],
        "column_score": pairs.sorted_u.mean(),
        "pca_score": 1 - np.abs(fake_variances / real_variances - 1).mean(),
        "association_mae": (pairs.real_u - pairs.fake_u).abs().mean(),
        "duplicates_real": real.duplicated(keep=False).sum(),
        "nearest_mean": np.mean(distances),
        "nearest_std": np.std(distances),
    }
    assert len(actual) == 16 and actual[list(expected)].drop_duplicates().to_dict(
        "records"
    ) == [pytest.approx(expected)]
    assert set(actual.n_test) == {math.ceil(len(real) / 5), math.ceil(len(fake) / 5)}


def test_approximate_nearest_neighbour_distance_is_within_five_percent_of_exact(
    spark, tables
):
    encoded_pdf = connect_duckdb(tables).sql(scoring_sql.ENCODED_ROWS).df()
    points = {}
    for kind, group in encoded_pdf.groupby("kind"):
        z_scores = (group[NUMERIC_COLUMNS] - group[NUMERIC_COLUMNS].mean()) / group[
            NUMERIC_COLUMNS
        ].std()
        points[kind] = pd.DataFrame(
            np.hstack([z_scores, np.stack(group.indicators)]), group.id
        )
    neighbours = scoring.estimate_nearest_real_distance(spark, tables).collect()
    assert sorted(row.id for row in neighbours) == sorted(points[FAKE].index)
    for row in neighbours:
        distances = np.linalg.norm(
            points[REAL].to_numpy() - points[FAKE].loc[row.id].to_numpy(), axis=1
        )
        assert row.distance == pytest.approx(
            distances[points[REAL].index.get_loc(row.real_id)]
        )
        assert row.distance <= 1.05 * distances.min()


def test_associations_can_use_cramers_v_instead_of_theils_u(frame):
    rows = zip(range(8), "pppppqqq", "uuuuvvvv", "k" * 8, range(8))
    df = frame("id int, a string, b string, one string, x int", *rows)
    matrix = associations.compute_associations(
        Comparison.of_real(df), "cramers_v"
    ).collect()
    actual = {(row.column_a, row.column_b): (row.measure, row.value) for row in matrix}
    # The contingency table [[4, 1], [0, 3]] has chi-square 4.8, so V^2 is (4.8/8 - 1/7) / (1 - 1/7) = 8/15.
    assert (
        actual["a", "b"]
        == actual["b", "a"]
        == ("cramers_v", pytest.approx(math.sqrt(8 / 15)))
    )
    assert (len(matrix), actual["a", "one"], actual["a", "x"][0]) == (
        16,
        ("cramers_v", None),
        "correlation_ratio",
    )


def test_categorical_columns_are_selected_by_type_name_and_threshold(shop):
    assert Comparison.of(shop, shop).categorical == ["label"]
    assert Comparison.of(shop, shop, ["n"]).categorical == ["n", "label"]
    assert Comparison.of(shop, shop, category_threshold=3).categorical == [
        "a.count",
        "label",
    ]


def test_timestamps_are_numeric_when_categorical_columns_are_explicit(frame):
    visits_df = frame(
        "id int, ward string, seen timestamp_ntz",
        (1, "north", datetime(1970, 1, 1, 0, 1)),
    )
    assert Comparison.of(visits_df, visits_df).numeric == []
    assert (
        Comparison.of(visits_df, visits_df, ["ward"])
        .profiles[FAKE]
        .columns["seen"]
        .mean
        == 60
    )


def test_align_schemas_matches_by_name_or_position_and_rejects_mismatches(frame):
    real_df = frame("id int, a bigint, b double, c string", (1, 1, 1.0, "x"))
    assert align_schemas(real_df, frame("id int, c string, a double", (1, "y", 2.9)))[
        0
    ].columns == ["id", "a", "c"]
    _, fake_df = align_schemas(
        real_df,
        frame("id int, p string, q string, c int", (1, "-2.9", "NaN", 0)),
        drop=["c"],
    )
    assert fake_df.dtypes == real_df.drop("c").dtypes and fake_df.collect() == [
        (1, -2, None)
    ]
    with pytest.raises(ValueError, match="cannot match 1 fake columns to 3"):
        align_schemas(real_df, frame("id int, p int", (1, 1)))


def test_sorted_categorical_columns_can_be_scored_with_cramers_v(spark):
    real_df = spark.range(40).selectExpr("id", "string(id < 20) AS side")
    fake_df = spark.range(20).selectExpr("id", "string(id < 5) AS side")
    actual = column_correlations(Comparison.of(real_df, fake_df), "cramers_v").first()
    assert actual.measure == "cramers_v"
    assert actual.correlation == pytest.approx(
        math.sqrt((1 / 3 - 1 / 39) / (1 - 1 / 39))
    )


def test_mutual_information_uses_selected_columns_and_excludes_keys(shop):
    actual = associations.compare_mutual_information(
        Comparison.of(shop, shop), ["n", "value", "label"], keys=["value"]
    )
    assert {row.column_a for row in actual.collect()} == {"n", "label"}


def test_single_row_has_null_std_and_variance(shop):
    stats_df = distributions.basic_statistics(
        Comparison.of(shop, shop.where("id = 20"))
    ).where("column_name = 'n'")
    actual = {
        row.statistic: (row.fake_value, row.spearman) for row in stats_df.collect()
    }
    assert actual == {
        "mean": (3.0, None),
        "median": (3.0, None),
        "std": (None, None),
        "variance": (None, None),
    }


@pytest.mark.parametrize(
    "arguments",
    [
        ("absent",),
        ("value",),
        ("label", "regr"),
        ("label", "rank"),
        ("label", "class", "cosine"),
    ],
)
def test_evaluate_rejects_invalid_arguments(shop, arguments):
    with pytest.raises(ValueError):
        scores.evaluate(Comparison.of(shop, shop), *arguments)


@pytest.mark.parametrize("ids", ["77", "ab"])
def test_csv_rows_get_unique_ids_regardless_of_source_ids(spark, tmp_path, ids):
    (tmp_path / "real.csv").write_text(
        "ID,x\n" + "".join(f"{source_id},1\n" for source_id in ids)
    )
    (tmp_path / "fake.tsv").write_text("id\tmade\n1\t2.5\n")
    df = evaluation.read_pair(
        spark, str(tmp_path / "real.csv"), str(tmp_path / "fake.tsv")
    ).rows
    assert collect_sorted(df) == [(FAKE, 0, 2), (REAL, 0, 1), (REAL, 1, 1)]


def test_csv_compared_with_itself_has_perfect_similarity(
    spark, shop, warehouse, tmp_path
):
    path = str(tmp_path / "shop.csv")
    write_csv(shop.drop("id"), path)
    comparison = evaluation.read_pair(spark, path, path)
    report = evaluation.evaluate_pair(
        warehouse, "shop", comparison, "value", "regr"
    ).first()
    assert [report[name] for name in scores.LIKENESS_SCORES] == pytest.approx([1, 1, 1])
    assert (
        report.association_rmse,
        report.nearest_mean,
        report.copies,
        report.duplicates_real,
    ) == (0, 0, 300, 0)
    assert "real_rmse" in warehouse.report("shop/estimator_scores").read().columns


def test_report_matches_individual_metrics(spark, tables):
    def query_scalar(expression, subquery, condition="true"):
        return (
            connect_duckdb(tables)
            .sql(f"SELECT {expression} FROM ({subquery}) WHERE {condition}")
            .fetchall()[0][0]
        )

    report = scoring.evaluate_synthetic_table(spark, tables).first().asDict()
    expected = {
        "statistics_score": query_scalar("spearman", comparison_sql.PAIRED_STATISTICS),
        "association_score": query_scalar(
            "pearson", comparison_sql.ASSOCIATION_CORRELATIONS
        ),
        "column_score": query_scalar(
            "mean_correlation", comparison_sql.SORTED_COLUMN_SCORES
        ),
        "association_rmse": query_scalar("rmse", comparison_sql.ASSOCIATION_DISTANCES),
        "association_mae": query_scalar("mae", comparison_sql.ASSOCIATION_DISTANCES),
        "duplicates_real": query_scalar(
            "count(*)", comparison_sql.DUPLICATE_ROWS, "kind = 'real'"
        ),
        "duplicates_fake": query_scalar(
            "count(*)", comparison_sql.DUPLICATE_ROWS, "kind = 'fake'"
        ),
        "copies": query_scalar("count(*)", comparison_sql.COPIED_ROWS),
        "nearest_mean": query_scalar(
            "avg(distance)", scoring_sql.DISTANCES_TO_SYNTHETIC
        ),
        "nearest_std": query_scalar(
            "stddev_pop(distance)", scoring_sql.DISTANCES_TO_SYNTHETIC
        ),
    }
    assert {name: report[name] for name in expected} == pytest.approx(expected)
    assert 0.9 < report["estimator_score"] <= 1
    assert report["similarity_score"] == pytest.approx(
        np.mean(list(report.values())[:4])
    )


def test_numeric_target_report_uses_spearman_correlation(spark, tables):
    report = scoring.evaluate_numeric_target(spark, tables).first()
    correlations = (
        connect_duckdb(tables).sql(comparison_sql.ASSOCIATION_CORRELATIONS).df().iloc[0]
    )
    errors = (
        scoring.cross_evaluate_regressors(spark, tables)
        .select("real_rmse", "fake_rmse")
        .toPandas()
    )
    assert (
        correlations.pearson
        != pytest.approx(report.association_score)
        == correlations.spearman
    )
    assert (
        errors.corr().iloc[0, 1]
        != pytest.approx(report.estimator_score)
        == errors.rank().corr().iloc[0, 1]
    )


def test_every_target_meets_majority_class_baseline(spark, tables):
    results = scoring.evaluate_each_target(spark, tables).collect()
    assert len(results) == 24 and len({row.shared_score for row in results}) == 1
    for row in results:
        feature = "trans_operation" if row.target == "trans_type" else "NULL"
        counts_sql = f"SELECT {feature} AS hint, {row.target}, count(*) AS n FROM {row.tested_on}_transactions GROUP BY ALL"
        baseline_sql = f"SELECT sum(most) / sum(n) FROM (SELECT max(n) AS most, sum(n) AS n FROM ({counts_sql}) GROUP BY hint)"
        [(baseline_accuracy,)] = connect_duckdb(tables).sql(baseline_sql).fetchall()
        assert row[f"{row.tested_on}_score"] >= baseline_accuracy - 2 / math.sqrt(
            row.n_test
        )
        assert row.similarity_score == pytest.approx(
            (3 * row.shared_score + row.estimator_score) / 4
        )


def test_visual_report_tables_have_expected_row_counts(spark, tables):
    counts = dict(scoring.write_visual_report_tables(spark, tables).collect())
    assert (
        len(counts) == 6
        and counts["pca_projection"]
        == load_ledger_comparison(spark, tables).rows.count()
    )
    assert (
        counts["log_mean_std"],
        counts["association_matrix"],
        counts["compare_numeric_histograms"],
    ) == (10, 64, 300)


def test_equal_size_samples_are_stored_unchanged(shop, warehouse):
    comparison = Comparison.of(shop, shop.where("id < 70"))
    sampled_df = evaluation.sample_pair(warehouse, "shop", comparison).where("chosen")
    assert dict(sampled_df.groupBy("kind").count().collect()) == {REAL: 70, FAKE: 70}
    expected_df = shop.join(sampled_df.where(col("kind") == REAL), "id", "left_semi")
    assert collect_sorted(
        warehouse.report("shop/real_sample").read()
    ) == collect_sorted(expected_df)
    with pytest.raises(ValueError, match="cannot choose 71 of 70"):
        evaluation.sample_pair(warehouse, "shop", comparison, size=71)
