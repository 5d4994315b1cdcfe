"""Test every query that can be expressed in SQL against its DuckDB reference query."""

from unittest.mock import patch

import pytest

from tests.support import assert_matches_sql, get_query_plan, connect_duckdb
from understudy.queries import (
    comparison,
    comparison_sql,
    description,
    description_sql,
    inputs_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)

SQL_BY_QUERY = {
    preparation.validate_feed: preparation_sql.FEED_VALIDATION,
    preparation.rejected_feed_rows: preparation_sql.REJECTED_LINES,
    preparation.normalise_ssn: preparation_sql.NORMALISED_IDENTITY_NUMBERS,
    preparation.export_table_csv: preparation_sql.EXPORTED_CASES,
    preparation.align_trial_tables: inputs_sql.ALIGNED_TRIALS,
    text.build_text_corpus: text_sql.TRANSCRIPTS,
    text.load_generated_text: text_sql.VALID_RECORDS,
    text.export_text_records: text_sql.RECORDS_FOR_ANALYSIS,
    text.entity_share_report: text_sql.ENTITY_SHARES,
    text.copied_text_records: text_sql.COPIED_RECORDS,
    profiling.dataset_statistics: profiling_sql.COLUMN_STATISTICS,
    profiling.infer_column_types: profiling_sql.COLUMN_TYPES,
    profiling.infer_column_roles: profiling_sql.COLUMN_ROLES,
    profiling.crosstab_counts: profiling_sql.GENDER_BY_OUTCOME,
    profiling.histogram_auto_bins: profiling_sql.AUTOMATIC_HISTOGRAMS,
    profiling.pearson_matrix: profiling_sql.PEARSON_CORRELATIONS,
    profiling.cramers_v_matrix: profiling_sql.CRAMERS_V,
    profiling.label_encode: profiling_sql.LABEL_CODES,
    description.describe_domains: description_sql.DOMAINS,
    description.describe_distributions: description_sql.DISTRIBUTIONS,
    description.describe_declared_domains: description_sql.DECLARED_DISTRIBUTIONS,
    description.describe_text_lengths: description_sql.TEXT_LENGTHS,
    description.encode_bins: description_sql.BIN_INDICES,
    description.joint_counts_full_domain: description_sql.JOINT_COUNTS,
    description.mutual_information_scores: description_sql.PARENT_SCORES,
    description.bayes_network: description_sql.ONE_PARENT_NETWORK,
    description.bayes_network_auto_degree: description_sql.AUTOMATIC_DEGREE_NETWORK,
    description.parent_choice_probabilities: description_sql.EDGE_PROBABILITIES,
    description.conditional_tables: description_sql.CONDITIONAL_PROBABILITIES,
    comparison.fill_missing_values: comparison_sql.FILLED_ROWS,
    comparison.compare_category_shares: comparison_sql.CATEGORY_SHARES,
    comparison.compare_numeric_histograms: comparison_sql.DENSITY_HISTOGRAMS,
    comparison.cumulative_distributions: comparison_sql.CUMULATIVE_SHARES,
    comparison.log_mean_std: comparison_sql.LOG_MOMENTS,
    comparison.basic_statistics: comparison_sql.PAIRED_STATISTICS,
    comparison.column_correlations: comparison_sql.SORTED_COLUMN_SCORES,
    comparison.sorted_label_agreement: comparison_sql.SORTED_LABEL_CRAMERS_V,
    comparison.duplicate_rows: comparison_sql.DUPLICATE_ROWS,
    comparison.copied_rows: comparison_sql.COPIED_ROWS,
    comparison.compare_mutual_information: comparison_sql.PAIRED_MUTUAL_INFORMATION,
    comparison.association_matrix: comparison_sql.ASSOCIATIONS,
    comparison.trial_association_difference: comparison_sql.RUN_ASSOCIATIONS,
    comparison.association_distance: comparison_sql.ASSOCIATION_DISTANCES,
    comparison.association_agreement: comparison_sql.ASSOCIATION_CORRELATIONS,
    comparison.evaluate_name_tables: comparison_sql.NAME_TABLE_SCORES,
    comparison.rank_trial_runs: comparison_sql.RUN_RANKING,
    scoring.numeric_encoding: scoring_sql.ENCODED_ROWS,
    scoring.indicator_layout: scoring_sql.INDICATOR_POSITIONS,
    scoring.standardise_columns: scoring_sql.STANDARDISED_ROWS,
    scoring.nearest_fake_distance: scoring_sql.DISTANCES_TO_SYNTHETIC,
    scoring.privacy_audit: scoring_sql.DISCLOSURE_METRICS,
    streams.stream_copy_guard: streams_sql.RELEASED_ROWS,
    streams.stream_generated_text: streams_sql.MODEL_YIELDS,
    streams.stream_column_statistics: streams_sql.COLUMN_MOMENTS,
    streams.stream_entity_totals: text_sql.ENTITY_TOTALS,
}

# Together, these queries cover every rule for constant and all-null columns.
DEGENERATE_COLUMN_QUERIES = [
    profiling.dataset_statistics,
    profiling.histogram_auto_bins,
    profiling.pearson_matrix,
    profiling.cramers_v_matrix,
    description.describe_domains,
    description.describe_text_lengths,
    description.encode_bins,
    description.conditional_tables,
    comparison.compare_numeric_histograms,
    comparison.compare_mutual_information,
    comparison.association_matrix,
    comparison.column_correlations,
    scoring.numeric_encoding,
    scoring.nearest_fake_distance,
]

# Together, these queries cover every code path specific to very large tables.
LARGE_INPUT_QUERIES = [
    profiling.dataset_statistics,
    description.describe_declared_domains,
    description.conditional_tables,
    comparison.cumulative_distributions,
    comparison.column_correlations,
    comparison.duplicate_rows,
    scoring.nearest_fake_distance,
    streams.stream_copy_guard,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def assert_query_matches_sql(spark, data_dir, query):
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "checkpoint", autospec=True, side_effect=dataframe_cls.checkpoint
    ) as checkpoint_spy:
        result_df = query(spark, data_dir)
    assert_matches_sql(result_df, connect_duckdb(data_dir), SQL_BY_QUERY[query])
    for df in [result_df, *(call.args[0] for call in checkpoint_spy.call_args_list)]:
        assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
            get_query_plan(df).split()
        )


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_with_edge_cases_and_skew(spark, awkward_tables, query):
    assert_query_matches_sql(spark, awkward_tables, query)


@parametrize_queries(DEGENERATE_COLUMN_QUERIES)
def test_matches_sql_with_constant_and_all_null_columns(
    spark, degenerate_tables, query
):
    assert_query_matches_sql(spark, degenerate_tables, query)


@parametrize_queries(LARGE_INPUT_QUERIES)
def test_matches_sql_on_large_table_code_paths(
    spark, awkward_tables, as_if_huge, query
):
    assert_query_matches_sql(spark, awkward_tables, query)
