"""Tests for query correctness under simulated executor loss, with shuffle and cached data repeatedly dropped."""

import pytest

from tests.support import assert_matches_sql, losing_shuffles_and_caches, connect_duckdb
from understudy.queries import (
    comparison,
    comparison_sql,
    scoring,
    scoring_sql,
    text,
    text_sql,
)

SQL_BY_QUERY = {
    comparison.cumulative_distributions: comparison_sql.CUMULATIVE_SHARES,
    comparison.duplicate_rows: comparison_sql.DUPLICATE_ROWS,
    scoring.nearest_fake_distance: scoring_sql.DISTANCES_TO_SYNTHETIC,
    text.export_text_records: text_sql.RECORDS_FOR_ANALYSIS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_results_match_reference_sql_under_executor_loss(
    spark, awkward_tables, as_if_huge, query
):
    with losing_shuffles_and_caches(spark):
        assert_matches_sql(
            query(spark, awkward_tables),
            connect_duckdb(awkward_tables),
            SQL_BY_QUERY[query],
        )
