"""Test joint value counts for all column pairs against brute-force counts."""

from collections import Counter

import pytest

from understudy.operators import entropy, pair_counts


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by all exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    n_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("by", [[], ["side"]])
def test_cell_sizes_are_exact_with_nulls_duplicates_and_skew(frame, at_any_size, by):
    rows = [
        (["left", None][i % 2], i // 3, 77 if i % 3 else i % 50, i % 7 or None, None)
        for i in range(900)
    ]
    df = frame("side string, a bigint, b int, c bigint, d bigint", *rows, *rows[:40])
    columns = ["a", "b", "c", "d"]
    cell_sizes = Counter(
        (*(row[name] for name in by), set_id, row[a], row[b])
        for row in df.collect()
        for set_id, (a, b) in enumerate(pair_counts.column_pairs(columns))
    )
    actual = Counter()
    for *key, n_cells in pair_counts.count_cells_by_size(
        df, columns, by, 940
    ).collect():
        actual[tuple(key)] += n_cells
    assert actual == Counter((*cell[:-2], n) for cell, n in cell_sizes.items())


def test_mutual_information_shuffle_size_is_linear_in_column_count(spark):
    columns = [f"c{i}" for i in range(10)]
    df = spark.range(5_000).selectExpr(
        *(f"id * {i} AS {name}" for i, name in enumerate(columns, 1))
    )
    scores_df = entropy.compute_pairwise_nmi(df, columns)
    assert [row.nmi for row in scores_df.collect()] == [1.0] * 100
    assert (
        count_shuffled_rows(scores_df._jdf.queryExecution().executedPlan()) < 11 * 5_000
    )
