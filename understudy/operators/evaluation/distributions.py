"""Per-column category frequencies, histograms and summary statistics of the compared tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    floor,
    least,
    lit,
    log,
    struct,
    try_divide,
)

from understudy.functions.columns import col, collection_literal, finite_or_null
from understudy.operators import ordering
from understudy.operators.evaluation.agreement import with_correlation
from understudy.operators.evaluation.comparison import (
    FAKE,
    KIND,
    REAL,
    Comparison,
    ColumnSummary,
    pair_with_real_values,
)
from understudy.operators.reshape import melt, union_all
from understudy.session import (
    run_in_parallel,
    create_local_dataframe,
    single_task_if_small,
)

HISTOGRAM_BINS = 15

# Added before taking the logarithm, so the result is finite when a mean or standard deviation is 0.
LOG_OFFSET = 1e-5


def category_shares(comparison: Comparison) -> DataFrame:
    """Return rows (column_name, label, real_n, fake_n, real_share, fake_share) for every label in either table."""
    categorical_only = comparison.only(comparison.categorical)
    counts_df = (
        melt(
            categorical_only.filled,
            {name: col(name) for name in categorical_only.columns},
            [KIND],
        )
        .groupBy("column_name", F.col("value").alias("label"))
        .agg(
            *(count_if(F.col(KIND) == kind).alias(f"{kind}_n") for kind in (REAL, FAKE))
        )
    )
    share_exprs = {
        f"{kind}_share": try_divide(f"{kind}_n", lit(categorical_only.n_rows(kind)))
        for kind in (REAL, FAKE)
    }
    return counts_df.withColumns(share_exprs)


def numeric_histograms(
    comparison: Comparison, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute density histograms of the finite values, over each table's ``own`` range and over a ``shared`` range."""
    grids = _build_histogram_grids(comparison)
    grids_schema = "array<struct<scope:string,kind:string,column_name:string,low:double,span:double,n_values:bigint>>"
    grid = collection_literal(grids, grids_schema)[F.col("grid")]

    def tag_with_grid_id(scope: str, name: str) -> Column:
        grid_ids = {
            spec["kind"]: i
            for i, spec in enumerate(grids)
            if (spec["scope"], spec["column_name"]) == (scope, name)
        }
        return struct(
            collection_literal(grid_ids, "map<string,int>")[F.col(KIND)].alias("grid"),
            finite_or_null(col(name)).alias("x"),
        )

    value_exprs = {
        f"{scope} {name}": tag_with_grid_id(scope, name)
        for scope in ("own", "shared")
        for name in comparison.numeric
    }
    values_df = melt(comparison.rows, value_exprs).select("value.*").dropna()
    bin_index = floor(n_bins * (F.col("x") - grid["low"]) / grid["span"])
    binned_df = values_df.select(
        "grid",
        least(bin_index, lit(n_bins - 1)).cast("int").alias("bin"),
        lit(1).alias("n"),
    )
    zero_counts = [
        (grid_id, index, 0) for grid_id in range(len(grids)) for index in range(n_bins)
    ]
    counts_df = union_all(
        [
            binned_df,
            create_local_dataframe(
                comparison.spark, zero_counts, "grid int, bin int, n int"
            ),
        ]
    )

    bin_width = grid["span"] / n_bins
    return (
        counts_df.groupBy("grid", "bin")
        .agg(F.sum("n").alias("n"))
        .select(
            *(grid[name].alias(name) for name in ("scope", KIND, "column_name")),
            "bin",
            (grid["low"] + F.col("bin") * bin_width).alias("left_edge"),
            bin_width.alias("width"),
            "n",
            (F.col("n") / (grid["n_values"] * bin_width)).alias("density"),
        )
    )


def _build_histogram_grids(comparison: Comparison) -> list[dict]:
    grids = []
    for name in comparison.numeric:
        summaries = {
            kind: profile.columns[name] for kind, profile in comparison.profiles.items()
        }
        summaries = {
            kind: summary for kind, summary in summaries.items() if summary.n_values
        }
        for kind, summary in summaries.items():
            for scope, scope_summaries in (
                ("own", [summary]),
                ("shared", list(summaries.values())),
            ):
                spec = {
                    "scope": scope,
                    "kind": kind,
                    "column_name": name,
                    "n_values": summary.n_values,
                }
                grids.append(spec | _histogram_range(scope_summaries))
    return grids


def _histogram_range(summaries: Sequence[ColumnSummary]) -> dict[str, float]:
    low = min(summary.minimum for summary in summaries)
    high = max(summary.maximum for summary in summaries)
    return (
        {"low": low, "span": high - low}
        if low < high
        else {"low": low - 0.5, "span": 1.0}
    )


def sorted_runs(comparison: Comparison, columns: Sequence[str]) -> DataFrame:
    """Return value counts (kind, column_name, value, n) with running totals in ascending value order.

    Missing values are imputed first. ``columns`` must be all numeric or all categorical.
    """
    melted_df = melt(comparison.filled, {name: col(name) for name in columns}, [KIND])
    counts_df = melted_df.groupBy(KIND, "column_name", "value").agg(
        count("*").alias("n")
    )
    return ordering.with_running_totals(
        counts_df, [KIND, "column_name"], ["value"], "n", comparison.most_rows
    )


def cumulative_distributions(comparison: Comparison) -> DataFrame:
    """Compute each column's empirical CDF: the fraction of a table's rows at or below each distinct value."""
    fraction = (F.col("before") + F.col("n")) / comparison.per_table(
        lambda profile: profile.n_rows
    )
    value_columns = {
        "number_value": lit(None).cast("double"),
        "text_value": lit(None).cast("string"),
    }

    def compute_steps(value_column: str, columns: list[str]) -> DataFrame:
        return (
            sorted_runs(comparison, columns)
            .withColumns(value_columns | {value_column: F.col("value")})
            .drop("value")
        )

    column_groups = zip(value_columns, (comparison.numeric, comparison.categorical))
    steps_df = union_all(
        run_in_parallel(
            comparison.spark,
            *(
                partial(compute_steps, value_column, names)
                for value_column, names in column_groups
                if names
            ),
        )
    )
    return steps_df.select(
        KIND, "column_name", "step", *value_columns, "n", fraction.alias("fraction")
    )


def _build_moments_table(comparison: Comparison) -> DataFrame:
    rows = [
        (kind, name, summary.mean, summary.std, summary.variance)
        for kind, profile in comparison.profiles.items()
        for name, summary in profile.columns.items()
    ]
    schema = "kind string, column_name string, mean double, std double, variance double"
    return create_local_dataframe(comparison.spark, rows, schema)


def log_mean_std(comparison: Comparison) -> DataFrame:
    """Return means and standard deviations with their logarithms, so columns of any magnitude fit on one chart."""
    log_exprs = (
        log(F.abs(name) + LOG_OFFSET).alias(f"log_{name}") for name in ("mean", "std")
    )
    return _build_moments_table(comparison).select(
        F.col(KIND).alias("source"), "column_name", "mean", "std", *log_exprs
    )


def basic_statistics(comparison: Comparison) -> DataFrame:
    """Compare the real and synthetic mean, median, std and variance of the numeric columns by rank correlation.

    Returns rows (kind, column_name, statistic, real_value, fake_value, spearman).
    """
    moments_df = _build_moments_table(comparison)
    stats_df = moments_df.unpivot(
        [KIND, "column_name"], ["mean", "std", "variance"], "statistic", "value"
    )
    if comparison.numeric:
        melted_df = melt(
            comparison.filled, {name: col(name) for name in comparison.numeric}, [KIND]
        )
        medians_df = ordering.percentiles(
            melted_df, [KIND, "column_name"], {"value": 0.5}
        )
        stats_df = stats_df.unionByName(
            medians_df.withColumn("statistic", lit("median"))
        )
    stats_df = single_task_if_small(
        stats_df, 4 * len(comparison.profiles) * len(comparison.numeric)
    )
    return with_correlation(
        pair_with_real_values(stats_df, ["column_name", "statistic"]),
        "spearman",
        [KIND],
    )
