"""Pairwise measures of association between the columns of a table."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count_if,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from understudy.functions import measures
from understudy.functions.columns import (
    col,
    collection_literal,
    finite_or_null,
    empty_to_null,
    snap_to_zero,
)
from understudy.functions.values import modelled_value
from understudy.operators import entropy
from understudy.operators.evaluation.comparison import (
    KIND,
    SIDES,
    Comparison,
    pair_with_real_values,
)
from understudy.operators.joins import lookup_join
from understudy.operators.reshape import merge_rows
from understudy.schema import ColumnSpec
from understudy.session import create_local_dataframe, materialise, single_task_if_small

PAIR = ["column_a", "column_b"]
CATEGORY_MEASURES = THEILS_U, CRAMERS_V = "theils_u", "cramers_v"


def pearson_matrix(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Return Pearson correlations as (column_a, column_b, n_pairs, correlation), using pairwise-complete rows."""
    pairs = list(combinations_with_replacement([spec.name for spec in specs], 2))
    numeric_df = df.select(
        *(modelled_value(spec).cast("double").alias(spec.name) for spec in specs)
    )
    a, b = map(F.col, entropy.value_column_names(pairs))
    correlations_df = (
        entropy.explode_column_sets(numeric_df, pairs)
        .dropna()
        .groupBy("set_id")
        .agg(F.count("*").alias("n_pairs"), measures.pearson(a, b).alias("correlation"))
    )
    defaults_df = create_local_dataframe(
        df.sparkSession,
        ((index, 0) for index in range(len(pairs))),
        "set_id int, n_pairs bigint",
    )
    ordered_pairs = [
        [dict(zip(PAIR, ordering)) for ordering in dict.fromkeys([pair, pair[::-1]])]
        for pair in pairs
    ]
    pair_names = collection_literal(
        ordered_pairs, "array<array<struct<column_a:string,column_b:string>>>"
    )[F.col("set_id")]
    merged_df = merge_rows(
        [correlations_df, defaults_df], ["set_id"], most_rows=2 * len(pairs)
    )
    return merged_df.select(inline(pair_names), "n_pairs", "correlation")


def cramers_v_from_counts(
    counts_df: DataFrame, by: Sequence[str], a: str, b: str
) -> DataFrame:
    """Compute (by..., chi_square, cramers_v) from sparse contingency tables given as (by..., a, b, n).

    Zero-count cells can be omitted, since chi-square = n * sum(observed^2 / (row total * column total)) - n.
    """
    cells_df = counts_df = materialise(counts_df)
    for axis, other_axis in ((a, b), (b, a)):
        # The minimum on the other axis marks one cell per label, so the final aggregation can count distinct labels.
        marginals_df = counts_df.groupBy(*by, axis).agg(
            F.sum("n").alias(f"n_{axis}"),
            F.min(other_axis).alias(f"first_{other_axis}"),
        )
        cells_df = lookup_join(cells_df, marginals_df, [*by, axis], "inner")
    n = F.col("n").cast("double")
    n_rows = F.sum(n)
    chi_square = n_rows * greatest(
        snap_to_zero(F.sum(n / F.col(f"n_{a}") * n / F.col(f"n_{b}")) - 1, 1e-15),
        lit(0),
    )
    cardinalities = (
        count_if(F.col(other_axis) == F.col(f"first_{other_axis}"))
        for other_axis in (b, a)
    )
    return cells_df.groupBy(*by).agg(
        chi_square.alias("chi_square"),
        measures.cramers_v(chi_square, n_rows, *cardinalities).alias("cramers_v"),
    )


def cramers_v_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_a, column_b, chi_square, cramers_v), treating nulls and empty strings as one category."""
    pairs = list(combinations(sorted(columns), 2))
    labels_df = df.select(
        *(coalesce(empty_to_null(col(name)), lit("")).alias(name) for name in columns)
    )
    counts_df = entropy.count_combinations(
        entropy.explode_column_sets(labels_df, pairs)
    )
    pair_names = collection_literal(pairs, "array<array<string>>")[F.col("set_id")]
    return cramers_v_from_counts(
        counts_df, ["set_id"], *entropy.value_column_names(pairs)
    ).select(
        *(pair_names[index].alias(name) for index, name in enumerate(PAIR)),
        "chi_square",
        "cramers_v",
    )


def moment_sets(comparison: Comparison) -> list[tuple[str, ...]]:
    """Return one column set per numeric column, categorical column and categorical pair, in that order."""
    singletons = combinations([*comparison.numeric, *comparison.categorical], 1)
    return [*singletons, *combinations(comparison.categorical, 2)]


def compute_moments(comparison: Comparison, df: DataFrame) -> DataFrame:
    """Compute sufficient statistics for all associations and covariances in one pass over the imputed ``df``.

    Returns (kind, set_id, value0, value1, n, sums) for the `moment_sets`. A categorical set has one row
    per label combination, where ``sums`` holds the sum of each centred numeric column. A numeric
    column has a single row, where ``sums`` holds its sum of cross-products with each numeric column.
    """
    # Alias the categorical columns so that user-defined names cannot collide with internal ones.
    aliases = {
        name: f"_label{index}" for index, name in enumerate(comparison.categorical)
    }
    centred = array(
        *(col(name) - comparison.mean(name) for name in comparison.numeric)
    ).cast("array<double>")
    df = df.select(
        KIND,
        centred.alias("numbers"),
        *(col(name).alias(alias) for name, alias in aliases.items()),
    )
    label_sets = [
        [aliases[name] for name in column_set if name in aliases]
        for column_set in moment_sets(comparison)
    ]
    factor = coalesce(get("numbers", "set_id"), lit(1.0))
    sums = array(
        *(
            F.sum(F.col("factor") * F.col("numbers")[index])
            for index in range(len(comparison.numeric))
        )
    )
    return (
        entropy.explode_column_sets(df, label_sets, by=[KIND, "numbers"])
        .withColumn("factor", factor)
        .groupBy(KIND, "set_id", *entropy.value_column_names(label_sets))
        .agg(F.count("*").alias("n"), sums.alias("sums"))
    )


def compute_associations(
    comparison: Comparison, categories: str = THEILS_U
) -> DataFrame:
    """Return (kind, column_a, column_b, measure, value) for each ordered column pair in each table.

    Numeric pairs use Pearson correlation, mixed pairs use the correlation ratio, and categorical
    pairs use the measure selected by ``categories``. Only Theil's U is asymmetric, and only
    Cramer's V can be null.
    """
    if categories not in CATEGORY_MEASURES:
        raise ValueError(
            f"unknown measure {categories!r}; choose from {', '.join(CATEGORY_MEASURES)}"
        )
    moments_df = compute_moments(comparison, comparison.filled)
    if categories == THEILS_U or len(comparison.categorical) < 2:
        return _associations_from_moments(comparison, moments_df)
    moments_df = materialise(moments_df)
    counts_df = moments_df.where(F.col("set_id") >= len(comparison.columns)).drop(
        "sums"
    )
    ordered_pairs = [
        [dict(zip(PAIR, ordering)) for ordering in (pair, pair[::-1])]
        for pair in moment_sets(comparison)
    ]
    pair_names = collection_literal(
        ordered_pairs, "array<array<struct<column_a:string,column_b:string>>>"
    )[F.col("set_id")]
    cramers_v_df = cramers_v_from_counts(
        counts_df, [KIND, "set_id"], "value0", "value1"
    )
    other_measures_df = _associations_from_moments(comparison, moments_df).where(
        F.col("measure") != THEILS_U
    )
    return other_measures_df.union(
        cramers_v_df.select(KIND, inline(pair_names), lit(CRAMERS_V), "cramers_v")
    )


def _associations_from_moments(
    comparison: Comparison, moments_df: DataFrame
) -> DataFrame:
    def aggregate_moment(index: int) -> Column:
        """Return a column's sum of cross-products (numeric sets) or explained sum of squares (categorical sets)."""
        total = F.col("sums")[index]
        return F.sum(
            when(F.col("set_id") < len(comparison.numeric), total).otherwise(
                total * total / F.col("n")
            )
        )

    table_stats_df = (
        moments_df.groupBy(KIND, "set_id")
        .agg(
            array(
                *map(aggregate_moment, range(len(comparison.numeric))),
                measures.entropy(F.col("n")),
            ).alias("figures")
        )
        .transform(
            single_task_if_small,
            len(comparison.profiles) * len(comparison.columns) ** 2,
        )
        .groupBy(KIND)
        .agg(
            map_from_entries(collect_list(struct("set_id", "figures"))).alias("figures")
        )
    )

    cells_schema = "array<struct<column_a:string,column_b:string,measure:string,operands:array<array<int>>>>"
    cells_df = table_stats_df.select(
        "*", inline(collection_literal(_matrix_cells(comparison), cells_schema))
    )
    cells_df = cells_df.withColumn(
        "operands", transform("operands", lambda ref: F.col("figures")[ref[0]][ref[1]])
    )
    first, second, third = (F.col("operands")[index] for index in range(3))
    measure = F.col("measure")
    value = (
        when(measure == "pearson", try_divide(third, sqrt(first) * sqrt(second)))
        .when(measure == "correlation_ratio", sqrt(try_divide(first, second)))
        .when(measure == "theils_u", measures.theils_u(first, second, third))
        .otherwise(1.0)
    )
    clamped_value = snap_to_zero(measures.clamp(coalesce("value", lit(0.0)), -1.0, 1.0))
    return cells_df.withColumn("value", value).select(
        KIND, *PAIR, "measure", clamped_value.alias("value")
    )


def _matrix_cells(comparison: Comparison) -> list[dict]:
    """Return each column pair's measure and operands, with operands given as (set ID, statistic index)."""
    set_ids = {
        frozenset(column_set): index
        for index, column_set in enumerate(moment_sets(comparison))
    }

    def locate_entropy(*columns: str) -> list[int]:
        return [set_ids[frozenset(columns)], len(comparison.numeric)]

    def locate_cross_product(*columns: str) -> list[int]:
        return sorted(map(comparison.numeric.index, columns))

    def select_measure(a: str, b: str) -> tuple[str, list[list[int]]]:
        if a == b:
            return "self", []
        if a in comparison.categorical and b in comparison.categorical:
            return "theils_u", [
                locate_entropy(a),
                locate_entropy(b),
                locate_entropy(a, b),
            ]
        if a in comparison.numeric and b in comparison.numeric:
            return "pearson", [
                locate_cross_product(a, a),
                locate_cross_product(b, b),
                locate_cross_product(a, b),
            ]
        categorical_column, numeric_column = (
            (a, b) if a in comparison.categorical else (b, a)
        )
        explained_ss_ref = [
            set_ids[frozenset([categorical_column])],
            comparison.numeric.index(numeric_column),
        ]
        return "correlation_ratio", [
            explained_ss_ref,
            locate_cross_product(numeric_column, numeric_column),
        ]

    fields = (*PAIR, "measure", "operands")
    return [
        dict(zip(fields, (a, b, *select_measure(a, b))))
        for a, b in product(comparison.columns, repeat=2)
    ]


def compare_associations(
    comparison: Comparison, categories: str = THEILS_U
) -> DataFrame:
    """Return (kind, column_a, column_b, measure, real_value, fake_value, difference) for each synthetic table."""
    paired_df = pair_with_real_values(
        compute_associations(comparison, categories), [*PAIR, "measure"]
    )
    return paired_df.withColumn(
        "difference", snap_to_zero(F.abs(F.col("real_value") - F.col("fake_value")))
    )


def with_missing_counts(matrix_df: DataFrame, comparison: Comparison) -> DataFrame:
    """Add ``real_missing`` and ``fake_missing``: the number of imputed ``column_a`` values in each table."""
    values = (
        col(name) if name in comparison.categorical else finite_or_null(col(name))
        for name in comparison.columns
    )
    null_counts = (
        comparison.rows.groupBy(KIND)
        .agg(array(*(count_if(value.isNull()) for value in values)))
        .collect()
    )
    missing_by_kind = {
        kind: dict(zip(comparison.columns, dict(null_counts).get(kind, ())))
        for kind in SIDES
    }
    count_exprs = {
        kind: collection_literal(missing_by_kind[kind], "map<string,bigint>")[
            F.col("column_a")
        ]
        for kind in SIDES
    }
    return matrix_df.withColumns(
        {f"{kind}_missing": count for kind, count in count_exprs.items()}
    )


def compare_mutual_information(
    comparison: Comparison,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return (kind, column_a, column_b, real_nmi, fake_nmi, difference), treating each distinct value as a category.

    ``keys`` are excluded because a column of unique values trivially determines every other column.
    """
    columns = [name for name in columns or comparison.columns if name not in keys]
    paired_df = pair_with_real_values(
        entropy.compute_pairwise_nmi(comparison.rows, columns, [KIND]), PAIR, "nmi"
    )
    paired_df = paired_df.withColumnsRenamed(
        {"real_value": "real_nmi", "fake_value": "fake_nmi"}
    )
    return paired_df.withColumn(
        "difference", snap_to_zero(F.col("real_nmi") - F.col("fake_nmi"))
    )
