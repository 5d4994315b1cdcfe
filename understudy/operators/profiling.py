"""Column statistics and histograms for a single table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    floor,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from understudy.functions import measures
from understudy.functions.columns import col, collection_literal, finite_or_null
from understudy.functions.values import modelled_value
from understudy.operators import ordering
from understudy.operators.reshape import melt, merge_rows, summarise_columns
from understudy.schema import ColumnSpec, DataType
from understudy.session import run_in_parallel, create_local_dataframe

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75}
BIN_RULES = ("fd", "sturges", "auto")

STATISTICS_SCHEMA = """
    column_name string, field_type string, n_values bigint, mode_text string, mode_number double,
    mean double, median double, max_value double, min_value double, total double, std double, variance double,
    p10 double, p25 double, p50 double, p75 double
"""


def _variance(value: Column) -> Column:
    return when(measures.has_multiple_values(value), var_samp(value)).when(
        count(value) > 1, 0.0
    )


def compute_moments(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Compute counts, min, max, sum, mean, std and variance of numeric and timestamp columns. Supports streaming."""

    def build_aggregates(spec: ColumnSpec) -> list[Column]:
        value = col(spec.name)
        exact_value = (
            value if spec.data_type is DataType.FLOAT else value.cast("decimal(28,0)")
        )
        total = F.sum(exact_value).cast("double")
        return [
            count(value).alias("n_values"),
            (count("*") - count(value)).alias("n_missing"),
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
            total.alias("total"),
            try_divide(total, count(value)).alias("mean"),
            sqrt(_variance(value)).alias("std"),
            _variance(value).alias("variance"),
        ]

    values = df.select(*(modelled_value(spec).alias(spec.name) for spec in specs))
    return summarise_columns(
        values, {spec.name: build_aggregates(spec) for spec in specs}
    )


def column_statistics(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Return one row per column with count and mode, plus moments and exact percentiles for numbers and timestamps."""
    mode = F.min(struct(-F.col("n"), "value"))["value"]
    defaults = [(spec.name, spec.data_type.value, 0) for spec in specs]
    stats = [
        create_local_dataframe(
            df.sparkSession,
            defaults,
            "column_name string, field_type string, n_values bigint",
        )
    ]

    if string_specs := [spec for spec in specs if spec.data_type is DataType.STRING]:
        counts = _value_counts(df, string_specs)
        stats.append(
            counts.groupBy("column_name").agg(
                F.sum("n").alias("n_values"), mode.alias("mode_text")
            )
        )
    if numeric_specs := [
        spec for spec in specs if spec.data_type is not DataType.STRING
    ]:
        ranked = ordering.with_running_totals(
            _value_counts(df, numeric_specs),
            ["column_name"],
            ["value"],
            "n",
            df.count(),
        )
        quantiles = (
            ordering.percentile(q).alias(name)
            for name, q in {"median": 0.5, **PERCENTILES}.items()
        )
        stats.append(
            ranked.groupBy("column_name").agg(
                mode.cast("double").alias("mode_number"), *quantiles
            )
        )
        stats.append(compute_moments(df, numeric_specs))

    schema_df = create_local_dataframe(df.sparkSession, [], STATISTICS_SCHEMA)
    return merge_rows([schema_df, *stats], ["column_name"]).select(*schema_df.columns)


def _value_counts(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    melted = melt(df, {spec.name: modelled_value(spec) for spec in specs}).dropna()
    return melted.groupBy("column_name", "value").agg(count("*").alias("n"))


def approximate_statistics(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute exact moments and approximate percentiles (within ``rank_error`` in rank) in a single pass."""

    def build_aggregates(value: Column) -> list[Column]:
        quantiles = percentile_approx(
            value, list(PERCENTILES.values()), math.ceil(2 / rank_error)
        )
        return [
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean"),
            sqrt(_variance(value)).alias("std"),
            *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        ]

    values = df.select(*(finite_or_null(col(name)).alias(name) for name in columns))
    return summarise_columns(
        values, {name: build_aggregates(col(name)) for name in columns}
    )


def crosstab(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each observed combination of values, treating null as an empty string."""
    labels = (
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in columns
    )
    return df.groupBy(*labels).agg(count("*").alias("n"))


def interquartile_ranges(
    df: DataFrame, expressions: Mapping[str, Column]
) -> dict[str, float]:
    """Return the exact interquartile range of each named expression that has a non-null value."""
    melted = melt(df, {name: expr.cast("double") for name, expr in expressions.items()})
    quartiles = ordering.percentiles(
        melted, ["column_name"], {"p25": 0.25, "p75": 0.75}
    )
    return dict(quartiles.select("column_name", F.col("p75") - F.col("p25")).collect())


def bins_by_rule(
    rule: str, n_values: int, span: float, interquartile_range: float
) -> int:
    """Return the bin count from the Freedman-Diaconis rule (``fd``), Sturges' rule, or the larger one (``auto``)."""
    if rule not in BIN_RULES:
        raise ValueError(
            f"unknown bin rule {rule!r}; choose from {', '.join(BIN_RULES)}"
        )
    bin_width = 2 * interquartile_range * n_values ** (-1 / 3)
    fd_bins = math.ceil(span / bin_width) if bin_width else 1
    sturges_bins = math.ceil(math.log2(n_values)) + 1 if span else 1
    return {"fd": fd_bins, "sturges": sturges_bins, "auto": max(fd_bins, sturges_bins)}[
        rule
    ]


def automatic_histograms(
    df: DataFrame, columns: Sequence[str], rule: str = "fd"
) -> DataFrame:
    """Return the non-empty bins of equal-width histograms, deriving each bin count from the data using ``rule``."""
    values = {name: finite_or_null(col(name)) for name in columns}
    stats = summarise_columns(
        df, {name: [count(v), F.min(v), F.max(v)] for name, v in values.items()}
    )
    stats, iqrs = run_in_parallel(
        df.sparkSession, stats.collect, lambda: interquartile_ranges(df, values)
    )
    grids = {
        name: {
            "values": n,
            "low": low,
            "span": high - low,
            "n_bins": bins_by_rule(rule, n, high - low, iqrs[name]),
        }
        for name, n, low, high in stats
        if n
    }
    grids_schema = (
        "map<string,struct<values:bigint,low:double,span:double,n_bins:bigint>>"
    )
    grid = collection_literal(grids, grids_schema)[F.col("column_name")]
    position = coalesce(
        try_divide(grid["n_bins"] * (F.col("value") - grid["low"]), grid["span"]),
        lit(0.0),
    )
    counts = (
        melt(df, values)
        .dropna()
        .groupBy("column_name", least(floor(position), grid["n_bins"] - 1).alias("bin"))
        .agg(count("*").alias("n"))
    )
    return counts.select(
        "column_name",
        "bin",
        grid["n_bins"].alias("n_bins"),
        (grid["low"] + F.col("bin") * grid["span"] / grid["n_bins"]).alias("left_edge"),
        "n",
        (F.col("n") / grid["values"]).alias("probability"),
    )
