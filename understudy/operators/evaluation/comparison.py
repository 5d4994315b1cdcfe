"""Union of a real table and synthetic tables, with the summary statistics shared by all metrics.

The ``kind`` column identifies each row's source table, so every metric makes one pass over all tables,
whether there is one synthetic table or a series of trial runs.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    count,
    lit,
    struct,
    substr,
    var_pop,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from understudy.functions.columns import (
    col,
    collection_literal,
    epoch_seconds,
    finite_or_null,
)
from understudy.operators.reshape import melt, union_all
from understudy.schema import ROW_ID, data_columns, require_columns

KIND = "kind"
SIDES = REAL, FAKE = "real", "fake"
RUN_PREFIX = "trial:"

# Placeholder label for null categorical values.
MISSING_LABEL = "[NAN]"

TemporalType = DateType | TimestampType | TimestampNTZType


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics for one numeric column of a table. Mean and variance reflect mean imputation of missing values."""

    n_values: int
    minimum: float | None
    maximum: float | None
    mean: float
    variance: float | None

    @property
    def std(self) -> float | None:
        return None if self.variance is None else math.sqrt(self.variance)


@dataclass(frozen=True)
class TableProfile:
    """The row count of one table and a summary of each of its numeric columns."""

    n_rows: int
    columns: dict[str, ColumnSummary]


@dataclass(frozen=True)
class Comparison:
    """Tables to compare. ``rows`` holds kind, id and the data ``columns``, some of which are ``categorical``.

    Per-table statistics are embedded in query plans as literals, so at most ``max_tables`` kinds are allowed.
    """

    rows: DataFrame
    columns: list[str]
    categorical: list[str]
    max_tables: int = 10_000

    @classmethod
    def of(
        cls,
        real_df: DataFrame,
        fake_df: DataFrame,
        categorical: Sequence[str] = (),
        category_threshold: int = 0,
    ) -> "Comparison":
        """Union two aligned tables, tagged with the kinds ``real`` and ``fake``."""
        return cls.of_real(real_df, categorical, category_threshold).including(
            fake_df, lit(FAKE)
        )

    @classmethod
    def of_real(
        cls,
        real_df: DataFrame,
        categorical: Sequence[str] = (),
        category_threshold: int = 0,
    ) -> "Comparison":
        """Create a comparison from the real table alone, classifying its columns as numeric or categorical.

        A column is categorical if it is listed in ``categorical``, is not numeric, or has at most
        ``category_threshold`` distinct values. If ``categorical`` is non-empty, unlisted date and
        timestamp columns are treated as numeric, in epoch seconds.
        """
        columns = data_columns(real_df)
        require_columns(real_df, categorical, "the real table")
        if KIND in map(str.lower, columns):
            raise ValueError(
                f"rename the column {KIND!r}: that name tells the compared tables apart"
            )
        numeric_types = NumericType | TemporalType if categorical else NumericType
        numeric = [
            name
            for name in columns
            if isinstance(real_df.schema[name].dataType, numeric_types)
        ]
        if category_threshold and numeric:
            distinct_df = (
                melt(
                    real_df,
                    {
                        name: _to_numeric(real_df, name).cast("double")
                        for name in numeric
                    },
                )
                .dropna()
                .distinct()
            )
            high_cardinality_df = (
                distinct_df.groupBy("column_name")
                .count()
                .where(F.col("count") > category_threshold)
            )
            numeric = [row.column_name for row in high_cardinality_df.collect()]
        categorical = [
            name for name in columns if name in categorical or name not in numeric
        ]
        return cls(
            _tag_with_kind(real_df, lit(REAL), columns, categorical),
            columns,
            categorical,
        )

    def including(self, df: DataFrame, kind: Column) -> "Comparison":
        return replace(
            self,
            rows=union_all(
                [self.rows, _tag_with_kind(df, kind, self.columns, self.categorical)]
            ),
        )

    def including_runs(
        self, runs_df: DataFrame, run_column: str = "run_name"
    ) -> "Comparison":
        """Append the aligned rows of several synthesiser runs, tagging each run with the kind ``trial:<name>``."""
        return self.including(runs_df, concat(lit(RUN_PREFIX), col(run_column)))

    def where(self, condition: Column) -> "Comparison":
        return replace(self, rows=self.rows.where(condition))

    def only(self, columns: Sequence[str]) -> "Comparison":
        return replace(
            self,
            columns=list(columns),
            categorical=[name for name in columns if name in self.categorical],
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def numeric(self) -> list[str]:
        return [name for name in self.columns if name not in self.categorical]

    @cached_property
    def profiles(self) -> dict[str, TableProfile]:
        """The profile of each non-empty table, keyed by kind. Computed in one pass on first access."""
        numeric_df = self.rows.select(
            KIND, *(finite_or_null(col(name)).alias(name) for name in self.numeric)
        )
        agg_exprs = (
            struct(count(x), F.min(x), F.max(x), avg(x), var_pop(x))
            for x in map(col, self.numeric)
        )
        table_stats = (
            numeric_df.groupBy(KIND)
            .agg(count("*"), *agg_exprs)
            .orderBy(KIND)
            .take(self.max_tables + 1)
        )
        if len(table_stats) > self.max_tables:
            raise ValueError(f"compare at most {self.max_tables:,} tables at a time")
        return {
            kind: TableProfile(
                n_rows,
                {
                    name: _build_summary(n_rows, *stats)
                    for name, stats in zip(self.numeric, column_stats)
                },
            )
            for kind, n_rows, *column_stats in table_stats
        }

    def n_rows(self, kind: str) -> int:
        return self.profiles[kind].n_rows if kind in self.profiles else 0

    @property
    def most_rows(self) -> int:
        return max((profile.n_rows for profile in self.profiles.values()), default=0)

    def per_table(
        self, get_value: Callable[[TableProfile], object], data_type: str = "double"
    ) -> Column:
        """Return a column that looks up a value from the profile of each row's source table."""
        values_by_kind = {
            kind: get_value(profile) for kind, profile in self.profiles.items()
        }
        return collection_literal(values_by_kind, f"map<string,{data_type}>")[
            F.col(KIND)
        ]

    def mean(self, name: str) -> Column:
        return self.per_table(lambda profile: profile.columns[name].mean)

    @cached_property
    def filled(self) -> DataFrame:
        """The rows with missing values imputed: `MISSING_LABEL` if categorical, the per-table mean if numeric."""
        categorical_exprs = {
            name: coalesce(col(name).cast("string"), lit(MISSING_LABEL))
            for name in self.categorical
        }
        numeric_exprs = {
            name: coalesce(finite_or_null(col(name)), self.mean(name))
            for name in self.numeric
        }
        return self.rows.withColumns(categorical_exprs | numeric_exprs)


def _tag_with_kind(
    df: DataFrame, kind: Column, columns: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    value_exprs = (
        col(name) if name in categorical else _to_numeric(df, name).alias(name)
        for name in columns
    )
    return df.select(kind.alias(KIND), ROW_ID, *value_exprs)


def _to_numeric(df: DataFrame, name: str) -> Column:
    return (
        epoch_seconds(col(name))
        if isinstance(df.schema[name].dataType, TemporalType)
        else col(name)
    )


def _build_summary(
    n_rows: int,
    n_values: int,
    minimum: float,
    maximum: float,
    mean: float,
    variance: float,
) -> ColumnSummary:
    if minimum == maximum:
        # Floating-point error in the sum could otherwise give a constant column non-zero variance.
        mean, variance = minimum or 0.0, 0.0
    return ColumnSummary(
        n_values,
        minimum,
        maximum,
        mean,
        variance * n_values / (n_rows - 1) if n_rows > 1 else None,
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.where(F.col(KIND) == kind)


def run_name() -> Column:
    """Extract the trial run name from the ``kind`` column."""
    return substr(F.col(KIND), lit(len(RUN_PREFIX) + 1)).alias("run_name")


def pair_with_real_values(
    metrics_df: DataFrame, keys: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Pair each synthetic table's metric with the real table's value for the same keys.

    Expects one value per table and key. Returns rows (kind, keys..., real_value, fake_value).
    """
    real_value = F.max(when(F.col(KIND) == REAL, F.col(value_column))).over(
        Window.partitionBy(*keys)
    )
    paired_df = metrics_df.select(
        KIND,
        *keys,
        real_value.alias("real_value"),
        F.col(value_column).alias("fake_value"),
    )
    return paired_df.where(F.col(KIND) != REAL)
