"""Reshaping helpers for processing all columns of a table in a single pass."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from understudy.functions.columns import col
from understudy.session import single_task_if_small


def melt(
    df: DataFrame, expressions: Mapping[str, Column], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one (id_columns..., column_name, value) row per input row and named expression."""
    wide = df.select(
        *id_columns, *(expr.alias(name) for name, expr in expressions.items())
    )
    return wide.unpivot(
        list(id_columns), [col(name) for name in expressions], "column_name", "value"
    )


def summarise_columns(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one (by..., column_name, aggregates...) row per group and column from a single wide aggregation."""
    structs = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregates.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*structs).alias("_summaries"))
        .select(*by, inline("_summaries"))
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    Spark fuses adjacent projections into one Java method. The JVM does not JIT-compile methods
    larger than 8,000 bytes, so they run several times slower.
    """
    return df.coalesce(2**31 - 1)


def with_columns_in_batches(
    df: DataFrame, columns: Mapping[str, Column], batch_size: int
) -> DataFrame:
    """Apply ``withColumns`` to many large expressions in batches. None may read a column that another replaces."""
    for batch in batched(columns.items(), batch_size):
        df = break_codegen_stage(df).withColumns(dict(batch))
    return df


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def merge_rows(
    dfs: Iterable[DataFrame], by: Sequence[str] = (), most_rows: int | None = None
) -> DataFrame:
    """Merge DataFrames that each supply some columns into one row per key, like a full outer join in one shuffle."""
    unioned = union_all(dfs, fill_missing=True)
    unioned = unioned if most_rows is None else single_task_if_small(unioned, most_rows)
    return unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in by)
    )
