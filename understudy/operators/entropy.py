"""Compute value counts and entropies for many column combinations in a single pass."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    collect_list,
    count,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from understudy.functions import measures
from understudy.functions.columns import col, collection_literal
from understudy.operators import codebooks
from understudy.operators.pair_counts import count_cells_by_size, column_pairs
from understudy.session import single_task_if_small, repartition_if_small

ColumnSet = Sequence[str]


def value_column_names(column_sets: Sequence[ColumnSet]) -> list[str]:
    """Return the names of the value columns produced by `explode_column_sets`."""
    return [f"value{index}" for index in range(max(map(len, column_sets)))]


def explode_column_sets(
    df: DataFrame,
    column_sets: Sequence[ColumnSet],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one (by..., set_id, value0, value1, ..., n) row per input row and column set.

    This works like GROUPING SETS for columns of the same type, but rows are only as wide as the
    largest set and the generated code does not grow with the number of sets. Smaller sets are
    padded with nulls.
    """
    names = list(
        dict.fromkeys(name for column_set in column_sets for name in column_set)
    )
    positions = collection_literal(
        [[names.index(name) for name in column_set] for column_set in column_sets],
        "array<array<int>>",
    )
    values_df = df.select(
        *by,
        array(*map(col, names)).alias("_values"),
        (F.col(weight) if weight else lit(1)).cast("bigint").alias("n"),
    )
    value_exprs = [
        get("_values", get("_positions", index)).alias(name)
        for index, name in enumerate(value_column_names(column_sets))
    ]
    return values_df.select(
        "*", posexplode(positions).alias("set_id", "_positions")
    ).select(*by, "set_id", *value_exprs, "n")


def encode_as_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode columns of any type as integers that are equal if and only if the original values are.

    Doubles are hashed, which is collision-free because xxhash64 is a bijection on 64-bit inputs. Strings
    and other non-integer types are label-encoded to avoid shuffling the full value once per column set.
    """
    dtypes = {name: df.schema[name].dataType for name in columns}
    float_columns = [
        name for name in columns if isinstance(dtypes[name], DoubleType | FloatType)
    ]
    codebook_columns = [
        name
        for name in columns
        if name not in float_columns and not isinstance(dtypes[name], IntegralType)
    ]
    encoded_df = codebooks.encode(
        repartition_if_small(df),
        codebooks.build_codebooks(df.select(*map(col, codebook_columns))),
    )
    hash_exprs = {
        name: when(col(name).isNotNull(), xxhash64(col(name).cast("double") + 0.0))
        for name in float_columns
    }
    return encoded_df.withColumns(hash_exprs)


def count_combinations(exploded_df: DataFrame) -> DataFrame:
    """Sum ``n`` over the output of `explode_column_sets`, grouping by all other columns."""
    return exploded_df.groupBy(
        *(name for name in exploded_df.columns if name != "n")
    ).agg(F.sum("n").alias("n"))


def entropies(
    df: DataFrame,
    column_sets: Sequence[ColumnSet],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return (by..., set_id, entropy) for each column set. Null counts as a distinct value."""
    counts_df = count_combinations(explode_column_sets(df, column_sets, by, weight))
    return counts_df.groupBy(*by, "set_id").agg(
        measures.entropy(F.col("n")).alias("entropy")
    )


def compute_pairwise_nmi(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the normalised mutual information of each ordered column pair as (by..., column_a, column_b, nmi).

    Each distinct value is treated as a category.
    """
    encoded_df = encode_as_integers(df.select(*by, *map(col, columns)), columns)
    n_rows, *cardinalities = encoded_df.agg(
        count("*"), *(approx_count_distinct(col(name), 0.2) for name in columns)
    ).first()
    columns_by_cardinality = [
        name for _, name in sorted(zip(cardinalities, columns), reverse=True)
    ]
    cell_sizes_df = count_cells_by_size(encoded_df, columns_by_cardinality, by, n_rows)
    entropies_df = cell_sizes_df.groupBy(*by, "set_id").agg(
        measures.entropy(F.col("n"), F.col("n_cells")).alias("entropy")
    )
    return nmi_from_entropies(
        entropies_df, column_pairs(columns_by_cardinality), columns, by
    )


def nmi_from_entropies(
    entropies_df: DataFrame,
    column_sets: Sequence[ColumnSet],
    columns: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Derive the `compute_pairwise_nmi` output from `entropies`. The sets must include every single column and pair."""
    set_ids = {
        frozenset(column_set): index for index, column_set in enumerate(column_sets)
    }
    pairs = [
        {
            "column_a": a,
            "column_b": b,
            "sets": [
                set_ids[frozenset(column_set)] for column_set in ([a], [b], [a, b])
            ],
        }
        for a, b in product(columns, repeat=2)
    ]
    entropy_terms = (F.col("by_set")[F.col("sets")[index]] for index in range(3))
    return (
        single_task_if_small(entropies_df, len(column_sets))
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(struct("set_id", "entropy"))).alias("by_set")
        )
        .select(
            "*",
            inline(
                collection_literal(
                    pairs,
                    "array<struct<column_a:string,column_b:string,sets:array<int>>>",
                )
            ),
        )
        .select(
            *by,
            "column_a",
            "column_b",
            measures.normalised_mutual_information(*entropy_terms).alias("nmi"),
        )
    )
