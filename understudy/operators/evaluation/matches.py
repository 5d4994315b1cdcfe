"""Find rows that match exactly on all data columns, within a table or across two tables.

Values are compared directly, never by hash: null equals null and NaN equals NaN. Duplicate rows
are aggregated before every shuffle, so a heavily duplicated row does not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when

from understudy.functions.columns import col
from understudy.operators.evaluation.comparison import KIND, REAL, Comparison
from understudy.operators.joins import lookup_join, filter_by_keys
from understudy.operators.reshape import melt, union_all
from understudy.schema import ROW_ID


def find_duplicate_rows(comparison: Comparison) -> DataFrame:
    """Return every row duplicated within its own table, with its number of occurrences as ``group_size``."""
    keys = [KIND, *comparison.columns]
    counts_df = comparison.rows.groupBy(*map(col, keys)).agg(
        count("*").alias("group_size")
    )
    return lookup_join(
        comparison.rows, counts_df.where(F.col("group_size") > 1), keys, "inner"
    )


def find_shared_values(
    df: DataFrame, real_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct values of ``columns`` present in both tables, with ``real_matches`` and ``first_real_id``."""
    key_columns = list(map(col, columns))
    combined_df = union_all(
        [
            real_df.select(*key_columns, F.col(ROW_ID).alias("_real_id")),
            df.select(*key_columns, lit(None).alias("_real_id")),
        ]
    )
    counts_df = combined_df.groupBy(*key_columns).agg(
        count("_real_id").alias("real_matches"),
        F.min("_real_id").alias("first_real_id"),
        count("*").alias("_rows"),
    )
    return counts_df.where(F.col("real_matches").between(1, F.col("_rows") - 1)).drop(
        "_rows"
    )


def find_copied_rows(
    df: DataFrame, real_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that match a real row on all ``columns``, with ``real_matches`` and ``first_real_id``."""
    return lookup_join(df, find_shared_values(df, real_df, columns), columns, "inner")


def with_real_matches(
    small_df: DataFrame, real_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``real_matches`` (null if unmatched) to a DataFrame much smaller than the real table, such as a batch.

    The real table is only scanned for matching keys, whereas `find_copied_rows` would shuffle it.
    """
    key_columns = list(map(col, columns))
    matched_df = filter_by_keys(
        real_df.select(*key_columns), small_df.select(*key_columns).distinct()
    )
    return lookup_join(
        small_df,
        matched_df.groupBy(*key_columns).agg(count("*").alias("real_matches")),
        columns,
    )


def match_counts(comparison: Comparison) -> DataFrame:
    """Return one row (kind, n_rows, duplicates, shared) per non-empty table.

    ``duplicates`` counts rows that match another row in the same table. ``shared`` counts a synthetic
    table's copies of real rows and, for the real table, the rows copied by any synthetic table.
    """
    count_columns = {
        kind: f"_rows{index}"
        for index, kind in enumerate(dict.fromkeys([REAL, *comparison.profiles]))
    }
    counts_df = comparison.rows.groupBy(*map(col, comparison.columns)).agg(
        count("*").alias("_rows"),
        *(
            count_if(F.col(KIND) == kind).alias(name)
            for kind, name in count_columns.items()
        ),
    )
    is_shared = F.col(count_columns[REAL]).between(1, F.col("_rows") - 1)
    groups_df = melt(
        counts_df.withColumn("_shared", is_shared),
        {kind: F.col(name) for kind, name in count_columns.items()},
        ["_shared"],
    )
    group_size = F.col("value")
    return (
        groups_df.where(group_size > 0)
        .groupBy(F.col("column_name").alias(KIND))
        .agg(
            F.sum(group_size).alias("n_rows"),
            F.sum(when(group_size > 1, group_size).otherwise(0)).alias("duplicates"),
            F.sum(when(F.col("_shared"), group_size).otherwise(0)).alias("shared"),
        )
    )
