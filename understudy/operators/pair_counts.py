"""Count contingency table cells by size for every column pair, without shuffling the cells themselves.

With high-cardinality columns, nearly every row has its own cell in every column pair. Each row is therefore
shuffled once per column instead of once per pair, partitioned by the value of that *leading* column and carrying
the values of the later columns. All rows of a cell end up in the same task, which emits only cell sizes.

Skewed leading values that are too frequent for one task skip this shuffle and are counted with a regular groupBy.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, get, lit, pmod, posexplode, xxhash64

from understudy.functions.columns import col, collection_literal
from understudy.operators.joins import lookup_join, measure_bytes
from understudy.session import materialise

VALUES_PER_TASK = 1_000_000
COMMON_ROWS = 100_000
FREQUENT_VALUE_MIN_SAMPLE_COUNT = 50


def column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Pair each column with itself and every later column, in ``set_id`` order."""
    return list(combinations_with_replacement(columns, 2))


def count_cells_by_size(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], n_rows: int
) -> DataFrame:
    """Count the value pairs that occur ``n`` times in each of the `column_pairs`, as (by..., set_id, n, n_cells).

    Columns must hold integers; null is a distinct value. An ``n`` may have several rows, so sum their ``n_cells``.
    Put the highest-cardinality columns first to minimise the shuffle. ``n_rows`` only sets the number of tasks.
    """
    sample = _explode_by_leading_column(
        df.sample(min(1.0, FREQUENT_VALUE_MIN_SAMPLE_COUNT / COMMON_ROWS), seed=0),
        columns,
        by,
    )
    hot_keys = (
        sample.groupBy("_lead")
        .count()
        .where(F.col("count") >= FREQUENT_VALUE_MIN_SAMPLE_COUNT)
    )
    hot_keys, rows = materialise(hot_keys.select("_lead")), _explode_by_leading_column(
        df, columns, by
    )
    n_bytes = measure_bytes(hot_keys)
    n_tasks = math.ceil(max(n_rows, 1) * len(column_pairs(columns)) / VALUES_PER_TASK)
    if not n_bytes:
        return _count_with_arrow(rows, by, n_tasks)
    rare, frequent = (
        lookup_join(rows, hot_keys, ["_lead"], how, table_bytes=n_bytes)
        for how in ("left_anti", "left_semi")
    )
    return _count_with_arrow(rare, by, n_tasks).unionByName(
        _count_with_group_by(frequent, by)
    )


def _explode_by_leading_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Emit one row per row and column: its self-pair ``set_id``, the ``_values`` from it on, and its value's hash."""
    self_pair_ids = collection_literal(
        [i for i, (a, b) in enumerate(column_pairs(columns)) if a == b], "array<int>"
    )
    rows = df.select(
        *by, array(*(col(name).cast("bigint") for name in columns)).alias("_all")
    )
    return rows.select("*", posexplode(self_pair_ids).alias("_at", "set_id")).select(
        *by,
        "set_id",
        F.slice("_all", F.col("_at") + 1, len(columns)).alias("_values"),
        xxhash64(*by, "_at", get("_all", "_at")).alias("_lead"),
    )


def _count_with_arrow(rows: DataFrame, by: Sequence[str], n_tasks: int) -> DataFrame:
    keys = [*by, "set_id"]

    def count_cells(bucket: pa.Table) -> pa.Table:
        indexed = bucket.select(keys).append_column(
            "_row", pa.array(np.arange(len(bucket)))
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
        values = bucket["_values"].combine_chunks()
        results = []
        for group, (first_set_id, row_indices) in enumerate(
            zip(groups["set_id"].to_pylist(), groups["_row_list"])
        ):
            group_values = values.take(row_indices.values)
            columns = (
                pc.list_element(group_values, i) for i in range(len(group_values[0]))
            )
            codes = [
                column.dictionary_encode("encode").indices.to_numpy().astype(np.int64)
                for column in columns
            ]
            for set_id, other_codes in enumerate(codes, first_set_id):
                size_counts = np.unique_counts(
                    np.unique_counts(codes[0] << 32 | other_codes).counts
                )
                results.append(
                    np.stack(np.broadcast_arrays(group, set_id, *size_counts))
                )
        group, set_id, n, n_cells = np.hstack(results)
        count_columns = {"set_id": set_id.astype(np.int32), "n": n, "n_cells": n_cells}
        return pa.table({name: groups[name].take(group) for name in by} | count_columns)

    types = dict(rows.dtypes)
    schema = ", ".join(
        [*(f"`{name}` {types[name]}" for name in keys), "n bigint", "n_cells bigint"]
    )
    bucketed = rows.select(pmod("_lead", lit(n_tasks)).alias("_task"), *keys, "_values")
    return bucketed.groupBy("_task").applyInArrow(count_cells, schema)


def _count_with_group_by(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    pair = F.col("_values")[0].alias("_one"), posexplode("_values").alias(
        "_at", "_other"
    )
    cells = rows.select(*by, "set_id", *pair).withColumn(
        "set_id", F.col("set_id") + F.col("_at")
    )
    counts = cells.groupBy(*by, "set_id", "_one", "_other").agg(count("*").alias("n"))
    return counts.groupBy(*by, "set_id", "n").agg(count("*").alias("n_cells"))
