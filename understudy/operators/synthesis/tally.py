"""Compute contingency tables for many column sets of a binned table in a single pass.

Marginals, candidate edge scores and conditional tables are all derived from these counts, so once
the domains are known, describing a table takes only one more scan. Only each task's partial counts
for non-empty cells are shuffled, never the source rows.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, count, get, lit, posexplode

from understudy.functions import measures
from understudy.functions.columns import col, collection_literal, integer_divide
from understudy.operators.entropy import ColumnSet, value_column_names
from understudy.session import materialise, single_task_if_small

# Threshold (rows * column sets) at which vectorised counting outweighs the cost of transferring rows to Python.
ARRAY_COUNTING = 5_000_000
BATCHES_PER_COUNT = 50
CELLS_PER_TASK = 1_000_000


def subsets_up_to(columns: Sequence[str], largest: int) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(1, largest + 1)
        for subset in combinations(columns, size)
    ]


@dataclass(frozen=True)
class Tally:
    """Contingency tables for multiple column sets, stored in ``counts`` as (set_id, cell, n).

    ``cell`` is a mixed-radix index whose digits are the bin indices of the set's columns.
    ``sizes`` maps each column to an exclusive upper bound on its bin indices.
    """

    sizes: Mapping[str, int]
    column_sets: Sequence[ColumnSet]
    n_rows: int
    counts: DataFrame

    @classmethod
    def of(
        cls,
        binned: DataFrame,
        sizes: Mapping[str, int],
        column_sets: Sequence[ColumnSet],
        n_rows: int,
    ) -> "Tally":
        names = list(
            dict.fromkeys(name for column_set in column_sets for name in column_set)
        )
        stride_terms = [
            list(
                zip(map(names.index, column_set), _strides(column_set, sizes).values())
            )
            for column_set in column_sets
        ]
        bins = binned.select(*map(col, names)).toDF(
            *(f"bin{index}" for index in range(len(names)))
        )
        cells = (
            _count_with_arrow(bins, stride_terms)
            if n_rows * len(stride_terms) >= ARRAY_COUNTING
            else _explode_cells(bins, stride_terms)
        )
        return cls(
            sizes,
            column_sets,
            n_rows,
            cells.groupBy("set_id", "cell").agg(F.sum("n").alias("n")),
        )

    def n_cells(self, column_sets: Sequence[ColumnSet]) -> int:
        return sum(
            math.prod(self.sizes[name] for name in column_set)
            for column_set in column_sets
        )

    def materialised(self) -> "Tally":
        return replace(self, counts=materialise(self.counts))

    def entropies(self) -> DataFrame:
        """Return (set_id, entropy, n_occupied) for each column set."""
        counts = single_task_if_small(
            self.counts, self.n_cells(self.column_sets)
        ).groupBy("set_id")
        return counts.agg(
            measures.entropy(F.col("n")).alias("entropy"),
            count("*").alias("n_occupied"),
        )

    def tables(
        self,
        requested_sets: Sequence[ColumnSet],
        domain_sizes: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Return (table_id, value0, value1, ..., n) for ``requested_sets``, with bins in the requested column order.

        If ``domain_sizes`` is given, return the full Cartesian product of those domains, including zero-count cells.
        """
        set_id_lookup = {
            frozenset(column_set): index
            for index, column_set in enumerate(self.column_sets)
        }
        set_ids = [
            set_id_lookup[frozenset(column_set)] for column_set in requested_sets
        ]
        table_id = (
            array_position(collection_literal(set_ids, "array<int>"), F.col("set_id"))
            - 1
        ).cast("int")
        nonempty_cells = self.counts.withColumn("table_id", table_id).where(
            "table_id >= 0"
        )
        tables = _decode_cell_indices(
            nonempty_cells,
            requested_sets,
            [self.column_sets[index] for index in set_ids],
            self.sizes,
        )
        if domain_sizes is None:
            return single_task_if_small(tables, self.n_cells(requested_sets))

        table_sizes = [
            math.prod(domain_sizes[name] for name in column_set)
            for column_set in requested_sets
        ]
        cell_indices = self.counts.sparkSession.range(
            max(table_sizes), numPartitions=sum(table_sizes) // CELLS_PER_TASK + 1
        )
        zero_counts = cell_indices.select(
            posexplode(collection_literal(table_sizes, "array<bigint>")).alias(
                "table_id", "length"
            ),
            F.col("id").alias("cell"),
            lit(0).alias("n"),
        )
        tables = tables.union(
            _decode_cell_indices(
                zero_counts.where("cell < length"),
                requested_sets,
                requested_sets,
                domain_sizes,
            )
        )
        cells = single_task_if_small(tables, self.n_cells(requested_sets)).groupBy(
            "table_id", *value_column_names(requested_sets)
        )
        return cells.agg(F.sum("n").alias("n"))


def _strides(members: ColumnSet, sizes: Mapping[str, int]) -> dict[str, int]:
    if math.prod(sizes[name] for name in members) >= 2**63:
        raise ValueError(
            f"the columns {', '.join(members)} have too many combinations to be modelled together"
        )
    return {
        name: math.prod(sizes[trailing_col] for trailing_col in members[index + 1 :])
        for index, name in enumerate(members)
    }


def _decode_cell_indices(
    cells: DataFrame,
    requested_sets: Sequence[ColumnSet],
    encoded_sets: Sequence[ColumnSet],
    sizes: Mapping[str, int],
) -> DataFrame:
    """Decode cell indices into bins. ``encoded_sets`` gives the digit order and ``requested_sets`` the output order."""
    strides = (_strides(column_set, sizes) for column_set in encoded_sets)
    layouts = [
        [[stride[name], sizes[name]] for name in column_set]
        for column_set, stride in zip(requested_sets, strides)
    ]
    layout = collection_literal(layouts, "array<array<array<bigint>>>")[
        F.col("table_id")
    ]
    bin_cols = (
        (integer_divide(F.col("cell"), get(layout, index)[0]) % get(layout, index)[1])
        .cast("int")
        .alias(value_col)
        for index, value_col in enumerate(value_column_names(layouts))
    )
    return cells.select("table_id", *bin_cols, "n")


def _explode_cells(
    bins: DataFrame, stride_terms: list[list[tuple[int, int]]]
) -> DataFrame:
    cell_exprs = ", ".join(
        " + ".join(f"bin{index} * {stride}L" for index, stride in set_terms)
        for set_terms in stride_terms
    )
    return bins.selectExpr(
        f"posexplode(array({cell_exprs})) AS (set_id, cell)", "1L AS n"
    )


def _count_with_arrow(
    bins: DataFrame, stride_terms: list[list[tuple[int, int]]]
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_COUNT):
            columns = [
                column.to_numpy().astype(np.int64)
                for column in pa.Table.from_batches(chunk).columns
            ]
            for set_id, set_terms in enumerate(stride_terms):
                cell_indices = sum(
                    columns[index] * stride for index, stride in set_terms
                )
                if cell_indices.max(initial=0) < 4 * len(cell_indices):
                    counts = np.bincount(cell_indices)
                    nonempty_cells = np.flatnonzero(counts)
                    counts = counts[counts > 0]
                else:
                    nonempty_cells, counts = np.unique(cell_indices, return_counts=True)
                yield pa.record_batch(
                    {
                        "set_id": np.full(len(counts), set_id, np.int32),
                        "cell": nonempty_cells,
                        "n": counts,
                    }
                )

    return bins.mapInArrow(count_partition, "set_id int, cell bigint, n bigint")
