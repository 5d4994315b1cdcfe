"""Distributed k-nearest-neighbour join.

The feature space is partitioned into cells with roughly equal target counts. Each query first searches
one nearby cell to get an upper bound on its distance. It then searches only the other cells whose
bounding box is within that distance; most queries need at most one. The result is exact, and the cost
is linear rather than quadratic in the row count. High-cardinality label columns are first converted to
joins by `shared_labels`.

Three measures bound the size of each task. Targets with identical coordinates are limited to the first
``k``, since the rest can never be selected. A cell with too many targets is spatially partitioned into
`shards`, and only those within the search radius are searched. A cell with too many queries is salted:
its targets are replicated for each salt (the ``lane`` column), and its queries are distributed across the salts.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from understudy.functions import draws
from understudy.functions.columns import col, collection_literal
from understudy.operators.neighbours import boxes
from understudy.operators.neighbours.boxes import (
    GROUP_SEPARATION,
    BoxTree,
    Cell,
    CellSearch,
)
from understudy.operators.neighbours.shards import Shards
from understudy.operators.neighbours.shared_labels import GROUP, assign_label_groups
from understudy.schema import ROW_ID
from understudy.session import run_in_parallel, materialise

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(boxes)

# A Python worker holds a whole cell, one salt's queries and their matches at once, so the maxima bound its memory.
MIN_CELL_TARGETS = 16_000
MAX_CELL_TARGETS = 80_000
SAMPLES_PER_CELL = 32
MAX_SAMPLE = 1_000_000
SHARD_TARGETS = 1_000_000
MIN_LANE_QUERIES = 20_000
MAX_LANE_QUERIES = 125_000
CELLS_PER_PARTITION = 4

NEIGHBOUR_ID = "neighbour_id"


@dataclass(frozen=True)
class FeatureSpace:
    """The non-null columns that form a row's feature vector.

    ``numbers`` are numeric coordinates. ``labels`` hold a category's one-hot index, or -1 for none.
    ``wide`` lists the high-cardinality label columns; each can double the cost.
    """

    numbers: Sequence[str]
    labels: Sequence[str] = ()
    wide: Sequence[str] = ()

    @property
    def axes(self) -> list[str]:
        return [f"_x{index}" for index in range(len(self.numbers) + len(self.labels))]

    def points(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        values = (
            col(name).cast("double").alias(axis)
            for name, axis in zip([*self.numbers, *self.labels], self.axes)
        )
        return df.select(ROW_ID, *values, *carry)


def nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    space: FeatureSpace,
    k: int = 1,
    carry: Sequence[str] = (),
    slack: float = 0.0,
    n_targets: int | None = None,
) -> DataFrame:
    """Return the ``k`` nearest targets of each query as rows of (id, neighbour_id, distance, carry...).

    Ties are broken by the smaller id. ``carry`` lists target columns to include in the output.
    A positive ``slack``, such as 0.05, lets the search stop early and bounds the relative error
    of each returned distance.
    """
    spark = queries.sparkSession
    target_cols = [NEIGHBOUR_ID, *carry]
    if space.wide:
        queries, targets = assign_label_groups(queries, targets, space.wide)
        space, n_targets = replace(space, numbers=[GROUP, *space.numbers]), None
    queries, targets = space.points(queries), space.points(
        targets, carry
    ).withColumnRenamed(ROW_ID, NEIGHBOUR_ID)
    sample = _sample(
        targets, space, targets.count() if n_targets is None else n_targets
    )
    tree = BoxTree.around(sample, len(space.numbers), SAMPLES_PER_CELL)
    sample_tree_bc = spark.sparkContext.broadcast(vars(tree))

    def index_targets() -> _CellIndex:
        cell = _assign_cell(BoxTree.leaf_of, sample_tree_bc, space)
        return _build_cell_index(
            materialise(
                _limit_duplicate_targets(targets, space, k).withColumn("cell", cell)
            ),
            tree,
            space,
        )

    def assign_initial_cells(tree_bc: Broadcast = sample_tree_bc) -> DataFrame:
        cell = _assign_cell(BoxTree.nearby_leaf, tree_bc, space)
        return materialise(queries.withColumns({"cell": cell, "limit": lit(math.inf)}))

    cells, assigned_queries = run_in_parallel(
        spark, index_targets, assign_initial_cells
    )
    if cells.shards.regions is not None:
        # Reassign with the refitted tree: the sample's boxes misroute a few queries, and each would search many shards.
        assigned_queries = assign_initial_cells(
            spark.sparkContext.broadcast(vars(cells.tree))
        )
    first_pass = _Visits.of(cells.shards.holding(assigned_queries))
    task = CellSearch(
        space.axes,
        len(space.numbers),
        [ROW_ID],
        target_cols,
        k,
        shrink=(1 + slack) ** -2,
    )
    sample_cell = Cell(sample, len(space.numbers)).plain() if len(sample) else None
    index_bc = spark.sparkContext.broadcast(
        {"tree": vars(cells.tree), "sample": sample_cell}
    )
    initial_matches = materialise(
        _meet(
            first_pass,
            cells,
            replace(task, kept=[ROW_ID, *space.axes, "cell", "shard"], atlas=index_bc),
        )
    )
    shard_key = struct("cell", "shard")
    candidates = initial_matches.select(
        ROW_ID, *space.axes, "limit", "reach", shard_key.alias("home")
    )
    candidates = cells.shards.within_limit(
        candidates.withColumn("cell", explode("reach")).drop("reach")
    )
    second_pass = _Visits.of(candidates.where(shard_key != F.col("home")).drop("home"))

    matches = initial_matches.select(ROW_ID, *target_cols, "squared")
    if second_pass.busiest_shard:
        matches = matches.union(_meet(second_pass, cells, task))
    if space.wide:
        same_group_matches = matches.where(F.col("squared") < GROUP_SEPARATION**2)
        matches = same_group_matches.groupBy(ROW_ID, *target_cols).agg(
            F.min("squared").alias("squared")
        )
    if second_pass.busiest_shard or space.wide:
        rank = row_number().over(
            Window.partitionBy(ROW_ID).orderBy("squared", NEIGHBOUR_ID)
        )
        matches = matches.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return matches.select(
        ROW_ID, NEIGHBOUR_ID, sqrt("squared").alias("distance"), *carry
    )


@dataclass(frozen=True)
class _CellIndex:
    """Targets with ``cell`` and ``shard`` assigned, the tree of cell bounding boxes, and each cell's shards."""

    targets: DataFrame
    tree: BoxTree
    shards: Shards
    n_shards: list[int]


@dataclass(frozen=True)
class _Visits:
    """Query assignments (id, axes..., cell, shard, limit) and each searched cell's maximum query count per shard."""

    rows: DataFrame
    busiest_shard: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame) -> "_Visits":
        return cls(
            rows,
            dict(
                rows.groupBy("cell", "shard")
                .count()
                .groupBy("cell")
                .max("count")
                .collect()
            ),
        )


def _sample(targets: DataFrame, space: FeatureSpace, n_targets: int) -> np.ndarray:
    """Sample up to about a million distinct targets to partition the space. This affects performance, not results."""
    cores = targets.sparkSession.sparkContext.defaultParallelism
    targets_per_cell = min(
        max(n_targets / (4 * cores), MIN_CELL_TARGETS), MAX_CELL_TARGETS
    )
    fraction = min(SAMPLES_PER_CELL / targets_per_cell, MAX_SAMPLE / max(n_targets, 1))
    sample = (
        targets.select(*space.axes)
        .where(draws.uniform(0, "cells", *map(F.col, space.axes)) < fraction)
        .distinct()
    )
    return np.column_stack(sample.toArrow().columns)


def _limit_duplicate_targets(
    targets: DataFrame, space: FeatureSpace, k: int
) -> DataFrame:
    """Keep the ``k`` lowest-id targets per distinct point. Both branches reduce duplicates before the shuffle."""
    if k == 1 and targets.columns == [NEIGHBOUR_ID, *space.axes]:
        return targets.groupBy(*space.axes).agg(F.min(NEIGHBOUR_ID).alias(NEIGHBOUR_ID))
    duplicate_rank = row_number().over(
        Window.partitionBy(*space.axes).orderBy(NEIGHBOUR_ID)
    )
    return (
        targets.withColumn("_copy", duplicate_rank)
        .where(F.col("_copy") <= k)
        .drop("_copy")
    )


def _assign_cell(
    find_leaf: Callable[[BoxTree, np.ndarray], np.ndarray],
    tree: Broadcast,
    space: FeatureSpace,
) -> Column:
    @arrow_udf("int")
    def find_cell(*axes: pa.Array) -> pa.Array:
        return pa.array(
            find_leaf(BoxTree(**tree.value), np.column_stack(axes)), pa.int32()
        )

    return find_cell(*space.axes)


def _build_cell_index(
    targets: DataFrame, tree: BoxTree, space: FeatureSpace
) -> _CellIndex:
    """Refit the tree's bounding boxes to all targets, not just the sample, and shard oversized cells."""

    def label_bit(axis: str) -> Column:
        return expr(
            f"shiftleft(1L, if({axis} < 0, 0, 1 + int({axis} % {boxes.LABEL_BITS})))"
        )

    label_axes = space.axes[len(space.numbers) :]
    bound_aggs = (
        map(F.min, space.axes),
        map(F.max, space.axes),
        (bit_or(label_bit(axis)) for axis in label_axes),
    )
    stats = (
        targets.groupBy("cell")
        .agg(F.count("*"), *(array(*aggs) for aggs in bound_aggs))
        .collect()
    )
    cells, counts = (
        np.array([row[index] for row in stats], np.int64) for index in (0, 1)
    )
    low, high = (
        np.reshape([row[index] for row in stats], (len(stats), len(space.axes)))
        for index in (2, 3)
    )
    label_masks = np.array([row[4] for row in stats], np.int64).reshape(
        len(stats), len(label_axes)
    )
    tree = tree.enclosing(cells, low, high, label_masks)
    shards = _shard_oversized_cells(
        targets, tree, cells[counts > SHARD_TARGETS].tolist(), space
    )
    shard_counts = {**dict.fromkeys(cells.tolist(), 1), **shards.counts()}
    n_shards = [shard_counts.get(cell, 0) for cell in range(len(tree.left))]
    return _CellIndex(shards.holding(targets), tree, shards, n_shards)


def _shard_oversized_cells(
    targets: DataFrame, tree: BoxTree, oversized: list[int], space: FeatureSpace
) -> Shards:
    """Split oversized cells into shards of about half a task's capacity, leaving headroom for sampling error."""
    if not oversized:
        return Shards(space.axes, len(space.numbers))
    is_sampled = (
        draws.uniform(0, "shards", *map(F.col, space.axes))
        < 2 * SAMPLES_PER_CELL / SHARD_TARGETS
    )
    sample = targets.where(F.col("cell").isin(oversized) & is_sampled)
    return Shards.around(sample, tree, space.axes, SAMPLES_PER_CELL)


def _meet(visits: _Visits, cells: _CellIndex, task: CellSearch) -> DataFrame:
    """Cogroup queries and targets by cell, shard and salt, and find each query's nearest targets in its group."""
    cores = visits.rows.sparkSession.sparkContext.defaultParallelism
    rows_per_salt = min(
        max(sum(visits.busiest_shard.values()) / (2 * cores), MIN_LANE_QUERIES),
        MAX_LANE_QUERIES,
    )
    n_salts = [
        math.ceil(visits.busiest_shard.get(cell, 0) / rows_per_salt)
        for cell in range(len(cells.n_shards))
    ]
    *task_offsets, n_tasks = accumulate(map(mul, n_salts, cells.n_shards), initial=0)
    n_partitions = max(min(n_tasks, cores), n_tasks // CELLS_PER_PARTITION, 1)
    task_id = (
        _lookup_by_cell(task_offsets)
        + F.col("shard") * _lookup_by_cell(n_salts)
        + F.col("lane")
    )

    def group_by_task(rows: DataFrame, salt: Column) -> GroupedData:
        keyed_df = rows.withColumn("lane", salt).withColumn("task", task_id)
        return keyed_df.repartitionById(n_partitions, "task").groupBy("task")

    query_groups = group_by_task(
        visits.rows, pmod(F.hash(ROW_ID), _lookup_by_cell(n_salts))
    )
    target_groups = group_by_task(
        cells.targets, explode(_index_range(_lookup_by_cell(n_salts)))
    )
    dtypes = dict(visits.rows.dtypes + cells.targets.dtypes)
    schema = ", ".join(
        [
            *(f"`{name}` {dtypes[name]}" for name in [*task.kept, *task.brought]),
            task.added_columns,
        ]
    )
    return query_groups.cogroup(target_groups).applyInArrow(
        lambda left, right: task.run(left, right), schema
    )


def _lookup_by_cell(values: list[int]) -> Column:
    return collection_literal(values, "array<int>")[F.col("cell")]


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1))
