"""Split cells with too many targets for one task into spatial partitions called *shards*.

The number of cells is bounded because every task holds all their bounding boxes. The number of shards is not: each
oversized cell is split within a task using its own sample, and the shard bounds stay in a DataFrame for joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, when

from understudy.functions.columns import col
from understudy.operators.joins import lookup_join, measure_bytes
from understudy.operators.neighbours.boxes import BoxTree
from understudy.session import materialise

# Spark and NumPy sum squares in different orders; the rounding error must not exclude a target exactly at the limit.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shards:
    """Shard bounds of the split cells, stored in ``regions`` (cell, shard, bounds...). Unsplit cells have only shard 0.

    On each axis a shard covers the interval (``above``, ``upto``], so a cell's shards together cover the whole
    space. Its targets lie in [``low``, ``high``], the intersection of that interval with the cell's bounding box.
    """

    axes: Sequence[str]
    n_numbers: int
    regions: DataFrame | None = None
    n_bytes: int = 0

    @classmethod
    def around(
        cls, sample: DataFrame, cells: BoxTree, axes: Sequence[str], max_per_shard: int
    ) -> "Shards":
        """Split each cell in ``sample`` until every shard has at most ``max_per_shard`` distinct sampled targets."""
        bound_columns = [
            f"{axis}_{suffix}"
            for suffix in ("above", "upto", "low", "high")
            for axis in axes
        ]

        def split_cell(points: pa.Table) -> pa.Table:
            tree = BoxTree.around(
                np.column_stack(points.select(axes).columns),
                cells.n_numbers,
                max_per_shard,
            )
            cell, (above, upto) = points["cell"][0].as_py(), tree.regions()
            low = np.maximum(np.nextafter(above, np.inf), cells.low[cell])
            high = np.minimum(upto, cells.high[cell])
            bounds = np.hstack([above, upto, low, high])
            ids = {
                "cell": pa.repeat(points["cell"][0], len(bounds)),
                "shard": np.arange(len(bounds), dtype=np.int32),
            }
            return pa.table(ids | dict(zip(bound_columns, bounds.T.copy())))

        schema = ", ".join(
            ["cell int", "shard int", *(f"{name} double" for name in bound_columns)]
        )
        regions = materialise(
            sample.select("cell", *axes)
            .groupBy("cell")
            .applyInArrow(split_cell, schema)
        )
        return cls(axes, cells.n_numbers, regions, measure_bytes(regions))

    def counts(self) -> Mapping[int, int]:
        """Return the number of shards in each split cell."""
        return (
            {}
            if self.regions is None
            else dict(self.regions.groupBy("cell").count().collect())
        )

    def holding(self, points: DataFrame) -> DataFrame:
        """Add a ``shard`` column identifying the shard that contains each point within its ``cell``."""
        return self._join(points, reduce(and_, map(_is_inside, self.axes)))

    def within_limit(self, points: DataFrame) -> DataFrame:
        """Return one row per point and ``shard`` of its ``cell`` within the squared distance ``limit``."""
        distances = [
            *map(_squared_gap, self.axes[: self.n_numbers]),
            *map(_label_gap, self.axes[self.n_numbers :]),
        ]
        return self._join(
            points, sum(distances) <= F.col("limit") * (1 + ROUNDING_TOLERANCE)
        )

    def _join(self, points: DataFrame, condition: Column) -> DataFrame:
        if self.regions is None:
            return points.withColumn("shard", lit(0))
        joined = lookup_join(
            points, self.regions, ["cell"], where=condition, table_bytes=self.n_bytes
        )
        return joined.select(
            *map(col, points.columns), coalesce("shard", lit(0)).alias("shard")
        )


def _is_inside(axis: str) -> Column:
    return (F.col(f"{axis}_above") < F.col(axis)) & (
        F.col(axis) <= F.col(f"{axis}_upto")
    )


def _squared_gap(axis: str) -> Column:
    distance = greatest(
        F.col(f"{axis}_low") - F.col(axis),
        F.col(axis) - F.col(f"{axis}_high"),
        lit(0.0),
    )
    return distance * distance


def _label_gap(axis: str) -> Column:
    """Return the minimum squared label distance: 0 in the shard's range, else 1 if either side may be missing, or 2."""
    label, low = F.col(axis), F.col(f"{axis}_low")
    return (
        when(label.between(low, F.col(f"{axis}_high")), 0.0)
        .when(least(label, low) <= -1, 1.0)
        .otherwise(2.0)
    )
