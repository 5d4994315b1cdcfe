"""Sample a bin for each row from a conditional probability table (child, parent_bins, child_bin, probability).

Uses inverse CDF sampling: a distribution's bins cover consecutive intervals of [0, 1), and each row gets the
bin whose interval contains its uniform random value. Small tables are inlined in the query plan and searched
without a join. Large tables stay distributed and are joined. Both strategies select the same bin for a row.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftleft,
)

from understudy.functions.columns import col, collection_literal
from understudy.operators.joins import lookup_join, measure_bytes
from understudy.operators.ordering import with_running_totals
from understudy.operators.synthesis.attributes import Domains
from understudy.session import materialise

INLINE_CELLS = 150_000
MAX_SLOTS = 2**20
WEIGHT_UNITS = 2.0**50


class BinDrawer:
    """Samples bins for the columns in ``parents_of``. Rows whose parent bins have no distribution get null."""

    def __init__(
        self,
        table: DataFrame,
        parents_of: Mapping[str, Sequence[str]],
        domains: Domains,
    ):
        self.table, self.parents_of = table, parents_of
        self.shapes = {
            child: [domains[name].n_bins + 1 for name in [*parents, child]]
            for child, parents in parents_of.items()
        }
        self.weights = {
            child: np.zeros(shape, np.int64)
            for child, shape in self.shapes.items()
            if math.prod(shape) <= INLINE_CELLS
        }
        inline_df = table.where(
            F.col("child").isin(list(self.weights)) & (_weight() > 0)
        )
        cells = inline_df.select(
            "child", array_append("parent_bins", F.col("child_bin")), _weight()
        ).toArrow()
        for child, weights in self.weights.items():
            _, bins, weight = cells.filter(pc.equal(cells["child"], child)).columns
            weights[*pc.list_flatten(bins).to_numpy().reshape(-1, weights.ndim).T] = (
                weight.to_numpy()
            )

    @classmethod
    def of_marginals(cls, marginals: DataFrame, domains: Domains) -> "BinDrawer":
        table = marginals.selectExpr(
            "column_name AS child",
            "CAST(array() AS array<int>) AS parent_bins",
            "bin AS child_bin",
            "probability",
        )
        return cls(table, dict.fromkeys(domains.names, ()), domains)

    def draw(
        self, rows: DataFrame, child: str, uniform: Column
    ) -> tuple[DataFrame, Column]:
        """Return ``rows`` with helper columns added, and an expression for the bin selected by ``uniform`` in [0, 1)."""
        return (self._searched if child in self.weights else self._joined)(
            rows, child, uniform
        )

    def _searched(
        self, rows: DataFrame, child: str, uniform: Column
    ) -> tuple[DataFrame, Column]:
        """Select the bin with an unrolled binary search, using one array lookup per bit of the bin index."""
        *parent_sizes, n_bins = self.shapes[child]
        n_bits = (n_bins - 1).bit_length()
        distributions = self.weights[child].reshape(-1, n_bins)
        has_weight = distributions.any(axis=1)
        dist_ids = np.where(has_weight, has_weight.cumsum() - 1, None)
        weights = np.pad(
            distributions[has_weight], [(0, 0), (0, (1 << n_bits) - n_bins)]
        )
        starts = (
            (weights.cumsum(axis=1) - weights) / weights.sum(axis=1, keepdims=True)
        ).ravel()

        flat_index = lit(0)
        for parent, size in zip(self.parents_of[child], parent_sizes):
            flat_index = flat_index * size + col(parent)
        names = f"_node{len(rows.columns)}", f"_chance{len(rows.columns)}"
        rows = rows.withColumns(
            dict(
                zip(
                    names,
                    [
                        collection_literal(dist_ids.tolist(), "array<int>")[flat_index],
                        uniform,
                    ],
                )
            )
        )
        node, uniform_col = map(col, names)
        left_node = shiftleft(node, 1)
        for bit in reversed(range(n_bits)):
            thresholds = collection_literal(
                starts[1 << bit :: 2 << bit].tolist(), "array<double>"
            )
            rows = rows.withColumn(
                names[0],
                left_node.bitwiseOR((thresholds[node] <= uniform_col).cast("int")),
            )
        return rows, node.bitwiseAND((1 << n_bits) - 1)

    def _joined(
        self, rows: DataFrame, child: str, uniform: Column
    ) -> tuple[DataFrame, Column]:
        """Select the bin with a bucketed range join, exploding each interval into the equal-width slots it overlaps.

        A distribution has one slot per bin (up to `MAX_SLOTS`), so the table at most doubles and the equi-join
        on slot matches about two candidate bins per row. Integer weights make each interval end exactly
        where the next begins, so no row is dropped or duplicated.
        """
        bin_column = f"_drawn{len(rows.columns)}"
        weights = self.table.where(F.col("child") == child).select(
            F.col("parent_bins").alias("_parents"),
            F.col("child_bin").alias(bin_column),
            _weight().alias("weight"),
        )
        bins = with_running_totals(
            weights.where("weight > 0"),
            ["_parents"],
            [bin_column],
            "weight",
            self.shapes[child][-1],
        )
        bins = materialise(bins.withColumn("_slots", least("n_steps", lit(MAX_SLOTS))))
        start = F.col("before") / F.col("total")
        end = (F.col("before") + F.col("weight")) / F.col("total")
        slot = explode(
            sequence(floor(start * F.col("_slots")), floor(end * F.col("_slots")))
        )
        intervals = bins.select(
            "_parents",
            slot.alias("_slot"),
            start.alias("_start"),
            end.alias("_end"),
            bin_column,
        )

        n_bytes = measure_bytes(bins)
        keyed = rows.withColumn(
            "_parents", array(*map(col, self.parents_of[child])).cast("array<int>")
        )
        keyed = lookup_join(
            keyed,
            bins.where("step = 1").select("_parents", "_slots"),
            ["_parents"],
            table_bytes=n_bytes,
        )
        keyed = keyed.withColumn("_slot", floor(uniform * F.col("_slots")))
        in_interval = (F.col("_start") <= uniform) & (uniform < F.col("_end"))
        joined = lookup_join(
            keyed,
            intervals,
            ["_parents", "_slot"],
            where=in_interval,
            table_bytes=2 * n_bytes,
        )
        return joined.drop("_parents", "_slots", "_slot", "_start", "_end"), F.col(
            bin_column
        )


def _weight() -> Column:
    return (F.col("probability") * WEIGHT_UNITS).cast("bigint")
