"""Compute global row numbers, running totals and percentiles without a single-partition sort.

Rows are range-partitioned and sorted within partitions, and each partition is then offset by the
size of the preceding ones. Spark resamples the range boundaries on every execution, so the
partitions are materialised before anything is derived from them.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from understudy.functions.columns import collection_literal
from understudy.operators.joins import lookup_join
from understudy.session import materialise

# Groups known to have at most this many rows can be sorted in a single task.
WINDOW_ROWS = 500_000

SKETCH_ACCURACY = 2_000
BRACKET_MARGIN = 4 / SKETCH_ACCURACY


def number_rows(
    df: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with consecutive 0-based row numbers, and its row count. ``order`` must be a unique key."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialise(
        ranged.withColumns(
            {"_slice": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        ranged.groupBy("_slice").agg(F.min(name), count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=0))
    offset_by_partition = {
        index: start - min_id
        for (index, min_id, _), start in zip(partition_stats, starts)
    }
    offsets = [
        offset_by_partition.get(index, 0)
        for index in range(max(offset_by_partition, default=0) + 1)
    ]
    row_number = col(name) + collection_literal(offsets, "array<bigint>")[col("_slice")]
    return ranged.withColumn(name, row_number).drop("_slice"), starts[-1]


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weight: str,
    most_rows: int | None = None,
) -> DataFrame:
    """Add per-group ``step`` (1-based row number), ``before`` (sum of preceding weights), ``n_steps`` and ``total``.

    ``order`` must be unique within each group, as it is after counting by value. Groups are
    range-partitioned unless ``most_rows``, an upper bound on group size, shows that each fits in one task.
    """

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            name
        )

    def build_running_columns(window: WindowSpec) -> dict[str, Column]:
        window = window.orderBy(*order)
        return {
            "step": F.row_number().over(window).cast("bigint"),
            "before": sum_preceding(weight, window),
        }

    group_window = Window.partitionBy(*by)
    if most_rows is not None and most_rows <= WINDOW_ROWS:
        group_totals = {
            "n_steps": count("*").over(group_window),
            "total": F.sum(weight).over(group_window),
        }
        return df.withColumns(build_running_columns(group_window) | group_totals)

    ranged = materialise(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    partition_totals = ranged.groupBy("_slice", *by).agg(
        count("*").alias("_rows"), F.sum(weight).alias("_weight")
    )
    offsets = partition_totals.select(
        "_slice",
        *by,
        *(
            sum_preceding(name, group_window.orderBy("_slice")).alias(name)
            for name in ("_rows", "_weight")
        ),
        F.sum("_rows").over(group_window).alias("n_steps"),
        F.sum("_weight").over(group_window).alias("total"),
    )
    partitioned = ranged.repartitionById(
        max(ranged.select().rdd.getNumPartitions(), 1), "_slice"
    )
    return (
        lookup_join(
            partitioned.withColumns(
                build_running_columns(Window.partitionBy("_slice", *by))
            ),
            offsets,
            ["_slice", *by],
            "inner",
        )
        .withColumns(
            {
                "step": col("step") + col("_rows"),
                "before": col("before") + col("_weight"),
            }
        )
        .drop("_slice", "_rows", "_weight")
    )


def percentile(fraction: float) -> Column:
    """Build an aggregate for the exact, interpolated percentile of (value, n) rows from `with_running_totals`."""

    def value_at(rank: Column) -> Column:
        return F.max(when(col("before") <= rank, col("value").cast("double")))

    position = (col("total") - 1) * fraction
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def percentiles(
    cells: DataFrame, by: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles of the double ``value`` column for a few groups, such as one per table column.

    A quantile sketch with a guaranteed rank error first brackets each percentile. Values outside all
    brackets are then clamped to a bracket boundary. This preserves their order relative to the values
    inside, and leaves only about 0.5% of the values per percentile to be shuffled.
    """
    cells = cells.where(col("value").isNotNull())
    bound_fractions = [
        min(max(fraction + sign * BRACKET_MARGIN, 0.0), 1.0)
        for fraction in sorted(fractions.values())
        for sign in (-1, 1)
    ]
    sketches = (
        cells.groupBy(*by)
        .agg(percentile_approx("value", bound_fractions, SKETCH_ACCURACY), count("*"))
        .collect()
    )
    brackets, max_group_size = {}, 0
    for *group_key, bounds, n_values in sketches:
        # Small groups are not clamped because their margin is less than one value.
        if n_values >= SKETCH_ACCURACY:
            _nest_mapping(brackets, group_key[:-1])[group_key[-1]] = bounds
            n_values = int(
                len(bound_fractions)
                * (2 + n_values * (BRACKET_MARGIN + 1 / SKETCH_ACCURACY))
            )
        max_group_size = max(max_group_size, n_values)

    value = col("value")
    bounds = collection_literal(
        brackets, "map<string," * len(by) + "array<double>" + ">" * len(by)
    )
    for name in by:
        bounds = bounds[col(name)]
    clamped = least(greatest(value, bounds[0]), bounds[1])
    for i in range(2, len(bound_fractions), 2):
        clamped = when(value >= bounds[i], least(value, bounds[i + 1])).otherwise(
            clamped
        )
    counts = cells.groupBy(*by, clamped.alias("value")).agg(count("*").alias("n"))
    ranked = with_running_totals(counts, by, ["value"], "n", max_group_size)
    return ranked.groupBy(*by).agg(
        *(percentile(fraction).alias(name) for name, fraction in fractions.items())
    )


def _nest_mapping(mapping: dict, keys: Sequence[str]) -> dict:
    for key in keys:
        mapping = mapping.setdefault(key, {})
    return mapping
