"""Per-column correlation between the sorted values of a real table and a synthetic table.

Position ``i`` of the longer column, of length L, is paired with position ``i * S // L`` of the shorter,
of length S. Sorted columns are run-length encoded, so individual pairs are never materialised:
pair counts are derived from the overlap between the runs of the two sides.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from understudy.functions import measures
from understudy.functions.columns import collection_literal, integer_divide
from understudy.operators import entropy
from understudy.operators.evaluation.associations import cramers_v_from_counts
from understudy.operators.evaluation.comparison import KIND, REAL, Comparison
from understudy.operators.evaluation.distributions import sorted_runs
from understudy.operators.reshape import union_all
from understudy.session import run_in_parallel, single_task_if_small

POSITIONS_PER_BLOCK = 250_000
MAX_BLOCKS = 100_000
LABEL_MEASURES = ("theils_u", "cramers_v")
COLUMN_KEY = [KIND, "column_name"]


def column_correlations(
    comparison: Comparison, label_measure: str = "theils_u"
) -> DataFrame:
    """Return rows (kind, column_name, measure, correlation, mean_correlation) for each synthetic table."""
    if label_measure not in LABEL_MEASURES:
        raise ValueError(
            f"unknown measure {label_measure!r}; choose from {', '.join(LABEL_MEASURES)}"
        )

    def score_columns(measure: str, columns: list[str]) -> DataFrame:
        scorers = {
            "pearson": partial(_pearson, comparison),
            "theils_u": _theils_u,
            "cramers_v": _cramers_v,
        }
        scores = scorers[measure](sorted_pairs(comparison, columns))
        return scores.select(*COLUMN_KEY, lit(measure).alias("measure"), "correlation")

    max_rows = len(comparison.profiles) * len(comparison.columns)
    groups = ("pearson", comparison.numeric), (label_measure, comparison.categorical)
    results = run_in_parallel(
        comparison.spark,
        *(partial(score_columns, name, columns) for name, columns in groups if columns),
    )
    correlations = single_task_if_small(union_all(results), max_rows)
    return correlations.withColumn(
        "mean_correlation", avg("correlation").over(Window.partitionBy(KIND))
    )


def sorted_pairs(comparison: Comparison, columns: list[str]) -> DataFrame:
    """Return rows (kind, column_name, real, fake, n), where ``n`` counts the positions with that value pair.

    The runs of both sides are rescaled to the longer side's length and partitioned into blocks. Within
    a block, each run start opens an interval over which both values are constant.
    """
    block_size = max(POSITIONS_PER_BLOCK, math.ceil(comparison.most_rows / MAX_BLOCKS))
    is_real = col(KIND) == REAL
    synthetic_kinds = collection_literal(
        [kind for kind in comparison.profiles if kind != REAL], "array<string>"
    )
    runs = sorted_runs(comparison, columns).select(
        explode(when(is_real, synthetic_kinds).otherwise(array(KIND))).alias(KIND),
        "column_name",
        when(is_real, col("value")).alias("real"),
        when(~is_real, col("value")).alias("fake"),
        "before",
        "n",
        comparison.per_table(lambda profile: profile.n_rows, "bigint").alias(
            "own_length"
        ),
    )

    length = comparison.per_table(
        lambda profile: max(profile.n_rows, comparison.n_rows(REAL)), "bigint"
    )
    position_type = "bigint" if comparison.most_rows < 2**31 else "decimal(19,0)"

    def rescale_position(position: Column) -> Column:
        return integer_divide(
            position.cast(position_type) * length + col("own_length") - 1,
            col("own_length"),
        )

    start = rescale_position(col("before"))
    end = rescale_position(col("before") + col("n"))
    blocks = sequence(
        *(integer_divide(position, lit(block_size)) for position in (start, end - 1))
    )
    segments = runs.select(
        *COLUMN_KEY,
        "real",
        "fake",
        start.alias("start"),
        explode(blocks).alias("block"),
    )
    segments = segments.withColumn(
        "start", greatest("start", col("block") * block_size)
    )

    block_window = Window.partitionBy(*COLUMN_KEY, "block").orderBy("start")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    next_start = coalesce(
        lead("start").over(block_window), least((col("block") + 1) * block_size, length)
    )
    filled_values = (
        last(side, ignorenulls=True).over(running_window).alias(side)
        for side in ("real", "fake")
    )
    return segments.select(
        *COLUMN_KEY, *filled_values, (next_start - col("start")).alias("n")
    ).where(col("n") > 0)


def _pearson(comparison: Comparison, pairs: DataFrame) -> DataFrame:
    """Compute weighted Pearson correlations, mean-centring first to avoid precision loss in the sums of squares."""
    means = {
        kind: {name: summary.mean for name, summary in profile.columns.items()}
        for kind, profile in comparison.profiles.items()
    }
    means = collection_literal(means, "map<string,map<string,double>>")
    real = col("real") - means[REAL][col("column_name")]
    fake = col("fake") - means[col(KIND)][col("column_name")]

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("n")) / F.sum("n")

    def covariance(left: str, right: str) -> Column:
        return weighted_mean(col(left) * col(right)) - weighted_mean(
            col(left)
        ) * weighted_mean(col(right))

    stddev_product = sqrt(covariance("real", "real")) * sqrt(covariance("fake", "fake"))
    correlation = coalesce(
        try_divide(covariance("real", "fake"), stddev_product), lit(0.0)
    )
    scores = (
        pairs.withColumns({"real": real, "fake": fake})
        .groupBy(*COLUMN_KEY)
        .agg(correlation.alias("correlation"))
    )
    return scores.withColumn(
        "correlation", measures.clamp(col("correlation"), -1.0, 1.0)
    )


def _theils_u(pairs: DataFrame) -> DataFrame:
    entropies = entropy.entropies(
        pairs, [["real"], ["fake"], ["real", "fake"]], COLUMN_KEY, weight="n"
    )
    entropy_terms = (
        F.max(when(col("set_id") == index, col("entropy"))) for index in range(3)
    )
    return entropies.groupBy(*COLUMN_KEY).agg(
        measures.theils_u(*entropy_terms).alias("correlation")
    )


def _cramers_v(pairs: DataFrame) -> DataFrame:
    counts = pairs.groupBy(*COLUMN_KEY, "real", "fake").agg(F.sum("n").alias("n"))
    return cramers_v_from_counts(counts, COLUMN_KEY, "real", "fake").withColumnRenamed(
        "cramers_v", "correlation"
    )
