"""Disclosure risk metrics for a synthetic table: duplicates, copies of real rows and nearest-neighbour distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop

from understudy.functions.columns import snap_to_zero
from understudy.operators.evaluation.comparison import FAKE, KIND, REAL, filter_by_kind
from understudy.operators.evaluation.encoding import Encoding, standardised
from understudy.operators.evaluation.matches import match_counts
from understudy.operators.neighbours.boxes import LABEL_BITS
from understudy.operators.neighbours.search import (
    NEIGHBOUR_ID,
    FeatureSpace,
    nearest_neighbours,
)
from understudy.operators.reshape import merge_rows
from understudy.schema import ROW_ID
from understudy.session import run_in_parallel

MIN_DISTANCE = 1e-6

# Maximum number of high-cardinality columns (more labels than a bounding box can distinguish) used as join keys.
# Columns beyond this limit only make pruning less effective.
JOINED_COLUMNS = 6


def find_nearest_rows(
    encoding: Encoding, kind: str, among: str, slack: float = 0.0
) -> DataFrame:
    """Find the nearest neighbour in table ``among`` for each row of table ``kind``.

    The feature vector is the standardised numeric columns followed by the one-hot indicators.
    Returns rows (id, neighbour_id, distance); neighbour_id and distance are null if ``among`` is empty.
    """
    comparison = encoding.comparison
    features_df = encoding.positions(standardised(comparison))
    if not comparison.n_rows(among):
        null_columns = {
            NEIGHBOUR_ID: lit(None).cast("bigint"),
            "distance": lit(None).cast("double"),
        }
        return (
            filter_by_kind(features_df, kind).select(ROW_ID).withColumns(null_columns)
        )
    join_candidates = sorted(encoding.codebooks, key=encoding.width)[-JOINED_COLUMNS:]
    join_keys = [name for name in join_candidates if encoding.width(name) > LABEL_BITS]
    space = FeatureSpace(comparison.numeric, list(encoding.codebooks), join_keys)
    queries_df = filter_by_kind(features_df, kind)
    targets_df = filter_by_kind(features_df, among)
    neighbours_df = nearest_neighbours(
        queries_df, targets_df, space, slack=slack, n_targets=comparison.n_rows(among)
    )
    return neighbours_df.withColumn(
        "distance", snap_to_zero(col("distance"), MIN_DISTANCE)
    )


def distance_summary(encoding: Encoding, kind: str, among: str) -> DataFrame:
    """Aggregate the `find_nearest_rows` distances into one row (kind, nearest_min, nearest_mean, nearest_std)."""
    return find_nearest_rows(encoding, kind, among).agg(
        lit(kind).alias(KIND),
        F.min("distance").alias("nearest_min"),
        avg("distance").alias("nearest_mean"),
        stddev_pop("distance").alias("nearest_std"),
    )


def audit_disclosure_risk(encoding: Encoding) -> DataFrame:
    """Report duplicate counts, shared row counts and cross-table distances for the real and fake tables."""
    distance_dfs = run_in_parallel(
        encoding.comparison.spark,
        lambda: distance_summary(encoding, REAL, FAKE),
        lambda: distance_summary(encoding, FAKE, REAL),
    )
    counts_df = match_counts(encoding.comparison)
    return merge_rows([counts_df, *distance_dfs], [KIND]).fillna(0, counts_df.columns)
