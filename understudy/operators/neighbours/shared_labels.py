"""Match high-cardinality categorical columns with equi-joins, since bounding boxes cannot summarise their labels.

Each row is exploded into one point per subset of these columns on which it matches a row of the
other table, including the empty subset. Matching points form a *group*, and an extra coordinate
separates groups far enough that a search never crosses between them. Within a group, the remaining
high-cardinality columns count as mismatches. This can only overestimate a distance, and it is exact
in the group for all the columns on which two rows match, so the minimum distance found is the true one.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from understudy.functions.columns import col
from understudy.operators.joins import lookup_join, measure_bytes
from understudy.operators.neighbours.boxes import GROUP_SEPARATION
from understudy.session import materialise

GROUP = "_group"
UNSHARED = -2


def assign_label_groups(
    queries: DataFrame, targets: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the `GROUP` coordinate to both tables and recode each of ``columns`` as whether it adds to the distance."""
    keys = (
        array(
            *(
                col(name).cast("bigint") if is_shared else lit(UNSHARED)
                for name, is_shared in zip(columns, mask)
            )
        )
        for mask in product((False, True), repeat=len(columns))
    )
    join_key = explode(array(*keys))
    no_missing_labels = ~array_contains("_shared", -1)
    keyed_dfs = [
        df.withColumn("_shared", join_key).where(no_missing_labels)
        for df in (queries, targets)
    ]
    all_keys = (
        keyed_dfs[0]
        .select("_shared", lit(1).alias("side"))
        .union(keyed_dfs[1].select("_shared", lit(2)))
    )
    groups = (
        all_keys.groupBy("_shared")
        .agg(bit_or("side").alias("sides"))
        .where("sides = 3")
    )
    groups = materialise(
        groups.select(
            "_shared", (monotonically_increasing_id() * GROUP_SEPARATION).alias(GROUP)
        )
    )
    n_bytes = measure_bytes(groups)

    def join_groups(df: DataFrame, side_label: int) -> DataFrame:
        mismatches = {
            name: (F.col("_shared")[i] == UNSHARED) & (col(name) >= 0)
            for i, name in enumerate(columns)
        }
        labels = {
            name: when(is_mismatch, side_label).otherwise(-1)
            for name, is_mismatch in mismatches.items()
        }
        return materialise(
            lookup_join(
                df, groups, ["_shared"], "inner", table_bytes=n_bytes
            ).withColumns(labels)
        )

    return join_groups(keyed_dfs[0], 0), join_groups(keyed_dfs[1], 1)
