"""Marginal, joint and conditional distributions over bins, with optional Laplace noise.

Noise follows Zhang et al., "Private Data Release via Bayesian Networks" (2017). It is added to
every cell of a domain, including empty ones, because the set of non-empty cells is itself private.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    transform,
    try_divide,
    when,
)

from understudy.functions import draws
from understudy.functions.columns import collection_literal
from understudy.operators.entropy import ColumnSet, value_column_names
from understudy.operators.joins import lookup_join
from understudy.operators.ordering import WINDOW_ROWS
from understudy.operators.reshape import merge_rows
from understudy.operators.synthesis.attributes import Domains, bins_table, encode_bins
from understudy.operators.synthesis.network import Network
from understudy.operators.synthesis.tally import Tally, subsets_up_to
from understudy.session import materialise


def tally_sets(
    df: DataFrame, domains: Domains, column_sets: Sequence[ColumnSet]
) -> Tally:
    """Count rows by bin combination for each column set."""
    sizes = {attr.name: attr.n_bins + 1 for attr in domains}
    return Tally.of(encode_bins(df, domains), sizes, column_sets, domains.n_rows)


def tally_table(df: DataFrame, domains: Domains, degree: int = 0) -> Tally:
    """Compute the counts needed for the marginals and for any network with up to ``degree`` parents per column."""
    column_sets = [
        *subsets_up_to(domains.names, 1),
        *subsets_up_to(domains.for_network().names, degree + 1),
    ]
    return tally_sets(df, domains, list(dict.fromkeys(column_sets)))


def with_probability(
    df: DataFrame, by: Sequence[str], weight: Column, most_bins: int
) -> DataFrame:
    """Add a ``probability`` column by clipping negative weights to 0 and normalising within each group.

    Groups with zero total weight become uniform; groups with infinite weights become uniform over
    those rows. Small groups are summed with a window function. Larger ones are aggregated and joined
    back, so that they do not have to fit in a single task.
    """
    weighted = df.withColumn("_weight", greatest(weight.cast("double"), lit(0.0)))
    is_infinite = col("_weight") == float("inf")
    agg_exprs = {
        "_total": F.sum("_weight"),
        "_bins": count("*"),
        "_infinite": count_if(is_infinite),
    }
    if most_bins <= WINDOW_ROWS:
        weighted = weighted.withColumns(
            {
                name: expr.over(Window.partitionBy(*by))
                for name, expr in agg_exprs.items()
            }
        )
    else:
        weighted = materialise(weighted)
        weighted = lookup_join(
            weighted,
            weighted.groupBy(*by).agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            ),
            by,
        )
    probability_exprs = (
        try_divide(is_infinite.cast("int"), "_infinite"),
        try_divide("_weight", "_total"),
        1 / col("_bins"),
    )
    return weighted.withColumn("probability", coalesce(*probability_exprs)).drop(
        "_weight", *agg_exprs
    )


def _max_bin_count(domains: Domains) -> int:
    return max(domains.sizes.values())


def noise_scale(n_tables: int, n_rows: int, epsilon: float) -> float:
    """Return the Laplace scale for ``n_tables`` distributions sharing ``epsilon``. A budget of 0 disables noise."""
    if epsilon < 0:
        raise ValueError("epsilon cannot be negative")
    return 2 * n_tables / (max(n_rows, 1) * epsilon) if epsilon else 0.0


def bin_counts(tally: Tally, domains: Domains) -> DataFrame:
    """Return (column_name, bin, n) for each non-empty bin, including the missing-value bin."""
    names = collection_literal(domains.names, "array<string>")
    counts = tally.tables(subsets_up_to(domains.names, 1))
    return counts.select(
        names[col("table_id")].alias("column_name"), col("value0").alias("bin"), "n"
    )


def marginals(tally: Tally, domains: Domains) -> DataFrame:
    """Return the marginals over non-missing values as (column_name, bin, label, left_edge, n, probability)."""
    dfs = [bins_table(tally.counts.sparkSession, domains), bin_counts(tally, domains)]
    counts = merge_rows(
        dfs, ["column_name", "bin"], most_rows=2 * sum(domains.sizes.values())
    )
    non_missing = counts.dropna("all", subset=["label", "left_edge"]).fillna(0, "n")
    return with_probability(
        non_missing, ["column_name"], col("n"), _max_bin_count(domains)
    )


def _add_marginal_noise(
    exact: DataFrame, by: Sequence[str], domains: Domains, seed: int
) -> DataFrame:
    noise = col("noise_scale") * draws.laplace(
        seed, "marginals", *map(col, [*by, "bin"])
    )
    noisy = exact.withColumns(
        {"exact": col("probability"), "noisy_share": col("probability") + noise}
    )
    return with_probability(noisy, by, col("noisy_share"), _max_bin_count(domains))


def private_marginals(
    exact: DataFrame, domains: Domains, epsilon: float, seed: int
) -> DataFrame:
    """Return noisy marginals as (column_name, bin, noise_scale, noisy_share, probability); all columns share ``epsilon``."""
    scale = noise_scale(len(domains.names), domains.n_rows, epsilon)
    noisy = _add_marginal_noise(
        exact.withColumn("noise_scale", lit(scale)), ["column_name"], domains, seed
    )
    return noisy.select(
        "column_name", "bin", "noise_scale", "noisy_share", "probability"
    )


def compute_noise_error_by_budget(
    exact: DataFrame, domains: Domains, budgets: Sequence[float], seed: int
) -> DataFrame:
    """Compute the total variation distance between the noisy and exact marginals for each budget and column.

    Only the data owner should see the result, because it is derived from the exact marginals.
    """
    scales = [
        {
            "budget": f"{epsilon:g}",
            "noise_scale": noise_scale(len(domains.names), domains.n_rows, epsilon),
        }
        for epsilon in budgets
    ]
    marginals_by_budget = exact.select(
        "*",
        inline(
            collection_literal(
                scales, "array<struct<budget:string,noise_scale:double>>"
            )
        ),
    )
    abs_error = when(
        col("noise_scale") > 0, F.abs(col("probability") - col("exact"))
    ).otherwise(0.0)
    return (
        _add_marginal_noise(
            marginals_by_budget, ["budget", "column_name"], domains, seed
        )
        .groupBy("budget", "column_name")
        .agg(
            count("*").cast("int").alias("n_bins"),
            F.max("noise_scale").alias("noise_scale"),
            least(F.sum(abs_error) / 2, lit(1.0)).alias("distance"),
        )
    )


def _rename_value_columns(
    cells: DataFrame, columns: ColumnSet, *measures: str | Column
) -> DataFrame:
    bin_cols = (
        col(value_col).alias(f"{name}_bin")
        for value_col, name in zip(value_column_names([columns]), columns)
    )
    return cells.select(*bin_cols, *measures)


def joint_counts(tally: Tally, domains: Domains, columns: ColumnSet) -> DataFrame:
    """Return (<column>_bin..., n) for every combination of the columns' bins."""
    return _rename_value_columns(tally.tables([columns], domains.sizes), columns, "n")


def _noisy_share(
    value_cols: Sequence[str], n_rows: int, scale: float, seed: int
) -> Column:
    noise = scale * draws.laplace(seed, "joint", *map(col, ["table_id", *value_cols]))
    return greatest(col("n") / max(n_rows, 1) + noise, lit(0.0))


def private_joint(
    tally: Tally, domains: Domains, columns: ColumnSet, scale: float, seed: int
) -> DataFrame:
    """Return each cell's noisy proportion, clipped at 0, as (<column>_bin..., noise_scale, noisy_share)."""
    noisy_share = _noisy_share(
        value_column_names([columns]), domains.n_rows, scale, seed
    ).alias("noisy_share")
    return _rename_value_columns(
        tally.tables([columns], domains.sizes),
        columns,
        lit(scale).alias("noise_scale"),
        noisy_share,
    )


def joint_column_sets(network: Network) -> list[list[str]]:
    """Return the column sets whose joint distributions determine the network's conditional tables.

    The leading columns, up to and including the first with a full set of parents, share one joint
    table so that they consume only one share of the privacy budget. Each later child has its own.
    """
    families = network.families()
    leading_cols = [child for child, _ in families[: network.degree + 1]]
    return [
        leading_cols,
        *([*parents, child] for child, parents in families[len(leading_cols) :]),
    ]


def conditional_tables(
    tally: Tally,
    domains: Domains,
    network: Network,
    epsilon: float = 0,
    seed: int = 0,
    dense: bool = True,
) -> DataFrame:
    """Return (child, parent_bins, child_bin, probability) for the root and every child of a network.

    When noise is disabled, ``dense=False`` omits zero-count cells.
    """
    column_sets = joint_column_sets(network)
    parents_by_child = dict(network.families())
    child_specs = [
        [
            {
                "child": child,
                "slot": column_set.index(child),
                "parent_slots": list(map(column_set.index, parents_by_child[child])),
            }
            for child in (column_set[-1:] if table_id else column_set)
        ]
        for table_id, column_set in enumerate(column_sets)
    ]
    child_specs = collection_literal(
        child_specs,
        "array<array<struct<child:string,slot:int,parent_slots:array<int>>>>",
    )

    value_cols = value_column_names(column_sets)
    scale = noise_scale(len(column_sets), domains.n_rows, epsilon)
    weight = (
        _noisy_share(value_cols, domains.n_rows, scale, seed) if scale else col("n")
    )
    parent_bins = transform("parent_slots", lambda index: col("bins")[index])
    weights = (
        tally.tables(column_sets, domains.sizes if dense or scale else None)
        .select(
            array(*value_cols).alias("bins"),
            weight.alias("weight"),
            inline(child_specs[col("table_id")]),
        )
        .groupBy(
            "child",
            parent_bins.alias("parent_bins"),
            col("bins")[col("slot")].alias("child_bin"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    return with_probability(
        weights, ["child", "parent_bins"], col("weight"), _max_bin_count(domains)
    ).drop("weight")
