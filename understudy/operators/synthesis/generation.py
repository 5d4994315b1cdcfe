"""Generate synthetic rows from a table description.

Row ``i`` depends only on ``i`` and the seed. For a description of typical size, the query plan is
a range followed by projections, with no input scan or shuffle, so failed tasks can be retried safely.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, get, lit, rint, when

from understudy.functions import draws
from understudy.functions.columns import col, collection_literal
from understudy.functions.measures import clamp
from understudy.functions.values import stored_value
from understudy.operators import codebooks
from understudy.operators.reshape import break_codegen_stage, with_columns_in_batches
from understudy.operators.synthesis.attributes import Attribute
from understudy.operators.synthesis.bin_draws import BinDrawer
from understudy.operators.synthesis.description import (
    Description,
    Mode,
    UnlistedParentsPolicy,
)
from understudy.operators.synthesis.keys import (
    generate_candidate_key,
    draw_common_length,
)
from understudy.schema import ROW_ID, DataType

MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 5_000_000
DRAWS_PER_METHOD = 4
VALUES_PER_METHOD = 8
ROW = "_row"


def generate_row_numbers(spark: SparkSession, n_rows: int, name: str) -> DataFrame:
    """Generate row numbers 0 .. n_rows-1, partitioned to use the available cores and keep output file sizes moderate."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    return spark.range(
        n_rows, numPartitions=max(1, parallelism, n_rows // MAX_ROWS_PER_TASK)
    ).toDF(name)


def generate(
    description: Description,
    mode: Mode,
    n_rows: int | None = None,
    seed: int = 0,
    with_missing: bool = False,
) -> DataFrame:
    """Generate ``n_rows`` synthetic rows (default: the source row count), numbered in ``id``.

    Random mode uses only the domains. Independent mode samples each column from its marginal, and
    correlated mode samples network columns conditioned on their parents. Only network columns can
    be sampled as null, unless ``with_missing`` also injects nulls into the others at their missing rates.
    """
    mode, domains = Mode(mode), description.domains
    if mode is Mode.CORRELATED and description.network is None:
        raise ValueError(
            "correlated generation needs a description with a Bayesian network"
        )
    n_rows = domains.n_rows if n_rows is None else n_rows
    parents_by_child = (
        dict(description.network.families()) if mode is Mode.CORRELATED else {}
    )
    key_attrs = [
        attr for attr in domains if attr.is_key and attr.name not in parents_by_child
    ]
    independent_attrs = [
        attr
        for attr in domains
        if not attr.is_key and attr.name not in parents_by_child
    ]

    df = generate_row_numbers(description.marginals.sparkSession, n_rows, ROW)
    if mode is Mode.RANDOM:
        df = df.withColumns(
            {attr.name: _draw_uniform_bin(attr, seed) for attr in independent_attrs}
        )
    else:
        df = _draw_bins(df, description, parents_by_child, independent_attrs, seed)

    sampled_attrs = [*(domains[name] for name in parents_by_child), *independent_attrs]
    df = codebooks.decode(
        df,
        {attr.name: attr.categories for attr in sampled_attrs if attr.is_categorical},
    )
    values = {
        attr.name: stored_value(_generate_value(attr, mode, seed), attr.data_type)
        for attr in sampled_attrs
    }
    values |= {
        attr.name: generate_candidate_key(attr, F.col(ROW), n_rows, seed)
        for attr in key_attrs
    }
    if with_missing:
        for attr in independent_attrs:
            values[attr.name] = when(
                _draw_uniform("missing", attr, seed) >= attr.missing_rate,
                values[attr.name],
            )

    id_cols = [] if ROW_ID in map(str.lower, values) else [F.col(ROW).alias(ROW_ID)]
    return with_columns_in_batches(df, values, VALUES_PER_METHOD).select(
        *id_cols, *map(col, domains.names)
    )


def _draw_uniform(stream_prefix: str, attribute: Attribute, seed: int) -> Column:
    return draws.uniform(seed, f"{stream_prefix}/{attribute.name}", F.col(ROW))


def _draw_bins(
    df: DataFrame,
    description: Description,
    parents_by_child: dict[str, tuple[str, ...]],
    independent_attrs: list[Attribute],
    seed: int,
) -> DataFrame:
    """Sample a bin for each column in topological order (parents before children)."""
    domains = description.domains
    marginal_cols = (
        domains.names
        if description.unlisted is UnlistedParentsPolicy.MARGINAL
        else [attr.name for attr in independent_attrs]
    )
    marginal_sampler = BinDrawer.of_marginals(
        description.marginals, domains.only(marginal_cols)
    )
    conditional_sampler = (
        BinDrawer(description.conditionals, parents_by_child, domains)
        if parents_by_child
        else None
    )
    for n_draws, name in enumerate(
        [*parents_by_child, *(attr.name for attr in independent_attrs)], 1
    ):
        uniform_draw = _draw_uniform("bin", domains[name], seed)
        df, sampled_bin = (
            conditional_sampler if name in parents_by_child else marginal_sampler
        ).draw(df, name, uniform_draw)
        if (
            name in parents_by_child
            and description.unlisted is UnlistedParentsPolicy.MARGINAL
        ):
            df, fallback_bin = marginal_sampler.draw(df, name, uniform_draw)
            sampled_bin = coalesce(sampled_bin, fallback_bin)
        elif name in parents_by_child:
            sampled_bin = coalesce(
                sampled_bin, (uniform_draw * domains[name].domain_size).cast("int")
            )
        df = df.withColumn(name, sampled_bin)
        df = df if n_draws % DRAWS_PER_METHOD else break_codegen_stage(df)
    return df


def _draw_uniform_bin(attribute: Attribute, seed: int) -> Column:
    return (_draw_uniform("bin", attribute, seed) * attribute.n_bins).cast("int")


def _generate_value(attribute: Attribute, mode: Mode, seed: int) -> Column:
    """Generate the modelled value from a column holding the sampled label (if categorical) or bin index."""
    if attribute.is_categorical:
        return col(attribute.name)
    if attribute.minimum is None:
        return lit(None).cast("string")
    value_or_length = (
        _draw_within_range(attribute, seed)
        if mode is Mode.RANDOM
        else _draw_within_bin(attribute, seed)
    )
    if attribute.data_type is DataType.STRING:
        return draws.random_letters(
            value_or_length, seed, f"letters/{attribute.name}", F.col(ROW)
        )
    return value_or_length


def _draw_within_range(attribute: Attribute, seed: int) -> Column:
    low, high = attribute.minimum, attribute.maximum
    if attribute.data_type is DataType.STRING:
        return lit(draw_common_length(attribute, seed))
    if attribute.data_type is DataType.FLOAT:
        return low + _draw_uniform("value", attribute, seed) * (high - low)
    return draws.uniform_integer(
        int(low), int(high), seed, f"value/{attribute.name}", F.col(ROW)
    )


def _draw_within_bin(attribute: Attribute, seed: int) -> Column:
    """Sample uniformly within the selected bin. The missing-value bin has no right edge, so it yields null."""
    left_edges = (
        attribute.edges
        if attribute.minimum < attribute.maximum
        else [attribute.minimum] * attribute.n_bins
    )
    edges = collection_literal(
        [*map(float, left_edges), float(attribute.maximum)], "array<double>"
    )
    left = get(edges, col(attribute.name))
    right = get(edges, col(attribute.name) + 1)
    value = left + _draw_uniform("value", attribute, seed) * (right - left)
    if attribute.data_type is DataType.FLOAT:
        return value
    int_value = floor(
        value
        if attribute.data_type in (DataType.DATETIME, DataType.STRING)
        else rint(value)
    )
    low = int(attribute.minimum)
    high = int(attribute.maximum)
    # Doubles lose integer precision beyond 2**53, so the value can fall outside the original range.
    return clamp(int_value, low, high) if max(-low, high) > 2**53 else int_value
