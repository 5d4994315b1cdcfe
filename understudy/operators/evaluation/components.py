"""Principal component analysis of each compared table, on its unscaled numeric columns and one-hot indicators.

Spark aggregates each table into per-label sums and label co-occurrence counts without materialising the
indicators. These form a sparse cross-product matrix, from which `eigen` computes the components.
"""

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    explode,
    get,
    inline,
    lit,
    nullif,
    size,
    struct,
    when,
)

from understudy.functions.columns import col, collection_literal
from understudy.operators.evaluation import eigen
from understudy.operators.evaluation.agreement import with_relative_similarity
from understudy.operators.evaluation.associations import moment_sets, compute_moments
from understudy.operators.evaluation.comparison import (
    KIND,
    pair_with_real_values,
    filter_by_kind,
)
from understudy.operators.evaluation.eigen import INTERCEPT_INDEX, Components
from understudy.operators.evaluation.encoding import NO_POSITION, Encoding
from understudy.operators.joins import lookup_join, measure_bytes
from understudy.operators.reshape import union_all
from understudy.schema import ROW_ID
from understudy.session import run_in_parallel, create_local_dataframe, materialise

# The error in an eigenvalue (variance) is roughly the square of its eigenvector's residual.
VECTOR_RESIDUAL, VARIANCE_RESIDUAL = 1e-8, 1e-5


def _indicator_offsets(encoding: Encoding) -> tuple[dict[str, int], int]:
    """Return the offset of each column's indicators in the feature vector, and the vector's length."""
    *offsets, n_features = accumulate(
        map(encoding.width, encoding.codebooks),
        initial=len(encoding.comparison.numeric),
    )
    return dict(zip(encoding.codebooks, offsets)), n_features


def principal_components(
    encoding: Encoding, n_components: int, tolerance: float = VARIANCE_RESIDUAL
) -> dict[str, Components]:
    """Compute the leading principal components of each non-empty table, keyed by kind."""
    comparison, products_df, (_, n_features) = (
        encoding.comparison,
        _compute_cross_products(encoding),
        _indicator_offsets(encoding),
    )
    if n_features <= eigen.HEAD_DIMENSIONS:
        entries_by_kind = {kind: [] for kind in comparison.profiles}
        for kind, *entry in products_df.collect():
            entries_by_kind[kind].append(entry)
        return {
            kind: eigen.dense_components(entries, n_features, n_components)
            for kind, entries in entries_by_kind.items()
        }
    products_df = materialise(products_df)
    product_dfs = (
        filter_by_kind(products_df, kind).drop(KIND) for kind in comparison.profiles
    )
    tasks = (
        partial(eigen.sparse_components, df, n_components, tolerance)
        for df in product_dfs
    )
    return dict(zip(comparison.profiles, run_in_parallel(comparison.spark, *tasks)))


def _compute_cross_products(encoding: Encoding) -> DataFrame:
    """Return the sum of products for each pair of co-occurring features, as rows (kind, place, other, value)."""
    comparison, (offsets, _) = encoding.comparison, _indicator_offsets(encoding)
    offsets_by_set = [
        [offsets[name] for name in columns if name in offsets]
        for columns in moment_sets(comparison)
    ]
    set_offsets = collection_literal(offsets_by_set, "array<array<bigint>>")[
        F.col("set_id")
    ]
    first_index, second_index = (
        get(set_offsets, slot) + nullif(F.col(f"value{slot}"), lit(NO_POSITION))
        for slot in (0, 1)
    )

    def make_entry(row_index: Column, col_index: Column | int, value: Column) -> Column:
        return struct(
            row_index.alias("place"),
            lit(col_index).cast("bigint").alias("other"),
            value.alias("value"),
        )

    count = F.col("n").cast("double")
    n_labels = size(set_offsets)
    feature_index = when(n_labels == 0, F.col("set_id").cast("bigint")).when(
        n_labels == 1, first_index
    )
    indicator_index = when(n_labels == 1, first_index)
    entries = [
        make_entry(indicator_index, INTERCEPT_INDEX, count),
        make_entry(indicator_index, indicator_index, count),
    ]
    entries += [
        make_entry(when(feature_index >= i, feature_index), i, F.col("sums")[i])
        for i in range(len(comparison.numeric))
    ]
    entries += (
        [make_entry(first_index, second_index, count)] if len(offsets) > 1 else []
    )
    moments_df = compute_moments(comparison, encoding.positions(comparison.filled))
    moments_df = (
        moments_df if offsets else moments_df.withColumn("value0", lit(NO_POSITION))
    )
    row_counts = [
        (kind, INTERCEPT_INDEX, INTERCEPT_INDEX, float(profile.n_rows))
        for kind, profile in comparison.profiles.items()
    ]
    triangular_df = create_local_dataframe(
        comparison.spark,
        row_counts,
        "kind string, place bigint, other bigint, value double",
    )
    triangular_df = triangular_df.union(
        moments_df.select(KIND, inline(array(*entries))).dropna()
    )
    exploded_index = explode(array_distinct(array("place", "other")))
    symmetric_df = triangular_df.select(
        KIND,
        exploded_index.alias("one"),
        (F.col("place") + F.col("other")).alias("both"),
        "value",
    )
    return symmetric_df.selectExpr(
        KIND, "one AS place", "`both` - one AS other", "value"
    )


def projection(encoding: Encoding, n_components: int = 2) -> DataFrame:
    """Project each row onto its own table's leading components, returning rows (kind, id, pc1, pc2, ...)."""
    comparison = encoding.comparison
    pca_by_kind = principal_components(encoding, n_components, VECTOR_RESIDUAL)
    (offsets, _), df = _indicator_offsets(encoding), encoding.positions(
        comparison.filled
    )
    feature_indices = {
        name: offset + nullif(col(name), lit(NO_POSITION)).cast("bigint")
        for name, offset in offsets.items()
    }
    weight_dfs = [
        pca.table().withColumn(KIND, lit(kind))
        for kind, pca in pca_by_kind.items()
        if pca.tail is not None
    ]

    def collect_inline_weights(pca: Components) -> list[list[float]]:
        weights = dict(zip(pca.head, pca.weights.tolist()))
        if pca.tail is not None:
            weights |= dict(
                pca.tail.where(F.col("place") < len(comparison.numeric)).collect()
            )
        return [
            weights[i]
            for i in (
                range(INTERCEPT_INDEX, len(comparison.numeric))
                if weight_dfs
                else pca.head
            )
        ]

    inline_weights = collection_literal(
        {kind: collect_inline_weights(pca) for kind, pca in pca_by_kind.items()},
        "map<string,array<array<double>>>",
    )
    terms = [(lit(1.0), inline_weights[F.col(KIND)][0])]
    for feature_index, name in enumerate(comparison.numeric):
        terms.append(
            (
                col(name) - comparison.mean(name),
                inline_weights[F.col(KIND)][feature_index - INTERCEPT_INDEX],
            )
        )
    if weight_dfs:
        weights_df = materialise(union_all(weight_dfs))
        source_df = materialise(df.withColumns(feature_indices))
        df = source_df
        weights_bytes = measure_bytes(weights_df)
        for index, name in enumerate(feature_indices):
            lookup_df = weights_df.toDF(name, f"_weights{index}", KIND)
            df = lookup_join(
                df, lookup_df, [KIND, name], table_bytes=weights_bytes, keys=source_df
            )
            terms.append((lit(1.0), F.col(f"_weights{index}")))
    else:
        terms += [
            (lit(1.0), inline_weights[F.col(KIND)][i - INTERCEPT_INDEX])
            for i in feature_indices.values()
        ]

    def project_onto_component(index: int) -> Column:
        return sum(
            coalesce(value * weights[index], lit(0.0)) for value, weights in terms
        ).alias(f"pc{index + 1}")

    return df.select(KIND, ROW_ID, *map(project_onto_component, range(n_components)))


def compare_variances(encoding: Encoding, n_components: int = 5) -> DataFrame:
    """Compare the explained variances of each synthetic table with those of the real table.

    Returns rows (kind, component, real_variance, fake_variance, similarity).
    """
    rows = [
        (kind, component_number, variance)
        for kind, pca in principal_components(encoding, n_components).items()
        for component_number, variance in enumerate(pca.variances.tolist(), 1)
    ]
    variances_df = create_local_dataframe(
        encoding.comparison.spark, rows, "kind string, component int, value double"
    )
    paired_df = pair_with_real_values(variances_df, ["component"])
    paired_df = paired_df.withColumnsRenamed(
        {"real_value": "real_variance", "fake_value": "fake_variance"}
    )
    return with_relative_similarity(
        paired_df, "real_variance", "fake_variance", [KIND], "similarity"
    )
