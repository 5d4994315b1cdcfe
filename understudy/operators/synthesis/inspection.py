"""Profile source data and compare it with synthetic data, using counts over the source's bins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from understudy.functions.columns import collection_literal
from understudy.functions.values import stored_value
from understudy.operators.entropy import nmi_from_entropies
from understudy.operators.evaluation.comparison import KIND, REAL, pair_with_real_values
from understudy.operators.reshape import merge_rows, union_all
from understudy.operators.synthesis.attributes import Domains, bins_table
from understudy.operators.synthesis.distributions import bin_counts, marginals
from understudy.operators.synthesis.tally import Tally
from understudy.schema import DataType


def occupied_bins(source: Tally, domains: Domains) -> DataFrame:
    """Return each non-empty bin with its column's metadata. Numeric categories are reported in ``left_edge``."""
    metadata_schema = "data_type:string,is_categorical:boolean,is_candidate_key:boolean,missing_rate:double,n_bins:bigint"
    field_names = [field.split(":")[0] for field in metadata_schema.split(",")]
    metadata_by_col = {
        attr.name: dict(
            zip(
                field_names,
                (
                    attr.data_type,
                    attr.is_categorical,
                    attr.is_key,
                    attr.missing_rate,
                    attr.n_bins,
                ),
            )
        )
        for attr in domains
    }
    metadata = collection_literal(
        metadata_by_col, f"map<string,struct<{metadata_schema}>>"
    )[col("column_name")]
    label = col("label")
    text_types = (DataType.STRING, DataType.DATETIME, DataType.SSN)
    text_labels = (
        when(
            metadata["data_type"] == dtype.value,
            stored_value(label, dtype).cast("string"),
        )
        for dtype in text_types
    )
    numeric_label = when(
        ~metadata["data_type"].isin(*(dtype.value for dtype in text_types)),
        label.cast("double"),
    )
    return (
        marginals(source, domains)
        .where("n > 0")
        .select(
            "column_name",
            col("bin").cast("bigint"),
            *(metadata[name].alias(name) for name in field_names),
            coalesce(*text_labels).alias("label"),
            coalesce("left_edge", numeric_label).alias("left_edge"),
            "n",
            "probability",
        )
    )


def histograms(source: Tally, synthetic: Tally, domains: Domains) -> DataFrame:
    """Return (column_name, bin, label, left_edge, real_n, synthetic_n) for all non-key columns.

    Missing values are counted in the bin whose label and left edge are both null.
    """
    non_key_cols = [attr.name for attr in domains if not attr.is_key]
    dfs = [
        bins_table(source.counts.sparkSession, domains),
        bin_counts(source, domains).withColumnRenamed("n", "real_n"),
        bin_counts(synthetic, domains).withColumnRenamed("n", "synthetic_n"),
    ]
    merged = merge_rows(
        dfs, ["column_name", "bin"], most_rows=len(dfs) * sum(domains.sizes.values())
    )
    return merged.where(col("column_name").isin(non_key_cols)).fillna(
        0, ["real_n", "synthetic_n"]
    )


def mutual_information(
    source: Tally, synthetic: Mapping[str, Tally], domains: Domains
) -> DataFrame:
    """Return (kind, column_a, column_b, real_nmi, synthetic_nmi) for each pair of network-eligible columns.

    All tallies must come from `tally_table`, which gives each pair the same set ID regardless of degree.
    """
    tallies = {REAL: source, **synthetic}
    entropies = union_all(
        tally.entropies().withColumn(KIND, lit(kind)) for kind, tally in tallies.items()
    )
    scores = nmi_from_entropies(
        entropies, source.column_sets, domains.for_network().names, [KIND]
    )
    paired = pair_with_real_values(scores, ["column_a", "column_b"], "nmi")
    return paired.withColumnsRenamed(
        {"real_value": "real_nmi", "fake_value": "synthetic_nmi"}
    )
