"""Label encoding: map each column's distinct values to consecutive integer codes in ascending order.

Small codebooks are inlined in the query plan as literals, so encoding is a simple projection. Large
ones remain distributed lookup tables and are applied with a join.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    count,
    get,
    lit,
    octet_length,
    row_number,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StringType

from understudy.functions.columns import col, collection_literal
from understudy.operators.joins import lookup_join
from understudy.operators.ordering import number_rows
from understudy.operators.reshape import melt
from understudy.session import create_local_dataframe

INLINE_LABELS = 128
BYTES_PER_ENTRY = 40
VALUE_ORDER = ("whole", "fractional", "label")


@dataclass(frozen=True)
class Codebook:
    """The string labels of one column, stored inline in ``labels`` or in a (code, label) lookup ``table``."""

    size: int
    labels: tuple[str, ...] = ()
    table: DataFrame | None = None
    table_bytes: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, labels: Sequence[str]) -> "Codebook":
        """Create a codebook that assigns codes to ``labels`` in the given order."""
        if len(labels) <= INLINE_LABELS:
            return cls(len(labels), tuple(labels))
        lookup_df = create_local_dataframe(
            spark, enumerate(labels), "code bigint, label string"
        )
        return cls(
            len(labels),
            table=lookup_df,
            table_bytes=sum(BYTES_PER_ENTRY + len(label.encode()) for label in labels),
        )

    @property
    def is_inline(self) -> bool:
        return self.table is None

    def all_labels(self) -> list[str]:
        """Return all labels ordered by code. This may collect to the driver, so check ``size`` first."""
        return (
            list(self.labels)
            if self.is_inline
            else [label for _, label in sorted(self.table.collect())]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        if self.is_inline:
            return create_local_dataframe(
                spark, enumerate(self.labels), "code bigint, label string"
            )
        return self.table


def build_codebooks(df: DataFrame) -> dict[str, Codebook]:
    """Build a codebook of each column's non-null values, sorting numbers by value and strings by code point."""
    if not df.columns:
        return {}
    # Spark optimises the rank filter into a per-partition top-k, so even a column with billions of
    # distinct values shuffles only a few of them to the task that ranks it.
    rank = row_number().over(Window.partitionBy("column_name").orderBy(*VALUE_ORDER))
    top_k_df = (
        _distinct_values(df)
        .withColumn("rank", rank)
        .where(F.col("rank") <= INLINE_LABELS + 1)
    )
    labels = defaultdict(list)
    for name, _, label in sorted(
        top_k_df.select("column_name", "rank", "label").collect()
    ):
        labels[name].append(label)

    high_cardinality_columns = [
        name for name in df.columns if len(labels[name]) > INLINE_LABELS
    ]
    stored_codebooks = (
        _build_stored_codebooks(df.select(*map(col, high_cardinality_columns)))
        if high_cardinality_columns
        else {}
    )
    return {
        name: stored_codebooks.get(name)
        or Codebook(len(labels[name]), tuple(labels[name]))
        for name in df.columns
    }


def _label(df: DataFrame, name: str) -> Column:
    # Adding zero normalises -0.0 to 0.0; they are equal but would cast to different strings.
    return (
        col(name) + 0
        if isinstance(df.schema[name].dataType, FractionalType)
        else col(name)
    ).cast("string")


def _distinct_values(df: DataFrame) -> DataFrame:
    """Return distinct (column_name, whole, fractional, label) rows; whole and fractional are numeric sort keys."""

    def numeric_sort_key(source_type: type, target_type: str) -> Column:
        names = [
            field.name for field in df.schema if isinstance(field.dataType, source_type)
        ]
        return when(
            F.col("column_name").isin(names), F.col("label").try_cast(target_type)
        )

    melted_df = melt(
        df, {name: _label(df, name) for name in df.columns}
    ).withColumnRenamed("value", "label")
    sort_keys = {
        "whole": numeric_sort_key(IntegralType, "bigint"),
        "fractional": numeric_sort_key(FractionalType, "double"),
    }
    return melted_df.where(F.col("label").isNotNull()).distinct().withColumns(sort_keys)


def _build_stored_codebooks(df: DataFrame) -> dict[str, Codebook]:
    numbered_df, _ = number_rows(
        _distinct_values(df), ["column_name", *VALUE_ORDER], "code"
    )
    column_stats_df = numbered_df.groupBy("column_name").agg(
        F.min("code"), count("*"), F.sum(octet_length("label") + BYTES_PER_ENTRY)
    )
    codebooks = {}
    for name, offset, size, table_bytes in column_stats_df.collect():
        lookup_df = numbered_df.where(F.col("column_name") == name).select(
            (F.col("code") - offset).alias("code"), "label"
        )
        codebooks[name] = Codebook(size, table=lookup_df, table_bytes=table_bytes)
    return codebooks


def encode(df: DataFrame, codebooks: Mapping[str, Codebook]) -> DataFrame:
    """Replace the values in each column in ``codebooks`` with their codes. Unseen values become null."""
    source_df, inline_exprs = df, {}
    for name, codebook in codebooks.items():
        label = _label(df, name)
        if codebook.is_inline:
            position = array_position(
                collection_literal(codebook.labels, "array<string>"), label
            )
            inline_exprs[name] = collection_literal(
                [None, *range(codebook.size)], "array<bigint>"
            )[position.cast("int")]
        else:
            df = _apply_codebook(df, source_df, name, label, codebook, "label", "code")
    return df.withColumns(inline_exprs)


def decode(df: DataFrame, codebooks: Mapping[str, Codebook]) -> DataFrame:
    """Replace the codes in each column in ``codebooks`` with their labels. Out-of-range codes become null."""
    source_df, inline_exprs = df, {}
    for name, codebook in codebooks.items():
        if codebook.is_inline:
            inline_exprs[name] = get(
                collection_literal(codebook.labels, "array<string>"),
                col(name).cast("int"),
            )
        else:
            df = _apply_codebook(
                df, source_df, name, col(name).cast("bigint"), codebook, "code", "label"
            )
    return df.withColumns(inline_exprs)


def _apply_codebook(
    df: DataFrame,
    source_df: DataFrame,
    name: str,
    key: Column,
    codebook: Codebook,
    from_column: str,
    to_column: str,
) -> DataFrame:
    """Map one column through a lookup join. Hot keys are detected on ``source_df`` to avoid recomputing earlier joins."""
    lookup_df = codebook.table.select(from_column, to_column).toDF("_from", "_to")
    keys_df = source_df.select(key.alias("_from"))
    joined_df = lookup_join(
        df.withColumn("_from", key),
        lookup_df,
        ["_from"],
        table_bytes=codebook.table_bytes,
        keys=keys_df,
    )
    return joined_df.withColumn(name, F.col("_to")).drop("_from", "_to")


def label_encode(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Codebook]]:
    """Replace each value with its zero-based dense rank within its column.

    Nulls in string columns are treated as empty strings. In other columns, null is a distinct value that sorts first.
    """
    is_string = {
        name: isinstance(df.schema[name].dataType, StringType) for name in columns
    }
    df = df.withColumns(
        {name: coalesce(col(name), lit("")) for name in columns if is_string[name]}
    )
    codebooks = build_codebooks(df.select(*map(col, columns)))
    non_string_columns = [name for name in columns if not is_string[name]]
    null_flags = (
        df.agg(*(bool_or(col(name).isNull()) for name in non_string_columns)).first()
        if non_string_columns
        else ()
    )
    null_first_codes = {
        name: coalesce(col(name) + 1, lit(0))
        for name, has_nulls in zip(non_string_columns, null_flags)
        if has_nulls
    }
    return encode(df, codebooks).withColumns(null_first_codes), codebooks
