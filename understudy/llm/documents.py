"""Helpers for building document keys and joining operator results back to the input rows."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from understudy.functions.columns import col

DOCUMENT_KEY = "struct<id: bigint, mark: bigint>"


def text_bytes(text_column: str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_column).cast("string"), lit("")).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key (id, text hash) that distinguishes rows with duplicate or null ids."""
    return struct(
        col(id_column).cast("bigint").alias("id"),
        xxhash64(text_bytes(text_column)).alias("mark"),
    )


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only (doc, text), so that input columns cannot collide with an operator's internal columns."""
    return docs.select(
        document_key(id_column, text_column).alias("doc"),
        text_bytes(text_column).alias("text"),
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row and add the columns ``derive`` builds from it, replacing same-named columns."""
    temp_name = unique_column_name()
    return (
        df.withColumn(temp_name, value)
        .withColumns(dict(derive(F.col(temp_name))))
        .drop(temp_name)
    )


def attach(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``lookup`` and add the columns ``derive`` builds from it, replacing same-named columns.

    The first column of ``lookup`` must be its unique join key. The rest are passed to ``derive`` as a struct,
    which is null for unmatched rows. ``df``, which may be wide, is shuffled once and not sorted.
    """
    struct_name = unique_column_name()
    key_name = unique_column_name()
    lookup = lookup.select(
        F.col(lookup.columns[0]).alias(key_name),
        struct(*lookup.columns[1:]).alias(struct_name),
    )
    joined = df.withColumn(key_name, join_key).join(
        lookup.hint("shuffle_hash"), key_name, "left"
    )
    return joined.withColumns(dict(derive(F.col(struct_name)))).drop(
        struct_name, key_name
    )


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"
