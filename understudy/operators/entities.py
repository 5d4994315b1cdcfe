"""Aggregate the entities that an external service detected in indexed documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    max_by,
    posexplode_outer,
    rint,
    try_divide,
    upper,
    when,
)

from understudy.operators.joins import filter_by_keys
from understudy.session import materialise

DOCUMENT_KEY = ["index_name", "doc_key"]
REPLACED = "replaced"


def get_latest_versions(writes_df: DataFrame) -> DataFrame:
    """Return the latest version of each document. Partial aggregation reduces hot keys before the shuffle."""
    return writes_df.groupBy(*DOCUMENT_KEY).agg(
        F.max("doc_version").alias("doc_version"),
        max_by("entity_count", "doc_version").alias("entity_count"),
    )


def compute_contributions(
    documents_df: DataFrame, entities: Column, sign: int = 1
) -> DataFrame:
    """Return each entity's contribution to the totals of its index. Use ``sign=-1`` for retractions.

    A document without entities produces one row with a null entity type, which marks its index as processed.
    """
    exploded_df = documents_df.select(
        "index_name", entities["entity_type"].alias("types"), posexplode_outer(entities)
    )
    entity_type = col("col.entity_type")
    mentions = coalesce("col.mentions", lit(0))
    is_first_occurrence = array_position("types", entity_type) == col("pos") + 1
    return exploded_df.select(
        "index_name",
        entity_type,
        when(is_first_occurrence, sign)
        .otherwise(0)
        .cast("bigint")
        .alias("n_documents"),
        when(entity_type.isNotNull(), sign * mentions).otherwise(0).alias("total"),
    )


def sum_contributions(contributions_df: DataFrame) -> DataFrame:
    """Sum contributions or previous totals by index and entity type, dropping types no longer in any document."""
    totals_df = contributions_df.groupBy("index_name", "entity_type").agg(
        F.sum("n_documents").alias("n_documents"), F.sum("total").alias("total")
    )
    return totals_df.where(col("entity_type").isNull() | (col("n_documents") > 0))


def compute_entity_totals(writes_df: DataFrame) -> DataFrame:
    """Return (index_name, entity_type, n_documents, total) over the latest version of each document."""
    return sum_contributions(
        compute_contributions(get_latest_versions(writes_df), col("entity_count"))
    )


def find_changed_documents(
    writes_df: DataFrame, processed_df: DataFrame | None
) -> DataFrame:
    """Return the documents whose latest version in ``writes_df`` is newer than any in ``processed_df``.

    The ``replaced`` column holds the entities of the superseded version, or null for a new document.
    """
    incoming_df = get_latest_versions(writes_df)
    if processed_df is None:
        return incoming_df.withColumn(
            REPLACED, lit(None).cast(writes_df.schema["entity_count"].dataType)
        )
    incoming_df = materialise(incoming_df)
    previous_df = get_latest_versions(
        filter_by_keys(processed_df, incoming_df.select(*DOCUMENT_KEY))
    )
    previous_df = previous_df.withColumnsRenamed(
        {"doc_version": "_version", "entity_count": REPLACED}
    )
    is_newer = col("_version").isNull() | (col("doc_version") > col("_version"))
    return (
        incoming_df.join(previous_df, DOCUMENT_KEY, "left")
        .where(is_newer)
        .drop("_version")
    )


def compute_deltas(changes_df: DataFrame) -> DataFrame:
    """Convert the output of `find_changed_documents` into additions and retractions for the totals."""
    return compute_contributions(changes_df, col("entity_count")).union(
        compute_contributions(changes_df, col(REPLACED), sign=-1)
    )


def build_report_entries(totals_df: DataFrame) -> DataFrame:
    """Add the report key and each entity type's rounded percentage of its index total, dropping null types."""
    raw_percent = try_divide(
        100.0 * col("total"), F.sum("total").over(Window.partitionBy("index_name"))
    )
    percent = coalesce(rint(raw_percent), lit(0)).cast("bigint")
    entity_totals_df = totals_df.where(col("entity_type").isNotNull())
    return entity_totals_df.withColumns(
        {"report_key": upper("index_name"), "percent": percent}
    )
