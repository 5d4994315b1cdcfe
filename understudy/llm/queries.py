"""Queries that run each corpus operator on full tables with production settings. Each takes ``(spark, folder)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from understudy.llm.collision_search import nearest_by_inner_product
from understudy.llm.jaccard import group_similar
from understudy.llm.license_scan import scan_licenses
from understudy.llm.lines import remove_repeated_lines
from understudy.llm.mixing import SCHEDULE_COLUMNS, mix_sources
from understudy.llm.near_vectors import group_near_vectors
from understudy.llm.packing import split_into_chunks, pack
from understudy.llm.quality import fit_quality_model, grade_documents
from understudy.llm.repeats import remove_repeats
from understudy.llm.secret_scan import BASE_KINDS, scan_secrets
from understudy.session import repartition_if_small
from understudy.sources.tables import read_table

TOXIC, JUNK, CLEAN = range(3)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the quality and toxicity labels into one ordinal grade: toxic < junk < clean, or null if undetermined.

    Toxic is the lowest grade because word weights are additive. As a middle grade, texts with many abusive words would
    score below its lower threshold, and training would shrink those weights until texts with only a few passed as clean.
    """
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    return read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per base pattern, a digest of those spans, and all detected spans."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scan_secrets(documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(F.filter("secrets", lambda span: span.confirmed))
        .cast("bigint")
        .alias("n_confirmed"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    docs = documents(spark, folder)
    graded = grade_documents(
        docs, fit_quality_model(docs, ratings(spark, folder)), min_grade=CLEAN
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and component, linking same-label vectors with cosine similarity >= 0.93."""
    grouped = group_near_vectors(
        read_table(spark, folder, "embeddings"), cosine=0.93, label_column="label"
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_by_inner_product(
        embeddings.where(col("vec_id") % 20 == 0), embeddings, k=20
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a 2,048-token sequence."""
    chunks = split_into_chunks(documents(spark, folder), capacity=2048)
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the epoch and position of each document sample in a mixture that rebalances the sources."""
    return mix_sources(documents(spark, folder)).select(
        "doc_id", "source", *SCHEDULE_COLUMNS
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return per-document removal counts and a digest of the remaining text.

    ``n_shared`` counts the bytes in passages of over 50 words shared with another document, whether or not they are removed.
    """

    def sum_span_bytes(spans_column: str) -> Column:
        return aggregate(
            spans_column,
            lit(0).cast("bigint"),
            lambda total, span: total + span.end - span.start,
        )

    return remove_repeats(
        documents(spark, folder), min_bytes=400, shared_words=51
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        sum_span_bytes("removed_spans").alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_bytes("shared_spans").alias("n_shared"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, using Jaccard similarity >= 0.85 on four-word shingles."""
    grouped = group_similar(documents(spark, folder), threshold=0.85, shingle_words=4)
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base phrase match positions and the licenses detected by those phrases and the rules."""
    return scan_licenses(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing lines within a word-level edit distance of 1 from an earlier line."""
    cleaned = remove_repeated_lines(documents(spark, folder))
    return cleaned.select(
        "doc_id", "text", size("removed_lines").cast("bigint").alias("n_removed_lines")
    )
