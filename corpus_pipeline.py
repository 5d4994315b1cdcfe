"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, regardless of column names. Every stage handles texts of any
length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from understudy.llm.jaccard import drop_near_duplicates
from understudy.llm.lines import remove_repeated_lines
from understudy.llm.mixing import mix_sources
from understudy.llm.packing import split_into_chunks, pack
from understudy.llm.quality import drop_low_grades, fit_quality_model
from understudy.llm.queries import CLEAN, ratings
from understudy.llm.staging import materialise_result, staging
from understudy.session import repartition_if_small
from understudy.sources.tables import read_table


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents classified as junk or toxic.

    Null text is scored as an empty string, duplicate rows get the same result, and ties keep the document.
    If no document is labelled, nothing is dropped.
    """
    docs = repartition_if_small(docs)
    return drop_low_grades(
        docs, fit_quality_model(docs, ratings(spark, sf_dir)), min_grade=CLEAN
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line, and drop the documents that lose all their words.

    ``n_chars`` is recomputed when the text changes. Null and blank texts pass through unchanged, duplicate
    rows get the same result, and null ids sort first.
    """
    deduplicated_df = remove_repeated_lines(
        repartition_if_small(docs).select("doc_id", "text", _metadata_struct())
    )
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduplicated_df.where(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles).

    A single row with the smallest non-null id is kept, even if it is duplicated. Null and blank texts are all kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance sources, with the corpus token count as the budget. Return one row per draw.

    Null is treated as a separate source, null or empty text counts as one token, and duplicates are sampled together.
    """
    sampled_df = mix_sources(
        repartition_if_small(docs).select(
            "doc_id", "source", "text", _metadata_struct()
        )
    )
    return sampled_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    Rows with null or duplicate ids are packed too. Null or empty text yields only the end token.
    """
    return pack(
        split_into_chunks(repartition_if_small(docs), capacity=2048), capacity=2048
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with staging(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise_result(final_stage(spark, docs, sf_dir))


def _metadata_struct() -> Column:
    """Nest all columns in a struct so operators cannot overwrite them. The text is blanked and passed separately."""
    return struct("*").withField("text", lit("")).alias("row")
