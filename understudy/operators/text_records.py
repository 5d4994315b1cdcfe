"""Text transformations for external models: build a fine-tuning corpus, parse samples and prepare records for analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    posexplode,
    size,
    split,
    xxhash64,
)

from understudy.functions import transcripts
from understudy.functions.columns import col
from understudy.operators.ordering import number_rows
from understudy.schema import ROW_ID, require_columns

RECORD_KEY = ["sample_id", "record_no"]


def render_corpus(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Render each row as (id, transcript), with one line per selected field between start and end markers."""
    require_columns(df, fields)
    return df.select(
        ROW_ID,
        transcripts.render_record([col(name) for name in fields]).alias("transcript"),
    )


def parse_records(samples: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse samples into (id, sample_id, record_no, run_name, fields...), keeping records with one line per field.

    The ID is a hash of the sample ID and the record's position in the sample, so it is stable across loads.
    """
    raw_records = posexplode(transcripts.split_records(F.col("sample_text"))).alias(
        "record_no", "piece"
    )
    lines = F.col("lines")
    return (
        samples.select("sample_id", "run_name", raw_records)
        .withColumn("lines", split("piece", "\n"))
        .where(size(lines) == len(fields))
        .select(
            xxhash64(*RECORD_KEY).alias(ROW_ID),
            *RECORD_KEY,
            "run_name",
            *(lines[index].alias(name) for index, name in enumerate(fields)),
        )
    )


def compute_sample_yields(samples: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the records that `parse_records` keeps and drops for each sample."""
    raw_records = coalesce(transcripts.split_records(F.col("sample_text")), array())
    n_valid = size(
        F.filter("pieces", lambda record: size(split(record, "\n")) == len(fields))
    ).cast("bigint")
    return samples.withColumn("pieces", raw_records).select(
        "run_name",
        lit(1).cast("bigint").alias("n_samples"),
        n_valid.alias("n_kept"),
        (size("pieces") - n_valid).alias("n_dropped"),
        F.col("sampled_at").alias("last_sampled_at"),
    )


def sum_yields(yields: DataFrame) -> DataFrame:
    """Aggregate per-sample yields or previous totals by model (``run_name``)."""
    totals = (F.sum(name).alias(name) for name in ("n_samples", "n_kept", "n_dropped"))
    return yields.groupBy("run_name").agg(
        *totals, F.max("last_sampled_at").alias("last_sampled_at")
    )


def index_name(table: str, field: str) -> str:
    """Return the name of the search index that stores a field's analysis results."""
    return f"{table}_{field}"


def records_for_analysis(df: DataFrame, table: str, field: str) -> DataFrame:
    """Build one named record per row, numbered in ID order, with the full text of ``field`` as its body."""
    require_columns(df, [field])
    texts = df.select(
        ROW_ID, coalesce(col(field).cast("string"), lit("")).alias("body")
    )
    numbered, _ = number_rows(texts, [ROW_ID], "record_no")
    search_index = lit(index_name(table, field))
    return numbered.select(
        ROW_ID,
        "record_no",
        search_index.alias("index_name"),
        concat(search_index, lit("_"), "record_no", lit(".txt")).alias("file_name"),
        concat(search_index, lit("_"), ROW_ID).alias("doc_key"),
        "body",
    )
