"""Readers for external Parquet and CSV tables stored outside the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from understudy.functions.columns import col
from understudy.functions.parsing import COMMON_MISSING_MARKERS
from understudy.operators.inference import cast_inferred_types
from understudy.operators.sampling import with_row_ids
from understudy.schema import ROW_ID
from understudy.sources.csv_files import CsvFormat, read_records_strict
from understudy.sources.files import get_batch_limit_options

SEPARATORS = {".csv": ",", ".csv.gz": ",", ".tsv": "\t", ".tsv.gz": "\t"}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table stored as ``<name>.parquet`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(folder, name))


def read_rows(
    spark: SparkSession,
    path: str,
    separator: str | None = None,
    multiline: bool = True,
    categorical: Sequence[str] = (),
    typed: bool = True,
) -> DataFrame:
    """Read a table with row IDs, as CSV if the extension or ``separator`` indicates it and as Parquet otherwise.

    For CSV, common missing-value markers become null in every column. If ``typed`` is set, columns whose
    non-null values are all numbers are cast to numeric types. Columns in ``categorical`` stay strings,
    and if any are listed, the remaining date columns are cast to timestamps. IDs in a CSV file are not
    guaranteed to be unique, so they are always regenerated.
    """
    separator = separator or next(
        (sep for suffix, sep in SEPARATORS.items() if path.lower().endswith(suffix)),
        None,
    )
    if not separator:
        return with_row_ids(spark.read.parquet(path))
    df = read_records_strict(
        spark, path, CsvFormat(separator, multiline=multiline)
    ).drop(ROW_ID)
    df = df.withColumns(
        {
            name: when(~col(name).isin(*COMMON_MISSING_MARKERS), col(name))
            for name in df.columns
        }
    )
    columns_to_infer = [
        name for name in df.columns if typed and name not in categorical
    ]
    return with_row_ids(
        cast_inferred_types(df, columns_to_infer, dates=bool(categorical))
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path``. If no schema is given, at least one file must exist to infer it from."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    return reader.options(**get_batch_limit_options(files_per_batch)).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # The streaming file source only accepts a single file through a glob. This glob also matches a folder.
    return stream_parquet(
        spark, f"{folder}/{{{name}.parquet}}", read_table(spark, folder, name).schema
    )
