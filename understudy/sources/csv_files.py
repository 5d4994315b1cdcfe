"""Read and write RFC 4180 CSV: a header row, comma delimiters and doubled quotes inside quoted fields."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    is_valid_utf8,
    lit,
    raise_error,
    substring,
    when,
)
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from understudy.functions.columns import col
from understudy.schema import CORRUPT_RECORD_COLUMN
from understudy.sources.files import get_batch_limit_options

DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep the raw text of records with the wrong field count. An unescaped quote in a quoted field fails the read.
VALIDATION_OPTIONS = {
    "enforceSchema": False,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "unescapedQuoteHandling": "RAISE_ERROR",
}

MIN_TASK_BYTES = 256 << 10
MAX_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class CsvFormat:
    """Format options for CSV input. Set ``encoding`` to None to detect it, at the cost of an extra pass.

    Spark cannot split a file whose fields may contain line breaks, so a single task parses each such file
    before its rows are repartitioned. Set ``multiline`` to False for files that have one line per record.
    """

    separator: str = ","
    encoding: str | None = "UTF-8"
    multiline: bool = True

    @property
    def options(self) -> dict[str, object]:
        return DIALECT_OPTIONS | {
            "sep": self.separator,
            "encoding": self.encoding or "UTF-8",
            "multiLine": self.multiline,
        }


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read files written by `write_csv` using the given schema."""
    return spark.read.options(**CsvFormat().options, enforceSchema=False).csv(
        path, schema
    )


def read_records(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """A file or a folder of files as text cells, spread over tasks by its size, with the text of malformed records."""
    encoding = csv_format.encoding or detect_encoding(spark, path)
    reader = spark.read.options(**csv_format.options, **VALIDATION_OPTIONS).option(
        "encoding", encoding
    )
    return repartition_by_size(
        _flag_malformed_records(
            reader.csv(path, _build_string_schema(reader.csv(path).columns)), csv_format
        )
    )


def read_records_strict(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """As `read_records`, for a job that has no quarantine: a malformed record makes it fail."""
    # Records may contain sensitive data, so the error includes only a short prefix to locate the record.
    malformed_error = raise_error(
        concat(
            lit(f"malformed record in {path}, starting "),
            substring(CORRUPT_RECORD_COLUMN, 1, 20),
        )
    )
    is_valid = when(F.col(CORRUPT_RECORD_COLUMN).isNull(), True).otherwise(
        malformed_error
    )
    return (
        read_records(spark, path, csv_format)
        .where(is_valid)
        .drop(CORRUPT_RECORD_COLUMN)
    )


def stream_records(
    spark: SparkSession,
    folder: str,
    columns: list[str],
    files_per_batch: int | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Stream CSV files from ``folder``, parsed as in `read_records`. Their headers must match ``columns``."""
    reader = spark.readStream.options(
        **csv_format.options,
        **VALIDATION_OPTIONS,
        **get_batch_limit_options(files_per_batch),
    )
    return _flag_malformed_records(
        reader.csv(folder, _build_string_schema(columns)), csv_format
    )


def repartition_by_size(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions for the size of its source files."""
    n_bytes = (
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / MIN_TASK_BYTES),
    )
    # Spark reports Long.MaxValue when the size is unknown.
    n_partitions = (
        max(min_partitions, math.ceil(n_bytes / MAX_TASK_BYTES))
        if n_bytes < 2**62
        else min_partitions
    )
    return (
        df.repartition(n_partitions)
        if 0 < 2 * df.select().rdd.getNumPartitions() <= n_partitions
        else df
    )


def _build_string_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in [*columns, CORRUPT_RECORD_COLUMN]]
    )


def _flag_malformed_records(df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Keep the text of records with extra fields or an unclosed quote. Missing trailing fields are allowed.

    An unclosed quote in the last column turns the rest of the file into one field, so the field count still
    matches. This is detected when that field ends in a complete line with as many fields as the header.
    """
    *fields, corrupt_record = map(col, df.columns)
    sep_pattern = "".join(
        rf"\x{{{ord(character):x}}}"
        for character in csv_format.separator.replace("\\t", "\t")
    )
    unquoted_pattern = rf"(?:(?!{sep_pattern})[^\n])*+"
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!"){unquoted_pattern})'
    is_short_record = corrupt_record.rlike(
        rf"\A[\r\n]*+{field_pattern}(?:{sep_pattern}{field_pattern}){{0,{len(fields) - 1}}}[\r\n]*\z"
    )
    has_unclosed_quote = fields[-1].endswith("\n") & fields[-1].rlike(
        rf"\n(?:{unquoted_pattern}{sep_pattern}){{{len(fields) - 1}}}{unquoted_pattern}\n\z"
    )
    malformed_text = when(~is_short_record, corrupt_record).when(
        has_unclosed_quote & lit(len(fields) > 1),
        concat_ws(csv_format.separator, *fields),
    )
    return df.withColumn(CORRUPT_RECORD_COLUMN, malformed_text)


def detect_encoding(spark: SparkSession, path: str | list[str]) -> str:
    """Return UTF-8 if every line under ``path`` is valid UTF-8, otherwise Latin-1, which accepts any bytes."""
    invalid_lines = spark.read.text(path).where(~is_valid_utf8("value"))
    return "UTF-8" if invalid_lines.isEmpty() else "ISO-8859-1"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV to a new directory. Nulls and empty strings are both written as empty fields."""
    # Quote single-column output, or an empty field would become a blank line, which readers skip.
    options = {"emptyValue": "", "lineSep": "\n", "quoteAll": len(df.columns) == 1}
    # Cast timestamps to strings so that fractional seconds are written only when non-zero.
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampType | TimestampNTZType)
    ]
    df.withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
    ).write.options(**DIALECT_OPTIONS, **options).csv(folder)
