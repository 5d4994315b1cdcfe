"""Parse and validate the raw string columns of a delivery into typed rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, count_if, lit, struct, when

from understudy.functions import parsing
from understudy.functions.columns import col
from understudy.operators.reshape import (
    break_codegen_stage,
    summarise_columns,
    with_columns_in_batches,
)
from understudy.schema import CORRUPT_RECORD_COLUMN, ROW_ID, DataType, data_columns
from understudy.session import materialise
from understudy.sources.data_model import DataModel, Field

PARSERS_PER_METHOD = 4


def _match_headers(raw_df: DataFrame, model: DataModel) -> DataFrame:
    """Trim and lower-case headers, raise on any not in the model, and add missing fields as null columns."""
    headers = [name.strip().lower() for name in raw_df.columns]
    unknown_headers = [
        name
        for name in headers
        if name not in [ROW_ID, CORRUPT_RECORD_COLUMN, *model.names]
    ]
    if unknown_headers:
        raise ValueError(
            f"data model {model.name!r} has no field {', '.join(map(repr, unknown_headers))}"
        )
    missing_columns = {
        name: lit(None).cast("string")
        for name in [ROW_ID, *model.names]
        if name not in headers
    }
    return raw_df.toDF(*headers).withColumns(missing_columns)


def _cast_to_field_type(
    text: Column, field: Field, date_formats: Sequence[str]
) -> Column:
    if field.is_boolean:
        return parsing.parse_boolean(text)
    if field.data_type is DataType.INTEGER:
        return parsing.parse_integer(text)
    if field.data_type is DataType.DATETIME:
        return parsing.parse_timestamp(text, date_formats)
    return text


@dataclass(frozen=True)
class Delivery:
    """Raw input parsed once against a data model and shared by all downstream outputs.

    In addition to the row ID and typed fields, ``rows`` flags empty and whitespace-padded values. It
    also retains the raw values of rejected rows: corrupt records and rows with an empty required field.
    """

    model: DataModel
    rows: DataFrame

    @classmethod
    def of(
        cls, raw_df: DataFrame, model: DataModel, date_formats: Sequence[str] = ()
    ) -> "Delivery":
        trim_exprs = {
            f"_text{index}": parsing.trim(col(name))
            for index, name in enumerate(model.names)
        }
        trimmed_df = _match_headers(raw_df, model).withColumns(trim_exprs)
        trimmed_cols = dict(zip(model.names, map(F.col, trim_exprs)))
        required_fields = [field.name for field in model.fields if field.required]
        empty_fields = concat_ws(
            ",", *(when(trimmed_cols[name] == "", name) for name in required_fields)
        )
        is_rejected = empty_fields != ""
        reasons = [empty_fields.alias("empty_fields")]
        if CORRUPT_RECORD_COLUMN in raw_df.columns:
            is_rejected = is_rejected | F.col(CORRUPT_RECORD_COLUMN).isNotNull()
            reasons = [*reasons, CORRUPT_RECORD_COLUMN]
        raw_record = struct(ROW_ID, *map(col, model.names), *reasons)
        flagged_df = break_codegen_stage(trimmed_df).select(
            ROW_ID,
            *(trimmed_cols[name].alias(name) for name in model.names),
            array(*(trimmed_cols[name] == "" for name in model.names)).alias("_empty"),
            array(*(trimmed_cols[name] != col(name) for name in model.names)).alias(
                "_padded"
            ),
            is_rejected.alias("_is_rejected"),
            when(is_rejected, raw_record).alias("_original"),
        )
        fields_to_cast = [
            field for field in model.fields if field.spark_type != "string"
        ]
        cast_exprs = {
            field.name: _cast_to_field_type(col(field.name), field, date_formats)
            for field in fields_to_cast
        }
        return cls(
            model, with_columns_in_batches(flagged_df, cast_exprs, PARSERS_PER_METHOD)
        )

    def materialised(self) -> "Delivery":
        return replace(self, rows=materialise(self.rows))

    def accepted(self, row_id: Column) -> DataFrame:
        """Return the rows that passed validation, trimmed and typed. Unparseable values are null."""
        return self.rows.where("NOT _is_rejected").select(
            row_id.alias(ROW_ID), *map(col, self.model.names)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their raw values and rejection reasons."""
        return self.rows.where("_is_rejected").select("_original.*")

    def report(self) -> DataFrame:
        """Count the empty, unparseable, valid and whitespace-padded values in each field."""

        def field_metrics(index: int, field: Field) -> list[Column]:
            is_empty = F.col("_empty")[index]
            is_null = col(field.name).isNull()
            return [
                lit(field.required).alias("required"),
                count_if(is_empty).alias("n_empty"),
                count_if(~is_empty & is_null).alias("n_unreadable"),
                count_if(~is_empty & ~is_null).alias("n_valid"),
                count_if(F.col("_padded")[index]).alias("n_padded"),
            ]

        metrics_by_field = {
            field.name: field_metrics(index, field)
            for index, field in enumerate(self.model.fields)
        }
        passes = (F.col("n_unreadable") == 0) & ~(
            F.col("required") & (F.col("n_empty") > 0)
        )
        report_df = summarise_columns(break_codegen_stage(self.rows), metrics_by_field)
        return report_df.withColumnRenamed("column_name", "field_name").withColumn(
            "passes", passes
        )


def clean_cells(raw_df: DataFrame, extra_markers: Sequence[str] = ()) -> DataFrame:
    """Strip leading spaces and convert missing-value markers to null, for tables without a data model."""
    return raw_df.withColumns(
        {
            name: parsing.clean_cell(col(name), extra_markers)
            for name in data_columns(raw_df)
        }
    )


def find_all_null_columns(df: DataFrame) -> list[str]:
    """Return the names of the data columns that contain only nulls."""
    names = data_columns(df)
    non_null_counts = df.agg(*(F.count(col(name)) for name in names)).first()
    return [name for name, count in zip(names, non_null_counts) if count == 0]
