"""Align a synthetic table's column names and types with the real table's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from understudy.functions import parsing
from understudy.functions.columns import col, finite_or_null, to_bigint
from understudy.schema import ROW_ID


def align_schemas(
    real: DataFrame,
    fake: DataFrame,
    drop: Sequence[str] = (),
    carry: Sequence[str] = (ROW_ID,),
    keep_non_finite: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return both tables with the same data columns, using the real table's names and types.

    If the real table has all of the fake table's columns, only those are selected. Otherwise columns
    are matched by position. Columns in ``drop`` are dropped from both tables first; those in ``carry``
    are non-data columns and pass through unchanged. NaN and infinities in the fake table become null,
    unless ``keep_non_finite`` is set and the column already has the target type.
    """
    real, fake = real.drop(*drop), fake.drop(*drop)
    real_columns = [name for name in real.columns if name not in carry]
    fake_columns = [name for name in fake.columns if name not in carry]
    if set(fake_columns) <= set(real_columns):
        real_columns = fake_columns = [
            name for name in real_columns if name in fake_columns
        ]
    elif len(real_columns) != len(fake_columns):
        raise ValueError(
            f"cannot match {len(fake_columns)} fake columns to {len(real_columns)} real ones"
        )

    def align_column(fake_name: str, real_name: str) -> Column:
        source_type = fake.schema[fake_name].dataType
        target_type = real.schema[real_name].dataType
        return (
            col(fake_name)
            if keep_non_finite and source_type == target_type
            else _cast_or_null(col(fake_name), source_type, target_type)
        ).alias(real_name)

    return (
        real.select(
            *(name for name in carry if name in real.columns), *map(col, real_columns)
        ),
        fake.select(
            *(name for name in carry if name in fake.columns),
            *map(align_column, fake_columns, real_columns),
        ),
    )


def _cast_or_null(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast to the target type, returning null for unrepresentable values. Integer casts truncate toward zero."""
    if isinstance(source_type, StringType) and isinstance(
        target_type, TimestampNTZType
    ):
        return coalesce(parsing.parse_date(value), value.try_cast(target_type))
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        value = when(value.rlike(parsing.DECIMAL_NUMBER), value)
    if isinstance(target_type, IntegralType) and not isinstance(
        source_type, IntegralType
    ):
        truncated = to_bigint(value.try_cast("double"))
        value = (
            truncated
            if isinstance(source_type, FractionalType)
            else coalesce(value.try_cast("bigint"), truncated)
        )
    elif isinstance(target_type, FractionalType):
        value = when(finite_or_null(value.try_cast("double")).isNotNull(), value)
    return value.try_cast(target_type)
