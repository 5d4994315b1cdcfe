"""Conversions between a column's storage representation and its modelling representation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from understudy.functions import parsing
from understudy.functions.columns import (
    col,
    epoch_seconds,
    finite_or_null,
    from_epoch_seconds,
    empty_to_null,
    to_bigint,
)
from understudy.schema import ColumnSpec, DataType


def modelled_value(spec: ColumnSpec) -> Column:
    """Convert a column to the representation used for counting and binning, normalising missing values to null.

    Timestamps become epoch seconds, SSNs become integers and booleans become strings.
    """
    stored = col(spec.name)
    match spec.data_type:
        case DataType.INTEGER:
            return stored.try_cast("bigint")
        case DataType.FLOAT:
            return finite_or_null(stored) + 0.0
        case DataType.DATETIME:
            return epoch_seconds(stored)
        case DataType.SSN:
            return parsing.parse_ssn(stored.cast("string"))
        case DataType.STRING:
            return empty_to_null(stored)


def stored_value(value: Column, data_type: DataType) -> Column:
    """Convert the output of `modelled_value`, or a string category label, back to its storage type."""
    match data_type:
        case DataType.INTEGER:
            return value.cast("bigint")
        case DataType.FLOAT:
            return value.cast("double")
        case DataType.DATETIME:
            return from_epoch_seconds(value)
        case DataType.SSN:
            return parsing.format_ssn(value.cast("bigint"))
        case DataType.STRING:
            return value


def parsed_value(
    text: Column, data_type: DataType, date_formats: Sequence[str] = ()
) -> Column:
    """Parse a cleaned CSV field into its storage type."""
    match data_type:
        case DataType.INTEGER:
            # Cast integer strings directly, since long keys would lose precision as doubles.
            exact_integer = when(
                text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint")
            )
            return exact_integer.otherwise(to_bigint(rint(parsing.parse_number(text))))
        case DataType.FLOAT:
            return parsing.parse_number(text)
        case DataType.DATETIME:
            return parsing.parse_timestamp(text, date_formats)
        case DataType.SSN:
            return parsing.format_ssn(parsing.parse_ssn(text))
        case DataType.STRING:
            return text
