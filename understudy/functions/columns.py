"""Column expression helpers. All are independent of the session time zone."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, from_json, lit, when

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MAX_DOUBLE = 1.7976931348623157e308
BIGINT_LIMIT = 2.0**63
ZERO_TOLERANCE = 1e-12


def col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or mapping, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = value.cast("double")
    return when(F.abs(value) <= MAX_DOUBLE, value)


def to_bigint(value: Column) -> Column:
    """Truncate a double to bigint, returning null if it is non-finite or out of range."""
    return when(
        (value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT), value.try_cast("bigint")
    )


def empty_to_null(value: Column) -> Column:
    """Cast to string, replacing empty strings with null."""
    text = value.cast("string")
    return when(text != "", text)


def epoch_seconds(timestamp: Column) -> Column:
    return (timestamp.cast("timestamp_ntz") - expr(EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    return expr(EPOCH) + seconds.cast("bigint").cast("interval second")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return call_function("div", dividend, divisor)


def snap_to_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Set values with magnitude below ``tolerance`` to zero to remove floating-point error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
