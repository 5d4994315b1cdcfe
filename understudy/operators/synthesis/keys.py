"""Generate synthetic candidate keys from the row number and the column's range."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from understudy.functions import draws
from understudy.functions.columns import integer_divide
from understudy.functions.parsing import MAX_SSN
from understudy.functions.values import stored_value
from understudy.operators.synthesis.attributes import Attribute
from understudy.schema import DataType


def generate_candidate_key(
    attribute: Attribute, row_index: Column, n_rows: int, seed: int
) -> Column:
    """Generate the key for the zero-based ``row_index`` in a table of ``n_rows`` rows.

    Integers are sequential from 0. Floats and timestamps are evenly spaced over their range. SSNs
    are spread over the full nine-digit range and permuted. Strings are random letters followed by
    the row index.
    """
    stream = f"key/{attribute.name}"
    low, high = attribute.minimum, attribute.maximum
    match attribute.data_type:
        case DataType.INTEGER:
            value = row_index
        case DataType.STRING:
            length = lit(draw_common_length(attribute, seed))
            value = concat(
                draws.random_letters(length, seed, stream, row_index),
                row_index.cast("string"),
            )
        case DataType.SSN:
            if n_rows > MAX_SSN:
                raise ValueError(f"there are not {n_rows:,} different identity numbers")
            permuted_index = draws.permute_index(
                row_index, max(n_rows, 1), seed, stream
            )
            value = integer_divide(permuted_index * MAX_SSN, lit(max(n_rows - 1, 1)))
        case _ if low is None:
            value = lit(None)
        case DataType.FLOAT:
            value = low + row_index * float(high - low) / n_rows
        case DataType.DATETIME:
            value = int(low) + integer_divide(
                row_index.cast("decimal(19,0)") * int(high - low), lit(n_rows)
            )
    return stored_value(value, attribute.data_type)


def draw_common_length(attribute: Attribute, seed: int) -> int:
    """Sample one string length for all rows from the column's length range. Return 1 if it has no values."""
    if attribute.minimum is None:
        return 1
    return draws.create_rng(seed, f"length/{attribute.name}").randint(
        int(attribute.minimum), int(attribute.maximum)
    )
