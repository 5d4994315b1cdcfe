"""Column data types and roles."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

ROW_ID = "id"

# Column that holds the text of a CSV record that could not be parsed.
CORRUPT_RECORD_COLUMN = "malformed_record"


class DataType(StrEnum):
    INTEGER = "Integer"
    FLOAT = "Float"
    STRING = "String"
    DATETIME = "DateTime"
    SSN = "SocialSecurityNumber"


@dataclass(frozen=True)
class ColumnSpec:
    """A column's data type and modelling role, either declared or inferred."""

    name: str
    data_type: DataType
    is_categorical: bool = False
    is_key: bool = False

    @property
    def is_free_text(self) -> bool:
        return self.data_type is DataType.STRING and not self.is_categorical


def data_columns(df: DataFrame) -> list[str]:
    """Return the column names of ``df``, excluding the row ID, which is never treated as data."""
    return [name for name in df.columns if name.lower() != ROW_ID]


def require_columns(
    df: DataFrame, columns: list[str], table_name: str = "the table"
) -> None:
    """Raise ValueError if any name in ``columns`` is not a data column of ``df``."""
    missing_columns = [name for name in columns if name not in data_columns(df)]
    if missing_columns:
        raise ValueError(
            f"{table_name} has no data column {', '.join(map(repr, missing_columns))}"
        )
