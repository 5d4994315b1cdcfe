"""Data model definitions and the configuration folder they are loaded from.

A model is a JSON object that maps each field name to a synthesis code and a storage code:
``{"gender": ["str_cat", "pny_str_opt"]}``. An optional third element, ``"key"``, marks the field
as a unique key.
"""

import json
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from understudy.functions.columns import col
from understudy.schema import ROW_ID, ColumnSpec, DataType

BUNDLED_CONFIG = Path(__file__).parent.parent / "config"

# Maps each synthesis code in a model file to (data type, is categorical).
SYNTHESIS_CODES = {
    "str_cat": (DataType.STRING, True),
    "str_bool_cat": (DataType.STRING, True),
    "str_not_cat": (DataType.STRING, False),
    "int_cat": (DataType.INTEGER, True),
    "int_not_cat": (DataType.INTEGER, False),
    "datetime_cat": (DataType.DATETIME, True),
    "datetime_not_cat": (DataType.DATETIME, False),
    "ignore_column": (DataType.STRING, False),
}

# Valid storage codes in a model file. The "_req" suffix marks a required field.
STORAGE_CODES = (
    "pny_str_req",
    "pny_long_str_req",
    "pny_str_opt",
    "pny_long_str_opt",
    "pny_datetime_opt",
    "pny_bool_opt",
    "pny_int_opt",
)

SPARK_TYPES = {
    DataType.STRING: "string",
    DataType.INTEGER: "bigint",
    DataType.DATETIME: "timestamp_ntz",
}


@dataclass(frozen=True, kw_only=True)
class Field(ColumnSpec):
    code: str
    required: bool

    @classmethod
    def declared(cls, name: str, codes: list[str]) -> "Field":
        match codes:
            case [str(code), str(storage), *role] if (
                code in SYNTHESIS_CODES and storage in STORAGE_CODES
            ):
                if role in ([], ["key"]):
                    required = storage.endswith("_req")
                    return cls(
                        name.lower(),
                        *SYNTHESIS_CODES[code],
                        bool(role),
                        code=code,
                        required=required,
                    )
        raise ValueError(f"field {name!r} has unknown type codes {codes}")

    @property
    def is_boolean(self) -> bool:
        return self.code == "str_bool_cat"

    @property
    def spark_type(self) -> str:
        return "boolean" if self.is_boolean else SPARK_TYPES[self.data_type]


@dataclass(frozen=True)
class DataModel:
    name: str
    fields: tuple[Field, ...]

    @classmethod
    def from_file(cls, path: Path) -> "DataModel":
        try:
            field_codes = json.loads(path.read_text(encoding="utf-8"))
            return cls(
                path.stem,
                tuple(
                    Field.declared(name, codes) for name, codes in field_codes.items()
                ),
            )
        except ValueError as error:
            raise ValueError(f"data model {path}: {error}") from error

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def modelled(self) -> list[Field]:
        """The fields that are profiled and synthesised."""
        return [field for field in self.fields if field.code != "ignore_column"]

    def code_counts(self) -> dict[str, int]:
        """Count fields by synthesis code for the run log, combining the two datetime codes."""
        counts = Counter(field.code for field in self.fields)
        str_int_counts = {
            code: counts[code]
            for code in ("str_cat", "str_not_cat", "int_cat", "int_not_cat")
        }
        return {
            **str_int_counts,
            "datetimes": counts["datetime_cat"] + counts["datetime_not_cat"],
        }

    def project(self, df: DataFrame) -> DataFrame:
        """Select the row ID and the model's fields, cast to their declared types. Missing fields are null."""
        columns = (
            (col(field.name) if field.name in df.columns else lit(None))
            .cast(field.spark_type)
            .alias(field.name)
            for field in self.fields
        )
        return df.select(ROW_ID, *columns)


@dataclass(frozen=True)
class Config:
    """A folder with ``models/<dataset>.json``, ``domains/<dataset>.json`` and ``anonymisers.json``."""

    folder: Path = BUNDLED_CONFIG

    def datasets(self) -> list[str]:
        return sorted(path.stem for path in (self.folder / "models").glob("*.json"))

    def model(self, dataset: str) -> DataModel:
        if dataset not in self.datasets():
            raise ValueError(
                f"no data model {dataset!r} in {self.folder}; there are {self.datasets()}"
            )
        return DataModel.from_file(self.folder / "models" / f"{dataset}.json")

    def model_of(self, table: str) -> DataModel:
        """Return the model whose name is the longest prefix of the table name."""
        matches = [dataset for dataset in self.datasets() if table.startswith(dataset)]
        return self.model(max(matches, key=len, default=table))

    def allowed_anonymisers(self, table: str) -> list[str]:
        allowed = json.loads(
            (self.folder / "anonymisers.json").read_text(encoding="utf-8")
        )
        return allowed.get(self.model_of(table).name, [])

    def domains_file(self, dataset: str) -> Path:
        return self.folder / "domains" / f"{dataset}.json"
