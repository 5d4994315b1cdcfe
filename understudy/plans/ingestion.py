"""Ingesting CSV deliveries into the raw stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from understudy.operators import cleaning
from understudy.operators.cleaning import Delivery
from understudy.operators.sampling import renumbered
from understudy.plans.runs import Remarks, Run
from understudy.session import run_in_parallel, memoise
from understudy.sources.csv_files import CsvFormat, read_records_strict, read_records
from understudy.sources.data_model import DataModel
from understudy.sources.warehouse import VersionedOutput, Warehouse, compute_recipe_hash


def validate_delivery(
    spark: SparkSession,
    model: DataModel,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Validate each field of a delivery against its data model without loading it into the warehouse."""
    return Delivery.of(
        read_records(spark, path, csv_format), model, date_formats
    ).report()


def load_delivery(
    warehouse: Warehouse,
    dataset: str,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    date_formats: Sequence[str] = (),
    remarks: Remarks = Remarks(),
) -> VersionedOutput:
    """Overwrite a dataset's raw table with a delivery, cast to the types in its data model.

    Malformed records and rows missing a required field are quarantined, and the ``<dataset>/cells``
    report counts the values that could not be parsed. Loaded rows are assigned new row IDs.
    """
    run = Run(warehouse, remarks)
    model = warehouse.config.model(dataset)
    get_delivery = memoise(
        Delivery.of(
            read_records(warehouse.spark, path, csv_format), model, date_formats
        ).materialised
    )
    recipe_hash = compute_recipe_hash(
        warehouse.files.fingerprint([path]), model, csv_format, date_formats
    )
    table = warehouse.table("raw", dataset)
    run_in_parallel(
        warehouse.spark,
        lambda: table.write(
            lambda: get_delivery().accepted(monotonically_increasing_id()), recipe_hash
        ),
        lambda: warehouse.quarantine(dataset).write(
            lambda: get_delivery().rejected(), recipe_hash, append=True
        ),
        lambda: warehouse.report(f"{dataset}/cells").write(
            lambda: get_delivery().report(), recipe_hash
        ),
    )
    run.log(table, source_table=path, subtype="original")
    return table


def read_untyped(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(encoding=None),
    extra_markers: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file that has no data model into cleaned string columns."""
    return cleaning.clean_cells(
        read_records_strict(spark, path, csv_format), extra_markers
    )


def store_untyped(
    warehouse: Warehouse, name: str, cleaned_df: DataFrame, remarks: Remarks = Remarks()
) -> list[str]:
    """Write cleaned data to the raw stage with new row IDs, dropping all-null columns and returning their names."""
    run = Run(warehouse, remarks)
    table = warehouse.table("raw", name)
    all_null_columns = cleaning.find_all_null_columns(cleaned_df)
    table.write(renumbered(cleaned_df.drop(*all_null_columns)))
    run.log(table, subtype="untyped", dropped_columns=all_null_columns)
    return all_null_columns
