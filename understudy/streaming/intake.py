"""Stateless streaming jobs: ingestion, anonymisation and screening for copies of real rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from understudy.operators.anonymisation import ReplacementConfig, anonymise
from understudy.operators.cleaning import Delivery
from understudy.operators.evaluation.matches import with_real_matches
from understudy.schema import ROW_ID, data_columns
from understudy.session import run_in_parallel
from understudy.sources.csv_files import CsvFormat, repartition_by_size, stream_records
from understudy.sources.warehouse import Warehouse
from understudy.streaming import batches


def ingest_deliveries(
    warehouse: Warehouse,
    dataset: str,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    csv: CsvFormat = CsvFormat(),
    date_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Append CSV files arriving in ``folder`` to the dataset's raw table and quarantine rejected rows.

    Each file must have a header with ``id`` followed by the model's fields. Source row IDs are preserved.
    """
    model = warehouse.config.model(dataset)
    target = warehouse.table("raw", dataset)
    quarantine = warehouse.quarantine(dataset)

    def write_batch(batch_df: DataFrame, recipe: str) -> None:
        delivery = Delivery.of(
            repartition_by_size(batch_df), model, date_formats
        ).materialised()
        run_in_parallel(
            warehouse.spark,
            lambda: target.write(
                delivery.accepted(col(ROW_ID).try_cast("bigint")), recipe, append=True
            ),
            lambda: quarantine.write(delivery.rejected(), recipe, append=True),
        )

    raw_df = stream_records(
        warehouse.spark, folder, [ROW_ID, *model.names], files_per_batch, csv
    )
    return batches.start(raw_df, warehouse, f"ingest/{dataset}", write_batch, every)


def anonymise_arrivals(
    warehouse: Warehouse,
    rows: DataFrame,
    table: str,
    anonymisers: Sequence[str],
    replacements: ReplacementConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Anonymise incoming rows and append them to an input-stage table. Replacement names match those of a batch run."""
    target = warehouse.table("input", table)
    anonymised_df = anonymise(
        rows, anonymisers, warehouse.config.allowed_anonymisers(table), replacements
    )

    def write_batch(batch_df: DataFrame, recipe: str) -> None:
        target.write(batch_df, recipe, append=True)

    return batches.start(
        anonymised_df, warehouse, f"anonymise/{table}", write_batch, every
    )


def guard_against_copies(
    warehouse: Warehouse,
    synthetic: DataFrame,
    real: DataFrame,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming synthetic rows to a synth-stage table, quarantining any that match a real row."""
    target = warehouse.table("synth", table)
    quarantine = warehouse.quarantine(table)

    def write_batch(batch_df: DataFrame, recipe: str) -> None:
        flagged_df = with_real_matches(batch_df, real, data_columns(batch_df))
        is_copy = col("real_matches").isNotNull()
        run_in_parallel(
            warehouse.spark,
            lambda: target.write(
                flagged_df.where(~is_copy).drop("real_matches"), recipe, append=True
            ),
            lambda: quarantine.write(flagged_df.where(is_copy), recipe, append=True),
        )

    return batches.start(synthetic, warehouse, f"guard/{table}", write_batch, every)
