"""Subcommands that load, prepare, list and export tables."""

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from understudy.cli import options
from understudy.cli.options import (
    CSV,
    TRIGGER_INTERVAL,
    MISSING,
    OVERWRITE,
    RUN_LOG_OPTIONS,
    SEED,
    STORED_TABLE,
    names,
    option,
)
from understudy.operators.anonymisation import ReplacementConfig
from understudy.plans import catalog, ingestion, preparation
from understudy.sources.tables import read_rows, stream_parquet
from understudy.sources.warehouse import STAGES, VersionedOutput, Warehouse
from understudy.streaming import intake

commands = options.Commands()

INGEST_OPTIONS = (
    option("dataset", "the name of its data model"),
    option("path", "a CSV file or a folder of them"),
)
ANONYMISERS = (
    names("--anonymisers", "applied in this order"),
    option(
        "--name-pool", "a table with name_id, name_kind (first or last) and name_text"
    ),
    SEED,
)


def _build_replacements(warehouse: Warehouse, args: Namespace) -> ReplacementConfig:
    return ReplacementConfig(
        read_rows(warehouse.spark, args.name_pool) if args.name_pool else None,
        args.seed,
    )


@commands.add(*INGEST_OPTIONS, *CSV, options.DATE_FORMATS)
def validate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Validate CSV input against its data model."""
    model = warehouse.config.model(args.dataset)
    return ingestion.validate_delivery(
        warehouse.spark, model, args.path, options.csv_format(args), args.date_formats
    )


@commands.add(*INGEST_OPTIONS, *CSV, options.DATE_FORMATS, *RUN_LOG_OPTIONS)
def load(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Load CSV input into the raw stage using its data model."""
    csv_format = options.csv_format(args)
    return ingestion.load_delivery(
        warehouse,
        args.dataset,
        args.path,
        csv_format,
        args.date_formats,
        options.remarks(args),
    )


@commands.add(
    *INGEST_OPTIONS,
    *CSV,
    options.DATE_FORMATS,
    option("--files-per-batch", type=int),
    TRIGGER_INTERVAL,
)
def watch_deliveries(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Append CSV files to the raw stage as they arrive in a folder."""
    ingest_args = (
        args.files_per_batch,
        args.every,
        options.csv_format(args),
        args.date_formats,
    )
    return intake.ingest_deliveries(warehouse, args.dataset, args.path, *ingest_args)


@commands.add(option("table"), option("path"), *CSV, MISSING, *RUN_LOG_OPTIONS)
def load_untyped(warehouse: Warehouse, args: Namespace) -> str:
    """Load a CSV file that has no data model into the raw stage as string columns."""
    raw_df = ingestion.read_untyped(
        warehouse.spark, args.path, options.csv_format(args), args.missing
    )
    dropped_columns = ingestion.store_untyped(
        warehouse, args.table, raw_df, options.remarks(args)
    )
    return f"wholly missing columns, left out: {', '.join(dropped_columns) or 'none'}"


@commands.add(*STORED_TABLE, option("path"))
def attach(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Register Parquet files with an id column as a table in a stage, without copying them."""
    table = warehouse.table(args.stage, args.table)
    table.attach(args.path)
    return table


@commands.add(
    *STORED_TABLE,
    option("suffix"),
    *ANONYMISERS,
    option("--to", choices=STAGES, default="input"),
    OVERWRITE,
    *RUN_LOG_OPTIONS,
)
def anonymise(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Copy a table to another stage, with personal names replaced."""
    anonymise_args = (
        args.anonymisers,
        _build_replacements(warehouse, args),
        args.to,
        args.overwrite,
        options.remarks(args),
    )
    return preparation.anonymise_table(
        warehouse, args.stage, args.table, args.suffix, *anonymise_args
    )


@commands.add(
    option("path", "a folder in which Parquet files arrive"),
    option("table"),
    *ANONYMISERS,
    TRIGGER_INTERVAL,
)
def watch_records(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Anonymise records as they arrive and append them to the input stage."""
    stream_df = stream_parquet(warehouse.spark, args.path)
    replacements = _build_replacements(warehouse, args)
    return intake.anonymise_arrivals(
        warehouse, stream_df, args.table, args.anonymisers, replacements, args.every
    )


@commands.add(
    *STORED_TABLE,
    option("suffix"),
    option("--donors", "a table of the pregen stage", required=True),
    names("--fields", "the fields to replace", required=True),
    SEED,
    OVERWRITE,
    *RUN_LOG_OPTIONS,
)
def augment(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Replace the given fields in each row with values from one random pregenerated record."""
    kwargs = {
        "seed": args.seed,
        "overwrite": args.overwrite,
        "remarks": options.remarks(args),
    }
    return preparation.augment_table(
        warehouse,
        args.stage,
        args.table,
        args.donors,
        args.fields,
        args.suffix,
        **kwargs,
    )


@commands.add(
    *STORED_TABLE,
    names("--leave-out", "columns to omit"),
    option("--only", "a single column to export"),
)
def export(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Export a table, or one of its columns, as CSV."""
    return catalog.export_csv(
        warehouse, args.stage, args.table, args.leave_out, args.only
    )


@commands.add()
def tables(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the tables in every stage."""
    inventory_df = catalog.build_inventory(warehouse).orderBy("stage", "table_name")
    return inventory_df.withColumn("size", catalog.format_size(inventory_df.size_bytes))


@commands.add()
def stale(warehouse: Warehouse, args: Namespace) -> list[str]:
    """List stale version folders left by previous runs, for manual cleanup."""
    return warehouse.stale_folders()


@commands.add()
def log(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the run log, latest run first."""
    return warehouse.log.read().orderBy("finished_at", ascending=False)
