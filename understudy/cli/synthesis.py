"""Subcommands that generate synthetic tables and exchange data with an external text model."""

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from understudy.cli import options
from understudy.cli.options import (
    CSV,
    TRIGGER_INTERVAL,
    MISSING,
    RUN_LOG_OPTIONS,
    SEED,
    STORED_TABLE,
    Option,
    names,
    option,
    boolean_option,
)
from understudy.operators.inference import CATEGORY_THRESHOLD
from understudy.operators.synthesis.attributes import DeclaredDomains, domains_table
from understudy.operators.synthesis.description import Layout, Mode, Settings
from understudy.plans import synthesis, text
from understudy.plans.release import release_delivery
from understudy.schema import DataType
from understudy.sources.descriptions import load_description, read_declared_domains
from understudy.sources.tables import read_rows, stream_parquet
from understudy.sources.warehouse import VersionedOutput, Warehouse
from understudy.streaming import intake, totals

commands = options.Commands()

MODES = [mode.value for mode in Mode]
ROLES = ("categorical", "not-categorical", "keys", "not-keys")
ROWS = option(
    "--rows", "how many to make; by default as many as were described", type=int
)
LAYOUT = option(
    "--layout",
    "of the description",
    choices=[layout.value for layout in Layout],
    default=Layout.DOCUMENT,
)
UNTYPED_FILE = (
    option("path"),
    *CSV,
    MISSING,
    options.DATE_FORMATS,
    option(
        "--category-threshold",
        "the most values of a category",
        type=int,
        default=CATEGORY_THRESHOLD,
    ),
    names("--types", f"column=type, of {', '.join(DataType)}"),
    *(names(f"--{role}", "overrules the inferred role") for role in ROLES),
)
SAMPLES = (
    option("path", "Parquet with sample_id, run_name, sampled_at and sample_text"),
    option("run_name", "the name under which the corpus was built"),
    option("table", "the table of the pregen stage to append to"),
)


def _bins_option(default: int | str) -> Option:
    def parse_bins(value: str) -> int | str:
        return int(value) if value.isdigit() else value

    return option(
        "--bins",
        "a number, or a rule: fd, sturges or auto",
        type=parse_bins,
        default=default,
    )


def _settings_options(defaults: Settings) -> tuple[Option, ...]:
    return (
        option(
            "--epsilon",
            "the privacy budget; 0 turns the noise off",
            type=float,
            default=defaults.epsilon,
        ),
        option(
            "--degree",
            "parents per column; 0 chooses them",
            type=int,
            default=defaults.degree,
        ),
        _bins_option(defaults.bins),
        LAYOUT,
        option("--domains", "a JSON file of declared categories and ranges"),
        boolean_option(
            "--split-budget", "in correlated mode, spend epsilon once in all, not twice"
        ),
        option(
            "--noise-seed",
            "makes the noise repeatable, and so removable: for trials only",
            type=int,
        ),
        SEED,
    )


def _build_settings(warehouse: Warehouse, args: Namespace) -> Settings:
    declared_domains = (
        read_declared_domains(warehouse.spark, args.domains)
        if args.domains
        else DeclaredDomains()
    )
    settings_args = (
        args.epsilon,
        args.degree or None,
        args.bins,
        declared_domains,
        args.split_budget,
    )
    return Settings(*settings_args, seed=args.noise_seed, layout=Layout(args.layout))


def _build_untyped_file(args: Namespace) -> synthesis.UntypedFile:
    return synthesis.UntypedFile(
        args.path,
        options.csv_format(args),
        args.missing,
        args.date_formats,
        args.category_threshold,
        types={
            name: DataType(value)
            for name, value in _parse_assignments(args.types).items()
        },
        categorical=dict.fromkeys(args.categorical, True)
        | dict.fromkeys(args.not_categorical, False),
        keys=dict.fromkeys(args.keys, True) | dict.fromkeys(args.not_keys, False),
    )


def _parse_assignments(pairs: list[str]) -> dict[str, str]:
    """Parse ``name=value`` pairs; a name without a value maps to itself."""
    return {
        name: value or name
        for name, _, value in (pair.partition("=") for pair in pairs)
    }


@commands.add(
    *STORED_TABLE,
    option("mode", choices=[*MODES, synthesis.ALL_MODES]),
    option("suffix"),
    *_settings_options(Settings()),
    *RUN_LOG_OPTIONS,
)
def synthesise(warehouse: Warehouse, args: Namespace) -> list[VersionedOutput]:
    """Describe a stored table and generate a synthetic table with the same row count."""
    synthesis_args = _build_settings(warehouse, args), args.seed, options.remarks(args)
    return list(
        synthesis.synthesise_table(
            warehouse, args.stage, args.table, args.mode, args.suffix, *synthesis_args
        ).values()
    )


@commands.add(option("name"), *UNTYPED_FILE, _bins_option("fd"), LAYOUT)
def describe_csv(
    warehouse: Warehouse, args: Namespace
) -> list[DataFrame | VersionedOutput]:
    """Infer column types, roles and distributions for a CSV file with no data model, without adding noise."""
    bins_df = synthesis.describe_csv(
        warehouse, args.name, _build_untyped_file(args), args.bins, args.layout
    )
    return [bins_df.orderBy("column_name", "bin"), warehouse.description(args.name)]


@commands.add(
    option("name"),
    *UNTYPED_FILE,
    option("--mode", choices=MODES, default=Mode.CORRELATED),
    *_settings_options(synthesis.UNTYPED_SETTINGS),
    ROWS,
    *RUN_LOG_OPTIONS,
)
def synthesise_csv(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Generate a privacy-preserving synthetic version of a CSV file that has no data model."""
    synthesis_args = (
        args.mode,
        _build_settings(warehouse, args),
        args.rows,
        args.seed,
        options.remarks(args),
    )
    return synthesis.synthesise_csv(
        warehouse, args.name, _build_untyped_file(args), *synthesis_args
    )


@commands.add(option("path", "a description file"))
def show_description(warehouse: Warehouse, args: Namespace) -> list[DataFrame | str]:
    """Print the domains of a saved description and its Bayesian network, if it has one."""
    description = load_description(warehouse.spark, args.path)
    families = description.network.families() if description.network else []
    lines = (
        f"{child} <- {', '.join(parents) or '(root)'}" for child, parents in families
    )
    return [domains_table(warehouse.spark, description.domains), *lines]


@commands.add(
    option("name"),
    option("path", "a description file"),
    ROWS,
    option("--mode", choices=MODES),
    boolean_option(
        "--with-missing",
        "also blank the columns outside the network at their missing rates",
    ),
    SEED,
)
def generate(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Generate and export any number of synthetic rows from a saved description."""
    generation_args = args.rows, args.mode, args.seed, args.with_missing
    return synthesis.generate_from_file(
        warehouse, args.name, args.path, *generation_args
    )


@commands.add(
    option("dataset"),
    option("path"),
    option("suffix"),
    option("--donors", "a table of the pregen stage", required=True),
    names(
        "--fields", "the fields to fill, as field or field=donor_field", required=True
    ),
    *_settings_options(Settings()),
    *CSV,
    options.DATE_FORMATS,
    *RUN_LOG_OPTIONS,
)
def release(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Run the end-to-end pipeline from CSV input to a shareable table."""
    dataset_args = (
        args.dataset,
        args.path,
        args.donors,
        _parse_assignments(args.fields),
        args.suffix,
    )
    run_args = (
        options.csv_format(args),
        _build_settings(warehouse, args),
        args.seed,
        options.remarks(args),
    )
    return release_delivery(warehouse, *dataset_args, *run_args, args.date_formats)


@commands.add(
    option("path", "a folder in which Parquet files arrive"),
    option("real"),
    option("table"),
    TRIGGER_INTERVAL,
)
def watch_copies(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Append synthetic rows to the synth stage as they arrive, excluding copies of real rows."""
    synthetic_df = stream_parquet(warehouse.spark, args.path)
    real_df = read_rows(warehouse.spark, args.real)
    return intake.guard_against_copies(
        warehouse, synthetic_df, real_df, args.table, args.every
    )


@commands.add(
    *STORED_TABLE,
    option("run_name"),
    names("--fields", "a line each", required=True),
    *RUN_LOG_OPTIONS,
)
def build_corpus(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Write a corpus of marker-delimited records for fine-tuning a text model."""
    text.build_corpus(
        warehouse,
        args.stage,
        args.table,
        args.fields,
        args.run_name,
        options.remarks(args),
    )
    return text.corpus_export(warehouse, args.run_name)


@commands.add(*SAMPLES, *RUN_LOG_OPTIONS)
def load_samples(warehouse: Warehouse, args: Namespace) -> VersionedOutput:
    """Append the valid records from a text model's samples to the pregen stage."""
    samples_df = warehouse.spark.read.parquet(args.path)
    return text.load_samples(
        warehouse, samples_df, args.run_name, args.table, options.remarks(args)
    )


@commands.add(*SAMPLES, TRIGGER_INTERVAL)
def watch_samples(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Parse a text model's samples as they arrive and update its yield metrics."""
    samples_df = stream_parquet(warehouse.spark, args.path)
    return totals.track_samples(
        warehouse, samples_df, args.run_name, args.table, args.every
    )
