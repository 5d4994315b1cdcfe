"""Describing a source table, generating synthetic data from the saved description, and comparing the two."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains

from understudy.functions.columns import col, collection_literal
from understudy.operators import inference
from understudy.operators.evaluation.comparison import KIND
from understudy.operators.synthesis import inspection
from understudy.operators.synthesis.attributes import Domains, learn_domains
from understudy.operators.synthesis.description import (
    Description,
    Layout,
    Mode,
    Settings,
    describe_tally,
)
from understudy.operators.synthesis.distributions import tally_table
from understudy.operators.synthesis.generation import generate
from understudy.operators.synthesis.tally import Tally
from understudy.plans.ingestion import read_untyped
from understudy.plans.runs import Remarks, Run
from understudy.schema import ROW_ID, DataType, data_columns
from understudy.session import run_in_parallel, materialise, memoise
from understudy.sources import descriptions
from understudy.sources.csv_files import CsvFormat
from understudy.sources.warehouse import VersionedOutput, Warehouse, compute_recipe_hash

ALL_MODES = "all"

# A node with three parents needs a four-way contingency table; Sturges' rule gives few enough bins to keep it manageable.
UNTYPED_SETTINGS = Settings(epsilon=0.1, degree=None, bins="sturges")


def store_description(
    warehouse: Warehouse,
    name: str,
    fit_description: Callable[[], Description],
    recipe_hash: str | None = None,
    layout: Layout = Layout.DOCUMENT,
) -> Description:
    """Save a description and reload it, so that downstream steps depend only on the saved file."""
    output = warehouse.description(name)
    version = output.publish(
        lambda folder: descriptions.save_description(fit_description(), folder, layout),
        recipe_hash,
    )
    return descriptions.load_description(
        warehouse.spark, f"{version.folder}/{descriptions.FILE_NAME}"
    )


def _inspection_steps(
    warehouse: Warehouse,
    name: str,
    get_source_stats: Callable[[], tuple[Tally, Domains]],
    synthetic_df: DataFrame,
    recipe_hash: str,
) -> list[Callable[[], object]]:
    """Return callables that write histogram and mutual information reports comparing the source with ``synthetic_df``."""
    get_synthetic_tally = memoise(
        lambda: tally_table(
            synthetic_df, get_source_stats()[1], degree=1
        ).materialised()
    )

    def compute_histograms() -> DataFrame:
        source_tally, domains = get_source_stats()
        return inspection.histograms(source_tally, get_synthetic_tally(), domains)

    def compute_mutual_information() -> DataFrame:
        source_tally, domains = get_source_stats()
        return inspection.mutual_information(
            source_tally, {"synthetic": get_synthetic_tally()}, domains
        ).drop(KIND)

    builders = {
        "histograms": compute_histograms,
        "mutual_information": compute_mutual_information,
    }
    return [
        partial(warehouse.report(f"{name}/{report_name}").write, builder, recipe_hash)
        for report_name, builder in builders.items()
    ]


class _SynthesisPipeline:
    """Pipeline steps for synthesising a warehouse table.

    Each step is skipped if its output is up to date. Source statistics are computed lazily, at most
    once, and shared across all modes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: VersionedOutput,
        modes: list[Mode],
        suffix: str,
        settings: Settings,
    ):
        self.warehouse = warehouse
        self.table = source.name
        self.suffix = suffix
        self.settings = settings
        self.model = warehouse.config.model_of(source.name)
        self.fingerprint = source.fingerprint()

        def compute_source_stats() -> tuple[Tally, Domains]:
            source_df = source.read()
            domains = learn_domains(
                source_df, self.model.modelled, settings.bins, settings.declared
            )
            degree = max(1, *(settings.degree_for(mode, domains) for mode in modes))
            return tally_table(source_df, domains, degree).materialised(), domains

        self.measured = memoise(compute_source_stats)

    def make(self, mode: Mode, seed: int) -> tuple[Description, VersionedOutput]:
        name = f"{self.table}_{mode}_{self.suffix}"
        recipe_hash = compute_recipe_hash(
            self.fingerprint, self.model, mode, self.settings
        )

        def fit_description() -> Description:
            return describe_tally(*self.measured(), mode, self.settings)

        description = store_description(
            self.warehouse, name, fit_description, recipe_hash, self.settings.layout
        )
        target = self.warehouse.table("synth", name)
        recipe_hash = compute_recipe_hash(
            self.warehouse.description(name).fingerprint(), seed
        )
        target.write(
            lambda: self.model.project(generate(description, mode, seed=seed)),
            recipe_hash,
        )
        return description, target

    def tally(self, target: VersionedOutput) -> Tally:
        return tally_table(target.read(), self.measured()[1], degree=1).materialised()

    def export_and_inspect(self, target: VersionedOutput) -> None:
        recipe_hash = target.fingerprint()
        export = self.warehouse.export(f"csv/synth/{target.name}")
        run_in_parallel(
            self.warehouse.spark,
            partial(export.write, target.read().drop(ROW_ID), recipe_hash, form="csv"),
            *_inspection_steps(
                self.warehouse, target.name, self.measured, target.read(), recipe_hash
            ),
        )


def synthesise_table(
    warehouse: Warehouse,
    stage: str,
    table: str,
    mode: Mode | str,
    suffix: str,
    settings: Settings = Settings(),
    seed: int = 0,
    remarks: Remarks = Remarks(),
) -> dict[Mode, VersionedOutput]:
    """Generate the synthetic table ``<table>_<mode>_<suffix>`` with the source's row count, for one mode or ``all``.

    Each mode also writes a description, a CSV export, a log entry, and histogram and mutual information
    reports comparing source and output. Rerunning with the same input skips completed steps.
    """
    modes = list(Mode) if mode == ALL_MODES else [Mode(mode)]
    run = Run(warehouse, remarks)
    pipeline = _SynthesisPipeline(
        warehouse, warehouse.table(stage, table), modes, suffix, settings
    )

    def synthesise(mode: Mode) -> VersionedOutput:
        description, target = pipeline.make(mode, seed)
        pipeline.export_and_inspect(target)
        metadata = {
            "epsilon_spent": description.epsilon_spent,
            **pipeline.model.code_counts(),
        }
        if mode is Mode.CORRELATED:
            metadata |= {
                "epsilon": settings.epsilon_for(mode),
                "degree": description.network.degree,
            }
        run.log(target, source_table=table, subtype=f"synth_{mode}", **metadata)
        return target

    return dict(
        zip(
            modes,
            run_in_parallel(
                warehouse.spark, *(partial(synthesise, mode) for mode in modes)
            ),
        )
    )


def compare_modes(
    warehouse: Warehouse,
    stage: str,
    table: str,
    suffix: str,
    settings: Settings = Settings(),
    seed: int = 0,
) -> DataFrame:
    """Write a synthetic table for each mode and report how well each preserves dependencies between columns.

    Returns (mode, column_a, column_b, is_edge, real_nmi, synthetic_nmi), one row per mode and column pair.
    ``is_edge`` flags pairs connected by an edge in the Bayesian network.
    """
    pipeline = _SynthesisPipeline(
        warehouse, warehouse.table(stage, table), list(Mode), suffix, settings
    )

    def synthesise_and_tally(mode: Mode) -> tuple[Description, Tally]:
        description, target = pipeline.make(mode, seed)
        return description, pipeline.tally(target)

    results = dict(
        zip(
            Mode,
            run_in_parallel(
                warehouse.spark, *(partial(synthesise_and_tally, mode) for mode in Mode)
            ),
        )
    )
    source_tally, domains = pipeline.measured()
    nmi_df = inspection.mutual_information(
        source_tally,
        {mode.value: tally for mode, (_, tally) in results.items()},
        domains,
    )
    edges = collection_literal(
        results[Mode.CORRELATED][0].network.links(), "array<array<string>>"
    )
    return nmi_df.where(F.col("column_a") < F.col("column_b")).select(
        F.col(KIND).alias("mode"),
        "column_a",
        "column_b",
        array_contains(edges, array("column_a", "column_b")).alias("is_edge"),
        "real_nmi",
        "synthetic_nmi",
    )


@dataclass(frozen=True)
class UntypedFile:
    """Path and read options for a CSV file that has no data model.

    ``types``, ``categorical`` and ``keys`` override schema inference. All-null columns are dropped.
    """

    path: str
    csv: CsvFormat = CsvFormat(encoding=None)
    extra_markers: Sequence[str] = ()
    date_formats: Sequence[str] = ()
    category_threshold: int = inference.CATEGORY_THRESHOLD
    types: Mapping[str, DataType] | None = None
    categorical: Mapping[str, bool] | None = None
    keys: Mapping[str, bool] | None = None

    def measure(
        self, spark: SparkSession, mode: Mode, settings: Settings
    ) -> tuple[Tally, Domains]:
        """Infer column types and roles, then compute frequency counts and domains. The file is parsed only once."""
        untyped_df = materialise(
            read_untyped(spark, self.path, self.csv, self.extra_markers)
        )
        overrides = self.types, self.categorical, self.keys
        roles = inference.infer_roles(
            untyped_df, self.category_threshold, *overrides, self.date_formats
        )
        specs = inference.column_specs(roles, data_columns(untyped_df))
        typed_df = materialise(
            inference.apply_types(untyped_df, specs, self.date_formats)
        )
        domains = learn_domains(typed_df, specs, settings.bins, settings.declared)
        return (
            tally_table(
                typed_df, domains, max(1, settings.degree_for(mode, domains))
            ).materialised(),
            domains,
        )


def describe_csv(
    warehouse: Warehouse,
    name: str,
    file: UntypedFile,
    bins: int | str = "fd",
    layout: Layout = Layout.DOCUMENT,
) -> DataFrame:
    """Save a noise-free, per-column description of a file that can be used to generate synthetic rows.

    Returns one row per non-empty bin, with its column's type, roles and bins.
    """
    settings = Settings(epsilon=0, bins=bins)
    tally, domains = file.measure(warehouse.spark, Mode.INDEPENDENT, settings)
    fit_description = partial(
        describe_tally, tally, domains, Mode.INDEPENDENT, settings
    )
    store_description(warehouse, name, fit_description, layout=layout)
    return inspection.occupied_bins(tally, domains)


def synthesise_csv(
    warehouse: Warehouse,
    name: str,
    file: UntypedFile,
    mode: Mode | str = Mode.CORRELATED,
    settings: Settings = UNTYPED_SETTINGS,
    n_rows: int | None = None,
    seed: int = 0,
    remarks: Remarks = Remarks(),
) -> VersionedOutput:
    """Generate a synthetic CSV export from a CSV file that has no data model, inferring column types and roles.

    Also writes the description, and histogram and mutual information reports comparing source and output.
    """
    run, mode = Run(warehouse, remarks), Mode(mode)
    get_source_stats = memoise(partial(file.measure, warehouse.spark, mode, settings))

    def fit_description() -> Description:
        return describe_tally(*get_source_stats(), mode, settings)

    recipe_hash = compute_recipe_hash(
        warehouse.files.fingerprint([file.path]), file, mode, settings
    )
    description = store_description(
        warehouse, name, fit_description, recipe_hash, settings.layout
    )
    synthetic_df = materialise(generate(description, mode, n_rows, seed))
    export, *_ = run_in_parallel(
        warehouse.spark,
        partial(_export_generated, warehouse, name, description, synthetic_df),
        *_inspection_steps(
            warehouse,
            name,
            get_source_stats,
            synthetic_df,
            compute_recipe_hash(recipe_hash, n_rows, seed),
        ),
    )
    metadata = {
        "epsilon": settings.epsilon_for(mode),
        "epsilon_spent": description.epsilon_spent,
    }
    degree = description.network.degree if description.network else None
    run.log(
        export,
        synthetic_df,
        source_table=file.path,
        subtype=f"synth_{mode}",
        degree=degree,
        **metadata,
    )
    return export


def _export_generated(
    warehouse: Warehouse, name: str, description: Description, rows: DataFrame
) -> VersionedOutput:
    export = warehouse.export(f"csv/generated/{name}")
    export.write(rows.select(*map(col, description.domains.names)), form="csv")
    return export


def generate_from_file(
    warehouse: Warehouse,
    name: str,
    path: str,
    n_rows: int | None = None,
    mode: Mode | str | None = None,
    seed: int = 0,
    with_missing: bool = False,
) -> VersionedOutput:
    """Export any number of synthetic rows from a description file; the source table is not required.

    ``mode`` defaults to correlated if the description has a Bayesian network, and independent otherwise.
    """
    description = descriptions.load_description(warehouse.spark, path)
    mode = mode or (Mode.CORRELATED if description.network else Mode.INDEPENDENT)
    return _export_generated(
        warehouse,
        name,
        description,
        generate(description, mode, n_rows, seed, with_missing),
    )
