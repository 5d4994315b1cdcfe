"""Queries that generate synthetic tables in random, independent and correlated modes."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from understudy.operators.synthesis.attributes import Attribute, Domains, learn_domains
from understudy.operators.synthesis.description import (
    Mode,
    Settings,
    describe,
    uniform_description,
)
from understudy.operators.synthesis.generation import generate
from understudy.plans.synthesis import ALL_MODES, compare_modes, synthesise_table
from understudy.queries.inputs import CASE_TEXT_SPECS, SEED, create_temp_warehouse
from understudy.schema import ROW_ID, ColumnSpec, DataType
from understudy.session import run_in_parallel
from understudy.sources.tables import read_table

SETTINGS = Settings(seed=SEED)


def _synthesise_incidents(
    spark: SparkSession, folder: str, mode: Mode, settings: Settings = SETTINGS
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, folder, incidents="input")
    return (
        synthesise_table(warehouse, "input", "incidents", mode, "v1", settings, SEED)[
            mode
        ]
        .read()
        .drop(ROW_ID)
    )


def synthesise_random(spark: SparkSession, folder: str) -> DataFrame:
    """Synthesise incident reports by sampling uniformly from each column's categories or range."""
    return _synthesise_incidents(spark, folder, Mode.RANDOM)


def synthesise_independent(spark: SparkSession, folder: str) -> DataFrame:
    """Synthesise incident reports by sampling each column from its differentially private marginal distribution."""
    return _synthesise_incidents(spark, folder, Mode.INDEPENDENT)


def synthesise_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Synthesise incident reports from a Bayesian network, preserving dependencies between columns."""
    return _synthesise_incidents(spark, folder, Mode.CORRELATED)


def synthesise_correlated_private(spark: SparkSession, folder: str) -> DataFrame:
    """Run differentially private correlated synthesis with a sampled network structure and noisy conditional tables."""
    return _synthesise_incidents(
        spark, folder, Mode.CORRELATED, replace(SETTINGS, epsilon=1.0)
    )


def synthesise_all_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Synthesise the incident reports in all three modes and return the run log."""
    warehouse = create_temp_warehouse(spark, folder, incidents="input")
    synthesise_table(warehouse, "input", "incidents", ALL_MODES, "v1", SETTINGS, SEED)
    metric_columns = [
        "size_bytes",
        "n_columns",
        "n_rows",
        "elapsed_seconds",
        "epsilon",
        "degree",
    ]
    field_counts = warehouse.config.model("incidents").code_counts()
    return warehouse.log.read().select(
        "table_name", "source_table", "subtype", *metric_columns, *field_counts
    )


def compare_synthetic_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the real and synthetic histograms of each incident column after correlated synthesis."""
    warehouse = create_temp_warehouse(spark, folder, incidents="input")
    (synthetic_table,) = synthesise_table(
        warehouse, "input", "incidents", Mode.CORRELATED, "v1", SETTINGS, SEED
    ).values()
    return warehouse.report(f"{synthetic_table.name}/histograms").read()


def synthesise_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well each synthesis mode preserves pairwise dependencies between incident columns."""
    warehouse = create_temp_warehouse(spark, folder, incidents="input")
    return compare_modes(warehouse, "input", "incidents", "v1", SETTINGS, SEED)


def synthesise_free_text(spark: SparkSession, folder: str) -> DataFrame:
    """Synthesise the case records' free text as random letters that follow the real length distribution."""
    cases = read_table(spark, folder, "case_records")
    description = describe(
        cases, CASE_TEXT_SPECS, Mode.INDEPENDENT, replace(SETTINGS, epsilon=0)
    )
    return generate(description, Mode.INDEPENDENT, seed=SEED).withColumnRenamed(
        ROW_ID, "row_no"
    )


def generate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a key of each data type per ledger row, using the ranges of real columns where applicable."""

    def learn_key_attribute(
        name: str, data_type: DataType, table: str, column: str
    ) -> Attribute:
        source_domains = learn_domains(
            read_table(spark, folder, table),
            [ColumnSpec(column, data_type, is_key=True)],
        )
        return replace(source_domains[column], name=name)

    def build_unbounded_key_attribute(name: str, data_type: DataType) -> Attribute:
        return Attribute(
            name, data_type, is_key=True, minimum=None, maximum=None, missing_rate=0.0
        )

    n_rows, *keys = run_in_parallel(
        spark,
        lambda: read_table(spark, folder, "real_transactions").count(),
        partial(build_unbounded_key_attribute, "int_key", DataType.INTEGER),
        partial(
            learn_key_attribute,
            "float_key",
            DataType.FLOAT,
            "real_transactions",
            "trans_amount",
        ),
        partial(
            learn_key_attribute,
            "time_key",
            DataType.DATETIME,
            "incidents",
            "event_date",
        ),
        partial(build_unbounded_key_attribute, "ssn_key", DataType.SSN),
        partial(
            learn_key_attribute, "text_key", DataType.STRING, "case_records", "lastname"
        ),
    )
    domains = Domains({key.name: key for key in keys}, n_rows)
    return generate(uniform_description(spark, domains), Mode.RANDOM, seed=SEED).drop(
        ROW_ID
    )
