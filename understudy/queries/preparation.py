"""Queries that validate, clean, anonymise, augment and export tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from understudy.functions.parsing import format_ssn, parse_ssn
from understudy.operators.anonymisation import ReplacementConfig
from understudy.operators.cleaning import Delivery
from understudy.plans.catalog import export_csv, build_inventory
from understudy.plans.preparation import anonymise_table, augment_table
from understudy.queries.inputs import (
    RECORD_FIELDS,
    SEED,
    load_aligned_trials,
    create_temp_warehouse,
)
from understudy.schema import ROW_ID
from understudy.session import run_in_parallel, repartition_if_small
from understudy.sources.data_model import Config
from understudy.sources.tables import read_table

STAGE_BY_TABLE = {
    "incidents": "raw",
    "case_records": "raw",
    "real_transactions": "input",
    "fake_transactions": "synth",
    "donor_cases": "pregen",
}


def validate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Count empty, unparseable, valid and whitespace-padded values per field in the incident feed before loading."""
    return Delivery.of(
        repartition_if_small(read_table(spark, folder, "incident_feed")),
        Config().model("incidents"),
    ).report()


def rejected_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incident feed rows that a load would quarantine, with their missing required fields."""
    return Delivery.of(
        read_table(spark, folder, "incident_feed"), Config().model("incidents")
    ).rejected()


def normalise_ssn(spark: SparkSession, folder: str) -> DataFrame:
    """Return the census SSNs as integers and as strings in the standard format, or null where invalid."""
    columns = []
    for source_column, prefix in (("ssn", "ssn"), ("spouse_ssn", "spouse")):
        parsed_ssn = parse_ssn(col(source_column))
        columns += [
            parsed_ssn.alias(f"{prefix}_number"),
            format_ssn(parsed_ssn).alias(f"{prefix}_text"),
        ]
    return read_table(spark, folder, "census_extract").select(ROW_ID, *columns)


def align_trial_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Align the raw output of external synthesisers to the real ledger's schema."""
    return load_aligned_trials(spark, folder)[1]


def anonymise_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Replace names in the case records with samples from the name pool and return the table written to the input stage."""
    warehouse = create_temp_warehouse(spark, folder, case_records="raw")
    replacement_config = ReplacementConfig(read_table(spark, folder, "name_pool"), SEED)
    return anonymise_table(
        warehouse, "raw", "case_records", "v1", ["name"], replacement_config
    ).read()


def augment_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Augment each case record with the names and description of a randomly sampled pregenerated record."""
    warehouse = create_temp_warehouse(
        spark, folder, case_records="synth", donor_cases="pregen"
    )
    return augment_table(
        warehouse,
        "synth",
        "case_records",
        "donor_cases",
        RECORD_FIELDS,
        "v1",
        seed=SEED,
    ).read()


def export_table_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write full and description-only CSV exports of the case records, then read back the full export."""
    warehouse = create_temp_warehouse(spark, folder, case_records="raw")
    full_export, _ = run_in_parallel(
        spark,
        lambda: export_csv(warehouse, "raw", "case_records"),
        lambda: export_csv(warehouse, "raw", "case_records", only="description"),
    )
    return full_export.read()


def build_catalog_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Write five tables to their stages and return the warehouse inventory."""
    warehouse = create_temp_warehouse(spark, folder)

    def make_write_task(table_name: str):
        return lambda: warehouse.table(STAGE_BY_TABLE[table_name], table_name).write(
            read_table(spark, folder, table_name)
        )

    run_in_parallel(spark, *map(make_write_task, STAGE_BY_TABLE))
    return build_inventory(warehouse)
