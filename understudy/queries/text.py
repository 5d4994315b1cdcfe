"""Queries that prepare inputs and process outputs for a text model and an entity detection service."""

from pyspark.sql import DataFrame, SparkSession

from understudy.operators.evaluation.matches import find_copied_rows
from understudy.plans import text
from understudy.queries.inputs import RECORD_FIELDS, read_tables, create_temp_warehouse
from understudy.schema import ROW_ID
from understudy.sources.tables import read_table

RUN_NAME = "cases"


def build_text_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the case records as a fine-tuning corpus and return each record's transcript."""
    warehouse = create_temp_warehouse(spark, folder, case_records="input")
    return text.build_corpus(
        warehouse, "input", "case_records", RECORD_FIELDS, RUN_NAME
    )


def load_generated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid records from a text model's raw samples into the pregenerated stage and return them."""
    warehouse = create_temp_warehouse(spark, folder)
    text.save_field_map(warehouse, RUN_NAME, RECORD_FIELDS)
    samples = read_table(spark, folder, "text_samples")
    return (
        text.load_samples(warehouse, samples, RUN_NAME, "generated_cases")
        .read()
        .drop(ROW_ID)
    )


def export_text_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export case descriptions as named records for an entity detection service and read them back."""
    warehouse = create_temp_warehouse(spark, folder, case_records="raw")
    return text.export_records(warehouse, "raw", "case_records", "description").read()


def entity_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a report of mention counts and percentages by entity type for each analysed field."""
    report = text.report_entities(
        create_temp_warehouse(spark, folder),
        read_table(spark, folder, "entity_documents"),
    )
    return report.read().select(
        "index_name", "entity_type", "report_key", "total", "percent"
    )


def copied_text_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find pregenerated records that exactly match a real case and so must not be used for augmentation."""
    donors, cases = read_tables(spark, folder, "donor_cases", "case_records")
    return find_copied_rows(donors, cases, RECORD_FIELDS).withColumnRenamed(
        "first_real_id", "first_case_id"
    )
