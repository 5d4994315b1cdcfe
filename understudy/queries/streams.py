"""Streaming queries that process all available input and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from understudy.operators.anonymisation import ReplacementConfig
from understudy.plans.text import ENTITY_REPORT, save_field_map
from understudy.queries.inputs import (
    RECORD_FIELDS,
    SEED,
    get_numeric_incident_specs,
    create_temp_warehouse,
)
from understudy.queries.text import RUN_NAME
from understudy.session import with_settings
from understudy.sources.tables import read_table, stream_table
from understudy.streaming import intake, totals


def stream_anonymise(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymise case records on ingestion so that real names never reach the input stage's name columns."""
    warehouse = create_temp_warehouse(spark, folder)
    cases = stream_table(spark, folder, "case_records")
    replacement_config = ReplacementConfig(read_table(spark, folder, "name_pool"), SEED)
    intake.anonymise_arrivals(
        warehouse, cases, "case_records", ["name"], replacement_config
    ).awaitTermination()
    return warehouse.table("input", "case_records").read()


def stream_copy_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Filter copies of real transactions out of the synthetic stream and return the remaining rows."""
    warehouse = create_temp_warehouse(spark, folder)
    synthetic = stream_table(spark, folder, "fake_transactions")
    real = read_table(spark, folder, "real_transactions")
    intake.guard_against_copies(
        warehouse, synthetic, real, "transactions"
    ).awaitTermination()
    return warehouse.table("synth", "transactions").read()


def stream_generated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid records from incoming text samples and return each model's running yield."""
    warehouse = create_temp_warehouse(spark, folder)
    samples = stream_table(spark, folder, "text_samples")
    save_field_map(warehouse, RUN_NAME, RECORD_FIELDS)
    # Streaming commits a state file per shuffle partition. This short-lived query needs no extra partitions for growth.
    with with_settings(
        spark, {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    ):
        query = totals.track_samples(warehouse, samples, RUN_NAME, "generated_cases")
    query.awaitTermination()
    return warehouse.report("generated_cases/yields").read()


def stream_entity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain entity totals and percentages as documents are upserted."""
    warehouse = create_temp_warehouse(spark, folder)
    totals.track_entities(
        warehouse, stream_table(spark, folder, "entity_documents")
    ).awaitTermination()
    return warehouse.report(ENTITY_REPORT).read().drop("report_key")


def stream_column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the moments of the numeric incident columns without rereading earlier rows."""
    warehouse = create_temp_warehouse(spark, folder)
    incidents = stream_table(spark, folder, "incidents")
    totals.track_statistics(
        warehouse, incidents, "incidents", get_numeric_incident_specs()
    ).awaitTermination()
    return warehouse.report("incidents/running_statistics").read()
