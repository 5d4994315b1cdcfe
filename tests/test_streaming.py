"""Test streaming queries with out-of-order input and a restart in the middle of a micro-batch."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    collect_sorted,
    connect_duckdb,
    stopping_before,
)
from understudy.operators.anonymisation import ReplacementConfig, anonymise
from understudy.operators.cleaning import Delivery
from understudy.plans import text
from understudy.queries import comparison_sql, streams_sql, text_sql
from understudy.queries.inputs import RECORD_FIELDS, get_numeric_incident_specs
from understudy.sources.csv_files import write_csv
from understudy.sources.tables import read_table, get_table_path, stream_parquet
from understudy.streaming import intake, totals


@pytest.fixture
def arriving(spark, awkward_tables, tmp_path):
    def create_stream(name):
        table = pq.read_table(get_table_path(awkward_tables, name))
        source_dir = tmp_path / name
        source_dir.mkdir()
        for batch_id, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
        ):
            pq.write_table(table.take(row_indices), source_dir / f"{batch_id}.parquet")
        return stream_parquet(spark, str(source_dir), files_per_batch=1)

    return create_stream


def run_with_restart(interrupted_table, start_query, *args):
    with stopping_before(interrupted_table, version=2):
        start_query(*args).awaitTermination()
    start_query(*args).awaitTermination()


def test_ingestion_matches_batch_after_restart(
    spark, warehouse, awkward_tables, tmp_path
):
    feed_df = read_table(spark, awkward_tables, "incident_feed")
    model = warehouse.config.model("incidents")
    write_csv(feed_df.repartition(3), str(tmp_path / "feed"))
    run_with_restart(
        "raw/incidents",
        intake.ingest_deliveries,
        warehouse,
        "incidents",
        str(tmp_path / "feed"),
        1,
    )
    expected = Delivery.of(feed_df, model)
    assert collect_sorted(warehouse.table("raw", "incidents").read()) == collect_sorted(
        expected.accepted(col("id"))
    )
    assert (
        warehouse.quarantine("incidents").read().count()
        == expected.rejected().count()
        > 0
    )


def test_anonymisation_matches_batch_after_restart(
    spark, warehouse, awkward_tables, arriving
):
    cases_df = arriving("case_records")
    config = ReplacementConfig(read_table(spark, awkward_tables, "name_pool"), 4)
    run_with_restart(
        "case_records",
        intake.anonymise_arrivals,
        warehouse,
        cases_df,
        "case_records",
        ["name"],
        config,
    )
    expected_df = anonymise(
        read_table(spark, awkward_tables, "case_records"), ["name"], ["name"], config
    )
    assert collect_sorted(
        warehouse.table("input", "case_records").read()
    ) == collect_sorted(expected_df)


def test_copy_guard_matches_sql_after_restart(
    spark, warehouse, awkward_tables, arriving
):
    synthetic_df = arriving("fake_transactions")
    real_df = read_table(spark, awkward_tables, "real_transactions")
    run_with_restart(
        "quarantine/made",
        intake.guard_against_copies,
        warehouse,
        synthetic_df,
        real_df,
        "made",
    )
    assert_matches_sql(
        warehouse.table("synth", "made").read(),
        connect_duckdb(awkward_tables),
        streams_sql.RELEASED_ROWS,
    )
    assert_matches_sql(
        warehouse.quarantine("made").read(),
        connect_duckdb(awkward_tables),
        comparison_sql.COPIED_ROWS,
    )


def test_running_statistics_match_sql_after_restart(
    warehouse, awkward_tables, arriving
):
    incidents_df = arriving("incidents")
    report = warehouse.report("incidents/running_statistics")
    run_with_restart(
        report.name,
        totals.track_statistics,
        warehouse,
        incidents_df,
        "incidents",
        get_numeric_incident_specs(),
    )
    assert_matches_sql(
        report.read(), connect_duckdb(awkward_tables), streams_sql.COLUMN_MOMENTS
    )


def test_sample_tracking_matches_sql_after_restart(warehouse, awkward_tables, arriving):
    samples_df = arriving("text_samples")
    conn = connect_duckdb(awkward_tables)
    text.save_field_map(warehouse, "run", RECORD_FIELDS)
    run_with_restart(
        "pregen/made", totals.track_samples, warehouse, samples_df, "run", "made"
    )
    assert_matches_sql(
        warehouse.report("made/yields").read(), conn, streams_sql.MODEL_YIELDS
    )
    assert_matches_sql(
        warehouse.table("pregen", "made").read().drop("id"),
        conn,
        text_sql.VALID_RECORDS,
    )
    assert "SSTs" in warehouse.files.names_in(
        f"{warehouse.stream_folder('samples/made')}/state/0/0"
    )


@pytest.mark.parametrize("unfinished", ["entity_ledger", text.ENTITY_REPORT])
def test_entity_totals_match_sql_after_restart(
    warehouse, awkward_tables, arriving, unfinished
):
    documents_df = arriving("entity_documents")
    run_with_restart(unfinished, totals.track_entities, warehouse, documents_df)
    report_df = warehouse.report(text.ENTITY_REPORT).read().drop("report_key")
    assert_matches_sql(
        report_df, connect_duckdb(awkward_tables), text_sql.ENTITY_TOTALS
    )
