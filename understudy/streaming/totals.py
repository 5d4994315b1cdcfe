"""Streaming jobs that maintain running aggregates: column statistics, text model yields and entity totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from understudy.operators import entities, profiling, text_records
from understudy.plans.text import (
    read_field_map,
    filter_new_records,
    upsert_entity_report,
)
from understudy.schema import ColumnSpec
from understudy.session import run_in_parallel, materialise
from understudy.sources.warehouse import VersionedOutput, Warehouse
from understudy.streaming import batches


def _union_with_stored(rows: DataFrame, output: VersionedOutput) -> DataFrame:
    return rows.unionByName(output.read()) if output.latest() else rows


def track_statistics(
    warehouse: Warehouse,
    rows: DataFrame,
    table: str,
    specs: Sequence[ColumnSpec],
    every: str | None = None,
) -> StreamingQuery:
    """Keep the report ``<table>/running_statistics`` current. The state is a few sums per column."""
    write_batch = batches.computed_once(
        warehouse.report(f"{table}/running_statistics").write
    )
    return batches.start(
        profiling.compute_moments(rows, specs),
        warehouse,
        f"statistics/{table}",
        write_batch,
        every,
        "complete",
    )


def track_samples(
    warehouse: Warehouse,
    samples: DataFrame,
    run_name: str,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid records from incoming samples to a pregen-stage table and update the ``<table>/yields`` report."""
    field_map = read_field_map(warehouse, run_name)
    target = warehouse.table("pregen", table)
    yields = warehouse.report(f"{table}/yields")

    @batches.computed_once
    def write_batch(batch_df: DataFrame, recipe: str) -> None:
        totals_df = text_records.sum_yields(
            _union_with_stored(
                text_records.compute_sample_yields(batch_df, field_map), yields
            )
        )
        # The deduplication state only covers samples written by this stream, not those loaded by batch jobs.
        batch_job_parts = [
            part for part, part_recipe in target.parts().items() if part_recipe is None
        ]
        new_records_df = filter_new_records(
            text_records.parse_records(batch_df, field_map), target, batch_job_parts
        )
        run_in_parallel(
            warehouse.spark,
            lambda: target.write(new_records_df, recipe, append=True),
            lambda: yields.write(totals_df, recipe),
        )

    return batches.start(
        batches.deduplicate_stream(samples, "sample_id"),
        warehouse,
        f"samples/{table}",
        write_batch,
        every,
    )


def track_entities(
    warehouse: Warehouse, writes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the entity report as documents are indexed and replaced.

    A ledger records every document version applied so far. Each micro-batch looks up its documents in the
    ledger and applies the deltas to the totals. Documents outside the batch are scanned but not shuffled.
    """
    ledger = warehouse.report("entity_ledger")
    totals = warehouse.report("entity_totals")

    def write_batch(batch_df: DataFrame, recipe: str) -> None:
        changes_df = materialise(
            entities.find_changed_documents(
                batch_df, ledger.read() if ledger.latest() else None
            )
        )
        totals.write(
            lambda: entities.sum_contributions(
                _union_with_stored(entities.compute_deltas(changes_df), totals)
            ),
            recipe,
        )
        # Write the ledger after the totals, so a replayed batch sees the same changes until the totals are committed.
        run_in_parallel(
            warehouse.spark,
            lambda: ledger.write(
                changes_df.drop(entities.REPLACED), recipe, append=True
            ),
            lambda: upsert_entity_report(warehouse, totals.read(), recipe),
        )

    return batches.start(writes, warehouse, "entities", write_batch, every)
