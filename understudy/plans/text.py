"""Jobs for external text services: training corpus export, generated sample ingestion and entity detection."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, length

from understudy.operators import entities, text_records
from understudy.operators.joins import lookup_join
from understudy.plans.runs import Remarks, Run
from understudy.session import materialise
from understudy.sources.warehouse import VersionedOutput, Warehouse, compute_recipe_hash

FIELD_MAP_FILE = "fields.json"
ENTITY_REPORT = "entities"


def _field_map_export(warehouse: Warehouse, run_name: str) -> VersionedOutput:
    return warehouse.export(f"field_maps/{run_name}")


def save_field_map(warehouse: Warehouse, run_name: str, fields: Sequence[str]) -> None:
    """Save a run's mapping from record line index to field name, so that its samples can be parsed later."""
    _field_map_export(warehouse, run_name).write_document(
        FIELD_MAP_FILE, json.dumps(dict(enumerate(fields)))
    )


def read_field_map(warehouse: Warehouse, run_name: str) -> list[str]:
    field_map = json.loads(
        _field_map_export(warehouse, run_name).read_document(FIELD_MAP_FILE)
    )
    return [field_map[str(line_index)] for line_index in range(len(field_map))]


def corpus_export(warehouse: Warehouse, run_name: str) -> VersionedOutput:
    return warehouse.export(f"corpora/{run_name}")


def build_corpus(
    warehouse: Warehouse,
    stage: str,
    table: str,
    fields: Sequence[str],
    run_name: str,
    remarks: Remarks = Remarks(),
) -> DataFrame:
    """Export a corpus for fine-tuning a text model to ``corpora/<run name>`` and return its records."""
    run = Run(warehouse, remarks)
    export = corpus_export(warehouse, run_name)
    corpus_df = text_records.render_corpus(warehouse.table(stage, table).read(), fields)
    # Strip each record's trailing newline, because the text writer appends one to every row.
    text_df = corpus_df.select(left("transcript", length("transcript") - 1))
    export.publish(lambda folder: text_df.write.text(folder, lineSep="\n"))
    save_field_map(warehouse, run_name, fields)
    run.log(
        export,
        corpus_df,
        source_table=table,
        subtype="corpus",
        run_name=run_name,
        n_columns=len(fields),
    )
    return corpus_df


def load_samples(
    warehouse: Warehouse,
    samples_df: DataFrame,
    run_name: str,
    table: str,
    remarks: Remarks = Remarks(),
) -> VersionedOutput:
    """Parse a text model's samples and append the valid records to a table of pregenerated text.

    Records already in the table are skipped, so a delivery can be reloaded without creating duplicates.
    """
    run = Run(warehouse, remarks)
    target = warehouse.table("pregen", table)
    # A redelivered sample yields identical records, so distinct() is enough to deduplicate them.
    records_df = text_records.parse_records(
        samples_df, read_field_map(warehouse, run_name)
    ).distinct()
    new_version = target.write(
        filter_new_records(records_df, target, list(target.parts())), append=True
    )
    run.log(
        target, target.read([new_version.folder]), subtype="pregen", run_name=run_name
    )
    return target


def filter_new_records(
    records_df: DataFrame, table: VersionedOutput, parts: Sequence[str]
) -> DataFrame:
    """Return the records whose key is not already in the given parts of the table."""
    if not parts:
        return records_df
    return records_df.join(
        table.read(parts), text_records.RECORD_KEY, "left_anti"
    ).select(*records_df.columns)


def export_records(
    warehouse: Warehouse, stage: str, table: str, field: str
) -> VersionedOutput:
    """Export one text field as JSON records with metadata to ``records/<index>``."""
    source = warehouse.table(stage, table)
    export = warehouse.export(f"records/{text_records.index_name(table, field)}")
    recipe_hash = compute_recipe_hash(source.fingerprint(), field)
    export.write(
        lambda: text_records.records_for_analysis(source.read(), table, field),
        recipe_hash,
        form="json",
    )
    return export


def report_entities(
    warehouse: Warehouse,
    index_writes_df: DataFrame,
    table: str | None = None,
    field: str | None = None,
) -> VersionedOutput:
    """Aggregate detected entities for one table field, or for all indexes, and upsert the totals into the report."""
    if (table is None) != (field is None):
        raise ValueError("name both a table and a field, or neither")
    if table is not None:
        index_writes_df = index_writes_df.where(
            col("index_name") == text_records.index_name(table, field)
        )
    return upsert_entity_report(
        warehouse, entities.compute_entity_totals(index_writes_df)
    )


def upsert_entity_report(
    warehouse: Warehouse, totals_df: DataFrame, recipe_hash: str | None = None
) -> VersionedOutput:
    """Insert or fully replace the report entry for each index in ``totals_df``, leaving other entries unchanged."""
    report = warehouse.report(ENTITY_REPORT)

    def merge_entries() -> DataFrame:
        if not report.latest():
            return entities.build_report_entries(totals_df)
        updates_df = materialise(totals_df)
        unchanged_df = lookup_join(
            report.read(),
            updates_df.select("index_name").distinct(),
            ["index_name"],
            "left_anti",
        )
        return entities.build_report_entries(updates_df).unionByName(unchanged_df)

    report.write(merge_entries, recipe_hash, form="json")
    return report
