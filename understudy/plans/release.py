"""End-to-end pipeline from a raw delivery to a shareable synthetic table."""

from collections.abc import Mapping, Sequence
from functools import partial

from understudy.operators.synthesis.description import Mode, Settings
from understudy.plans.catalog import profile_table, statistics_report
from understudy.plans.ingestion import load_delivery
from understudy.plans.preparation import augment_table
from understudy.plans.runs import Remarks
from understudy.plans.synthesis import synthesise_table
from understudy.session import run_in_parallel
from understudy.sources.csv_files import CsvFormat
from understudy.sources.warehouse import VersionedOutput, Warehouse


def release_delivery(
    warehouse: Warehouse,
    dataset: str,
    path: str,
    donor_table: str,
    donor_fields: Mapping[str, str],
    suffix: str,
    csv_format: CsvFormat = CsvFormat(),
    settings: Settings = Settings(),
    seed: int = 0,
    remarks: Remarks = Remarks(),
    date_formats: Sequence[str] = (),
) -> VersionedOutput:
    """Load a delivery, synthesise it in correlated mode, add pregenerated text, and profile the input and output.

    ``donor_fields`` maps each target field to the donor column that populates it. Each stage is
    persisted and logged separately, so an interrupted run resumes after the last completed stage.
    """

    def profile_if_stale(table: VersionedOutput) -> None:
        if not statistics_report(warehouse, table.area, table.name).is_made_by(
            table.fingerprint()
        ):
            profile_table(warehouse, table.area, table.name, table.fingerprint())

    def build_release() -> VersionedOutput:
        (synthetic,) = synthesise_table(
            warehouse, "raw", dataset, Mode.CORRELATED, suffix, settings, seed, remarks
        ).values()
        donor_kwargs = {
            "donor_table": donor_table,
            "fields": list(donor_fields),
            "donor_names": donor_fields,
        }
        release_table = augment_table(
            warehouse,
            synthetic.area,
            synthetic.name,
            suffix=suffix,
            seed=seed,
            overwrite=True,
            remarks=remarks,
            **donor_kwargs
        )
        profile_if_stale(release_table)
        return release_table

    raw_table = load_delivery(
        warehouse, dataset, path, csv_format, date_formats, remarks
    )
    release_table, _ = run_in_parallel(
        warehouse.spark, build_release, partial(profile_if_stale, raw_table)
    )
    return release_table
