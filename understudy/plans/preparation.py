"""Anonymising tables before synthesis and augmenting them with pregenerated text afterwards."""

from collections.abc import Mapping, Sequence

from understudy.operators.anonymisation import ReplacementConfig, anonymise
from understudy.operators.augmentation import augment
from understudy.plans.runs import Remarks, Run
from understudy.sources.warehouse import VersionedOutput, Warehouse, compute_recipe_hash


def anonymise_table(
    warehouse: Warehouse,
    stage: str,
    table: str,
    suffix: str,
    anonymisers: Sequence[str] = (),
    replacements: ReplacementConfig = ReplacementConfig(),
    target_stage: str = "input",
    overwrite: bool = False,
    remarks: Remarks = Remarks(),
) -> VersionedOutput:
    """Apply the named anonymisers and write ``<table>_<suffix>``. If none are given, copy the table."""
    run = Run(warehouse, remarks)
    target = warehouse.table(target_stage, f"{table}_{suffix}")
    if not overwrite:
        target.require_absent()
    allowed_anonymisers = (
        warehouse.config.allowed_anonymisers(table) if anonymisers else []
    )
    target.write(
        anonymise(
            warehouse.table(stage, table).read(),
            anonymisers,
            allowed_anonymisers,
            replacements,
        )
    )
    run.log(
        target,
        source_table=table,
        subtype=f"{'anon' if anonymisers else 'input'}_{suffix}",
    )
    return target


def augment_table(
    warehouse: Warehouse,
    stage: str,
    table: str,
    donor_table: str,
    fields: Sequence[str],
    suffix: str,
    donor_names: Mapping[str, str] | None = None,
    seed: int = 0,
    overwrite: bool = False,
    remarks: Remarks = Remarks(),
) -> VersionedOutput:
    """Write a table as ``<data model>_<suffix>`` with ``fields`` sampled from a donor table of pregenerated text.

    ``donor_names`` maps target field names to donor column names where they differ.
    """
    run = Run(warehouse, remarks)
    source = warehouse.table(stage, table)
    donor = warehouse.table("pregen", donor_table)
    target = warehouse.table(
        "aug_synth", f"{warehouse.config.model_of(table).name}_{suffix}"
    )
    if not overwrite:
        target.require_absent()
    renames = {
        donor_field: field
        for field, donor_field in (donor_names or {}).items()
        if donor_field != field
    }
    donor_df = donor.read().drop(*renames.values()).withColumnsRenamed(renames)
    recipe_hash = compute_recipe_hash(
        source.fingerprint(), donor.fingerprint(), fields, renames, seed
    )
    target.write(lambda: augment(source.read(), donor_df, fields, seed), recipe_hash)
    run.log(target, source_table=table, subtype="aug_synth")
    return target
