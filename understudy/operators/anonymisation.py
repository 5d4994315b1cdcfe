"""Anonymisers, selected by name. Each depends only on the row id, so it also works on streaming DataFrames."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.functions import draws
from understudy.functions.columns import col, collection_literal
from understudy.operators.augmentation import DONOR_ID, augment
from understudy.schema import ROW_ID, require_columns

NAME_FIELDS = {"firstname": "first", "lastname": "last"}
INLINE_NAMES = 20_000


@dataclass(frozen=True)
class ReplacementConfig:
    """Replacement values and seed for anonymisers. ``name_pool`` has the columns name_id, name_kind and name_text."""

    name_pool: DataFrame | None = None
    seed: int = 0


def replace_names(rows: DataFrame, replacements: ReplacementConfig) -> DataFrame:
    """Replace every row's first and last name with samples from the pool, independent of the original values."""
    require_columns(rows, list(NAME_FIELDS))
    if replacements.name_pool is None:
        raise ValueError("the name anonymiser needs a name pool")
    for field, kind in NAME_FIELDS.items():
        pool = replacements.name_pool.where(F.col("name_kind") == kind)
        pool = pool.select(
            F.col("name_id").alias(ROW_ID), F.col("name_text").alias(field)
        )
        rows = _sample_field_from_pool(rows, pool, field, replacements.seed)
    return rows


def _sample_field_from_pool(
    rows: DataFrame, pool: DataFrame, field: str, seed: int
) -> DataFrame:
    """Sample ``field`` using an array literal for a small pool or a join for a large one; both give the same values."""
    names = [name for _, name in pool.orderBy(ROW_ID).take(INLINE_NAMES + 1)]
    if not names:
        raise ValueError(f"the name pool has nothing for {field}")
    if len(names) > INLINE_NAMES:
        renamed = rows.withColumnRenamed(DONOR_ID, "_donor")
        augmented = augment(renamed, pool, [field], seed, stream=field).drop(DONOR_ID)
        return augmented.withColumnRenamed("_donor", DONOR_ID).select(
            *map(col, rows.columns)
        )
    name_index = draws.uniform_integer(0, len(names) - 1, seed, field, F.col(ROW_ID))
    return rows.withColumn(
        field, collection_literal(names, "array<string>")[name_index.cast("int")]
    )


ANONYMISERS: dict[str, Callable[[DataFrame, ReplacementConfig], DataFrame]] = {
    "name": replace_names
}


def anonymise(
    rows: DataFrame,
    requested: Sequence[str],
    allowed: Sequence[str],
    replacements: ReplacementConfig,
) -> DataFrame:
    """Apply the ``requested`` anonymisers in order. Raise ValueError if any is unknown or not allowed for the dataset."""
    rejected = [
        name for name in requested if name not in allowed or name not in ANONYMISERS
    ]
    if rejected:
        raise ValueError(
            f"anonymiser {', '.join(map(repr, rejected))} is not allowed here; allowed: {list(allowed)}"
        )
    for name in requested:
        rows = rows.transform(ANONYMISERS[name], replacements)
    return rows
