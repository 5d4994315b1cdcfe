"""Fill fields of a table from randomly sampled donor records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.functions import draws
from understudy.functions.columns import col
from understudy.operators.joins import lookup_join, measure_bytes
from understudy.operators.ordering import number_rows
from understudy.schema import ROW_ID, require_columns

DONOR_ID = "donor_id"


def augment(
    rows: DataFrame,
    donors: DataFrame,
    fields: Sequence[str],
    seed: int = 0,
    stream: str = "donor",
) -> DataFrame:
    """Replace ``fields`` in each row with the values of one donor, sampled uniformly with replacement.

    Donors are indexed consecutively, each row samples an index, and the two tables are equi-joined
    on that index. The donor's id is added as ``donor_id``.
    """
    require_columns(rows, fields, "the table to augment")
    require_columns(donors, fields, "the donor table")
    donor_values = donors.select(F.col(ROW_ID).alias(DONOR_ID), *map(col, fields))
    indexed_donors, n_donors = number_rows(donor_values, [DONOR_ID], "_draw")
    if not n_donors:
        raise ValueError("there are no donors to draw from")

    donor_index = draws.uniform_integer(0, n_donors - 1, seed, stream, F.col(ROW_ID))
    recipients = rows.drop(DONOR_ID, *fields).withColumn("_draw", donor_index)
    joined = lookup_join(
        recipients,
        indexed_donors,
        ["_draw"],
        "inner",
        table_bytes=measure_bytes(indexed_donors),
    )
    return joined.select(
        ROW_ID,
        DONOR_ID,
        *(col(name) for name in rows.columns if name not in (ROW_ID, DONOR_ID))
    )
