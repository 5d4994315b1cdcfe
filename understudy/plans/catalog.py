"""Listing, profiling and exporting warehouse tables."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit

from understudy.functions.columns import col, collection_literal
from understudy.operators.profiling import STATISTICS_SCHEMA, column_statistics
from understudy.operators.reshape import merge_rows
from understudy.schema import data_columns, require_columns
from understudy.session import create_local_dataframe
from understudy.sources.warehouse import STAGES, VersionedOutput, Warehouse

STATISTICS_FILE = "statistics.csv"
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
INVENTORY_SCHEMA = """
    stage string, table_name string, column_names array<string>, n_columns int, n_rows bigint, size_bytes bigint
"""


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return one row per table in each stage, with its data columns, row count and storage size."""
    metadata_rows, count_dfs = [], []
    for table in (table for stage in STAGES for table in warehouse.tables(stage)):
        df = table.read()
        columns = data_columns(df)
        metadata_rows.append(
            (table.area, table.name, columns, len(columns), None, table.size_bytes())
        )
        count_df = df.agg(lit(table.area), lit(table.name), count("*"))
        count_dfs.append(count_df.toDF("stage", "table_name", "n_rows"))
    return merge_rows(
        [
            create_local_dataframe(warehouse.spark, metadata_rows, INVENTORY_SCHEMA),
            *count_dfs,
        ],
        ["stage", "table_name"],
    )


def format_size(n_bytes: Column) -> Column:
    """Format a byte count, e.g. ``12 MB``, using the largest 1,024-based unit that gives a value of at least 10."""
    unit_index = sum(
        (n_bytes >= 10 * 1024**power).cast("int") for power in range(1, len(SIZE_UNITS))
    )
    scaled_size = F.round(n_bytes / F.pow(lit(1024), unit_index)).cast("bigint")
    return concat_ws(
        " ", scaled_size, collection_literal(SIZE_UNITS, "array<string>")[unit_index]
    )


def export_csv(
    warehouse: Warehouse,
    stage: str,
    table: str,
    leave_out: Sequence[str] = (),
    only: str | None = None,
) -> VersionedOutput:
    """Export a table's data columns, or just the column named by ``only``, as CSV, overwriting any previous export."""
    df = warehouse.table(stage, table).read()
    require_columns(df, [only] if only else leave_out)
    columns = (
        [only] if only else [name for name in data_columns(df) if name not in leave_out]
    )
    export = warehouse.export(f"csv/{stage}/{table}" + (f".{only}" if only else ""))
    export.write(df.select(*map(col, columns)), form="csv")
    return export


def statistics_report(warehouse: Warehouse, stage: str, table: str) -> VersionedOutput:
    return warehouse.report(f"{table}/statistics_{stage}")


def profile_table(
    warehouse: Warehouse, stage: str, table: str, recipe_hash: str | None = None
) -> DataFrame:
    """Profile a table's modelled columns and append the results to its statistics file.

    Floats in the file are rounded to two decimal places. The returned rows, one per column, are not rounded.
    """
    specs = warehouse.config.model_of(table).modelled
    column_order = [spec.name for spec in specs]
    statistics_df = column_statistics(warehouse.table(stage, table).read(), specs)
    rows = sorted(
        statistics_df.collect(), key=lambda row: column_order.index(row.column_name)
    )

    report = statistics_report(warehouse, stage, table)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    if report.latest():
        buffer.write(report.read_document(STATISTICS_FILE))
    else:
        writer.writerow(statistics_df.columns)
    writer.writerows(
        [f"{value:.2f}" if isinstance(value, float) else value for value in row]
        for row in rows
    )
    report.write_document(STATISTICS_FILE, buffer.getvalue(), recipe_hash)
    return create_local_dataframe(warehouse.spark, rows, STATISTICS_SCHEMA)
