"""Job timing and run logging."""

from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from understudy.schema import data_columns
from understudy.sources.warehouse import VersionedOutput, Warehouse


@dataclass(frozen=True)
class Remarks:
    """User-supplied metadata to record in the run log."""

    version: str = ""
    notes: str = ""


class Run:
    """A single job run, timed from when this object is created."""

    def __init__(self, warehouse: Warehouse, remarks: Remarks):
        self.warehouse = warehouse
        self.remarks = remarks
        self.started_at = _utc_now()

    def log(
        self, output: VersionedOutput, rows: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Log the current version of ``output``, unless a previous attempt already logged it.

        Pass the rows written by this run as ``rows`` if they are only part of the output.
        """
        entry_id = (
            f"{output.area}-{output.name.replace('/', '-')}-{output.current().number}"
        )
        if entry_id in self.warehouse.log:
            return
        rows = output.read() if rows is None else rows
        entry = {
            "stage": output.area,
            "table_name": output.name,
            "size_bytes": output.size_bytes(),
            "n_columns": len(data_columns(rows)),
            "n_rows": rows.count(),
            "cores": self.warehouse.spark.sparkContext.defaultParallelism,
        }
        finished_at = _utc_now()
        timings = {
            "started_at": self.started_at.isoformat(timespec="milliseconds"),
            "finished_at": finished_at.isoformat(timespec="milliseconds"),
            "elapsed_seconds": max(
                (finished_at - self.started_at).total_seconds(), 0.0
            ),
        }
        self.warehouse.log.append(
            entry_id, entry | timings | asdict(self.remarks) | metadata
        )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
