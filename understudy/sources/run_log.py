"""Log of completed runs, stored as one JSON file per entry and read as a single table."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from understudy.session import create_local_dataframe
from understudy.sources.files import HadoopFileSystem

SCHEMA = """
    stage string, table_name string, source_table string, subtype string, run_name string,
    size_bytes bigint, n_columns int, n_rows bigint,
    started_at timestamp_ntz, finished_at timestamp_ntz, elapsed_seconds double,
    cores int, version string, notes string, dropped_columns array<string>,
    epsilon double, degree int, epsilon_spent double,
    str_cat int, str_not_cat int, int_cat int, int_not_cat int, datetimes int
"""


class RunLog:
    def __init__(self, spark: SparkSession, fs: HadoopFileSystem, folder: str):
        self._spark = spark
        self._files = fs
        self._folder = folder

    def __contains__(self, entry_id: str) -> bool:
        return self._files.exists(f"{self._folder}/{entry_id}.json")

    def append(self, entry_id: str, entry: dict[str, Any]) -> None:
        """Append an entry. The entry ID is used as the file name, which prevents logging a run twice."""
        self._files.write_json(f"{self._folder}/{entry_id}.json", entry)

    def read(self) -> DataFrame:
        if not self._files.exists(self._folder):
            return create_local_dataframe(self._spark, [], SCHEMA)
        return self._spark.read.json(self._folder, SCHEMA)
