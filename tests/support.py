"""Shared test helpers for SQL result comparison, statistical assertions and fault injection."""

import io
import math
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from threading import Event, Thread
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame

from understudy.sources.files import HadoopFileSystem
from understudy.sources.warehouse import VersionedOutput

# Spark aborts a stage after four failed attempts.
MAX_EXECUTOR_LOSSES = 3


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each Parquet table in ``data_dir``. Disk spilling is disabled."""
    connection = duckdb.connect(config={"memory_limit": "3GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their exact values, then by rounded floats, so the order is robust to floating-point error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | list)
        ]
        return repr(exact_values), [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
                left != left and right != right
            )
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def assert_follows_distribution(
    values: Iterable[Hashable], probabilities: Mapping[Hashable, float]
) -> None:
    """Assert that each value has nonzero probability and a count within six standard deviations of its expected count."""
    counts = Counter(values)
    unexpected_values = [value for value in counts if not probabilities.get(value)]
    assert not unexpected_values, f"{unexpected_values[:5]} should never be drawn"
    for value, probability in probabilities.items():
        expected = probability * counts.total()
        assert abs(counts[value] - expected) <= 6 * math.sqrt(expected) + 6, (
            value,
            counts[value],
            expected,
        )


def empirical_distribution(values: Iterable[Hashable]) -> dict[Hashable, float]:
    """Return the relative frequency of each distinct value in ``values``."""
    counts = Counter(values)
    total = counts.total()
    return {value: count / total for value, count in counts.items()}


def assert_independent(left: Iterable[Hashable], right: Iterable[Hashable]) -> None:
    left, right = list(left), list(right)
    right_marginal = empirical_distribution(right)
    joint_probabilities = {
        (a, b): p * q
        for a, p in empirical_distribution(left).items()
        for b, q in right_marginal.items()
    }
    assert_follows_distribution(zip(left, right), joint_probabilities)


def joint_entropy(*columns: Iterable[Hashable]) -> float:
    return -sum(p * math.log(p) for p in empirical_distribution(zip(*columns)).values())


def list_part_files(output: VersionedOutput) -> list[Path]:
    return sorted(Path(urlparse(output.current().folder).path).glob("part-*"))


@contextmanager
def stopping_before(name: str, version: int = 1) -> Iterator[None]:
    """Interrupt the enclosed job after it writes ``version`` of the named output but before it commits that version."""
    original_write_text = HadoopFileSystem.write_text

    def write_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if path.endswith(f"/{name}/versions/{version:09d}.json"):
            raise InterruptedError("stopped by the test")
        original_write_text(fs, path, text)

    with patch.object(HadoopFileSystem, "write_text", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def losing_shuffles_and_caches(spark) -> Iterator[None]:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def simulate_executor_loss() -> None:
        for _ in range(MAX_EXECUTOR_LOSSES):
            if stop_event.wait(0.7):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)

    fault_injector = Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
