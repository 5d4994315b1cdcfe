import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import datasets
from understudy import session
from understudy.operators import anonymisation, codebooks, joins, ordering, pair_counts
from understudy.operators.evaluation import sorted_columns
from understudy.operators.neighbours import search
from understudy.operators.synthesis import bin_draws, distributions, tally
from understudy.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use an unusual session time zone to catch results that depend on it.
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    spark = session.build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_edge_case_tables(
        Path(tables), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def degenerate_tables(tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_degenerate_tables(
        Path(tables), tmp_path_factory.mktemp("degenerate")
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    return lambda schema, *rows: session.create_local_dataframe(spark, rows, schema)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    overrides_by_module = {
        session: {"SINGLE_TASK_ROWS": 0},
        anonymisation: {"INLINE_NAMES": 2},
        bin_draws: {"INLINE_CELLS": 0},
        codebooks: {"INLINE_LABELS": 3},
        distributions: {"WINDOW_ROWS": 0},
        joins: {"BROADCAST_BYTES": -1, "HOT_KEY_ROWS": 50},
        ordering: {"WINDOW_ROWS": 0},
        pair_counts: {"VALUES_PER_TASK": 5_000, "COMMON_ROWS": 100},
        search: {
            "MIN_CELL_TARGETS": 100,
            "SAMPLES_PER_CELL": 4,
            "SHARD_TARGETS": 80,
            "MIN_LANE_QUERIES": 60,
        },
        sorted_columns: {"POSITIONS_PER_BLOCK": 37},
        tally: {"ARRAY_COUNTING": 0},
    }
    for module, overrides in overrides_by_module.items():
        for name, value in overrides.items():
            monkeypatch.setattr(module, name, value)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
