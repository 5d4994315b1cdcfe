"""Test type and role inference and approximate profiling. All SSNs here are fictitious test data."""

import numpy as np
import pandas as pd
import pytest

from understudy.operators import inference
from understudy.operators.profiling import (
    PERCENTILES,
    approximate_statistics,
    bins_by_rule,
)
from understudy.queries import profiling
from understudy.schema import DataType

COLUMNS = {
    "whole": (["40", "40.0", "4e1"], "Integer", 1),
    "long": (["9007199254740993", "9007199254740992", None], "Integer", 2),
    "fraction": (["1", "1.5", "-0.0"], "Float", 3),
    "moment": (["2020-01-02", "1/2/2020", "2 january 2020"], "DateTime", 3),
    "identity": (
        ["900-00-0001", "900000001", "900-00-0001"],
        "SocialSecurityNumber",
        2,
    ),
    "spoiled": (["1", "1.0", "one"], "String", 3),
    "weekday": (["Monday", None, None], "String", 1),
    "blank": ([None, None, None], "String", 0),
}


@pytest.fixture
def cells(frame):
    return frame(
        ", ".join(f"{name} string" for name in COLUMNS),
        *zip(*(values for values, *_ in COLUMNS.values())),
    )


def test_type_and_role_inference_uses_all_values(cells):
    roles = {
        row.column_name: row
        for row in inference.infer_roles(cells, threshold=2).collect()
    }
    assert {name: (row.data_type, row.n_distinct) for name, row in roles.items()} == {
        name: expected[1:] for name, expected in COLUMNS.items()
    }
    assert {name for name, row in roles.items() if row.is_candidate_key} == {
        "long",
        "fraction",
        "moment",
        "spoiled",
    }
    assert {name for name, row in roles.items() if row.in_network} == {
        "whole",
        "identity",
        "weekday",
    }


def test_overrides_take_precedence_over_inference(cells):
    roles_df = inference.infer_roles(
        cells, 20, {"whole": DataType.STRING}, {"whole": False}, {"whole": False}
    )
    assert roles_df.where("column_name = 'whole'").first() == (
        "whole",
        "String",
        3,
        0.0,
        False,
        False,
        True,
        False,
    )
    assert (
        inference.infer_types(cells, {"blank": "Float"})
        .where("column_name = 'blank'")
        .first()
        .data_type
        == "Float"
    )


def test_infer_roles_reports_all_columns_of_empty_table(cells):
    roles = inference.infer_roles(cells.limit(0)).collect()
    assert len(roles) == len(COLUMNS) and {row[1:4] for row in roles} == {
        ("String", 0, 0.0)
    }


def test_estimated_roles_are_within_error_bounds(spark, awkward_tables):
    incidents = pd.read_parquet(f"{awkward_tables}/incidents.parquet").replace(
        {"": None}
    )
    roles = profiling.estimate_column_roles(spark, awkward_tables).collect()
    assert [row.column_name for row in roles] == list(incidents)
    for row in roles:
        n_distinct = len(set(incidents[row.column_name].dropna()))
        assert abs(row.distinct_estimate - n_distinct) <= 0.05 * n_distinct + 1
        assert row.n_missing == incidents[row.column_name].isna().sum()
        assert (row.is_categorical, row.may_be_key) == (
            n_distinct <= 20,
            row.column_name == "id",
        )


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 9 = 0, double('nan'), pow(id % 20011, 3)) AS x", "double(NULL) AS y"
    )
    values = np.array([row.x for row in df.dropna(subset="x").collect()])
    x_stats, y_stats = approximate_statistics(df, ["x", "y"]).collect()
    assert x_stats[1:6] == pytest.approx(
        (len(values), values.min(), values.max(), values.mean(), values.std(ddof=1))
    )
    for name, quantile in PERCENTILES.items():
        assert (
            (values < x_stats[name]).mean() - 0.001
            <= quantile
            <= (values <= x_stats[name]).mean() + 0.001
        )
    assert y_stats == ("y", 0, *[None] * 8)


def test_bin_rules():
    assert [
        bins_by_rule(rule, 1_000, 99.0, 10.0) for rule in ("fd", "sturges", "auto")
    ] == [50, 11, 50]
    assert [
        bins_by_rule(rule, 1_000, 99.0, 0.0) for rule in ("fd", "sturges", "auto")
    ] == [1, 11, 11]
    with pytest.raises(ValueError, match="unknown bin rule"):
        bins_by_rule("guess", 1, 1.0, 1.0)
