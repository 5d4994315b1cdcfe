"""Test the ordering and join operators that distribute large and skewed tables across tasks."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.datasets import EMOJI, LIGATURE
from tests.support import assert_same_rows, get_query_plan, collect_sorted
from understudy.operators import codebooks, joins, ordering
from understudy.operators.joins import lookup_join


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(300_000).select(xxhash64("id").alias("key"))
    numbered_df, count = ordering.number_rows(df, ["key"], "place")
    assert count == 300_000 and numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.toArrow().sort_by("key")["place"].to_pylist() == list(
        range(count)
    )


def test_running_totals_restart_in_each_group(spark, at_any_size):
    df = spark.range(400_000).selectExpr(
        "int(id % 7 = 0) AS side", "xxhash64(id) AS value", "id % 5 AS n"
    )
    actual = (
        ordering.with_running_totals(df, ["side"], ["value"], "n", most_rows=400_000)
        .toArrow()
        .to_pandas()
    )
    for _, group in actual.sort_values("value").groupby("side"):
        assert (group.step == np.arange(len(group)) + 1).all()
        assert (group.before == group.n.cumsum() - group.n).all() and (
            group.total == group.n.sum()
        ).all()


def test_percentiles_are_exact_for_any_distribution(frame):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.lognormal(size=40_000),
        "hot": np.where(rng.random(30_001) < 0.4, 1.0, rng.normal(size=30_001)),
        "gap": np.repeat([0.0, 1e9], 5_000),
        "single": np.array([3.0]),
    }
    quantiles = {
        "lowest": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "close": 0.5001,
        "highest": 1.0,
    }
    df = frame(
        "name string, value double",
        *((name, x) for name, values in groups.items() for x in values.tolist()),
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        ordering.percentiles(df.repartition(17), ["name"], quantiles).collect(),
        expected,
    )


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(frame, at_any_size):
    df = frame("key string, n int", ("a", 1), (None, 2), ("c", 3))
    lookup_df = frame("key string, found int", ("a", 10), (None, 20))
    assert sorted(
        lookup_join(df, lookup_df, ["key"]).select("n", "found").collect()
    ) == [(1, 10), (2, 20), (3, None)]


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = lookup_join(
        df, spark.range(3_000).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(actual) == 3_000 and all(row.found == -row.key for row in actual)
    assert len({row.task for row in actual if row.key == 0}) > 1


def test_label_codes_order_numbers_by_value_and_text_by_code_point(frame, at_any_size):
    values = [
        (EMOJI, 10, 0.5),
        (LIGATURE, 9, -0.0),
        (None, None, 0.0),
        ("", -20, -3.0),
        ("B", 9, 1e20),
        ("a", 2, 0.5),
    ]
    df = frame(
        "id int, `a.text` string, value bigint, label double",
        *((i, *row) for i, row in enumerate(values)),
    )
    encoded_df, _ = codebooks.label_encode(df, df.columns[1:])
    assert [row[1:] for row in collect_sorted(encoded_df)] == [
        (4, 4, 2),
        (3, 3, 1),
        (0, 0, 1),
        (0, 1, 0),
        (1, 3, 3),
        (2, 2, 2),
    ]


def test_label_encoding_detects_hot_keys_without_running_earlier_joins(
    spark, as_if_huge, monkeypatch
):
    plans, hot_hashes = [], joins._hot_hashes
    monkeypatch.setattr(
        joins,
        "_hot_hashes",
        lambda df, key: plans.append(get_query_plan(df)) or hot_hashes(df, key),
    )
    codebooks.label_encode(
        spark.range(100).selectExpr("id % 7 AS a", "id % 8 AS b", "id % 9 AS c"),
        ["a", "b", "c"],
    )
    assert len(plans) == 3 and not any("Join" in plan for plan in plans)


def test_large_key_set_uses_bitmap_filter_before_join(spark, frame, as_if_huge):
    df = spark.range(10_000).selectExpr("nullif(id, 5) AS a", "double(id % 2) AS b")
    filtered_df = joins.filter_by_keys(
        df, frame("a int, b double", (None, 1.0), (8, -0.0), (9, 0.0), (-1, 1.0))
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(filtered_df)
    assert collect_sorted(filtered_df) == [(None, 1.0), (8, 0.0)]
