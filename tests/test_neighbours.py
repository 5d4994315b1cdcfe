"""Test the nearest-neighbour join against a brute-force pairwise search."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.strategies import integers

from understudy.operators.neighbours import boxes
from understudy.operators.neighbours import search as neighbour_join
from understudy.operators.neighbours.search import FeatureSpace, nearest_neighbours

SPACE = FeatureSpace(["x", "y", "z"], ["colour", "shape"])


def random_points(seed, n_points, n_labels=4, whole=False):
    rng = np.random.default_rng(seed)
    numeric_features = (
        rng.integers(0, 6, (n_points, 3)) if whole else rng.standard_t(3, (n_points, 3))
    )
    return np.hstack(
        [numeric_features, rng.integers(-1, n_labels, (n_points, 2))]
    ).astype(float)


def pairwise_distances(queries, targets, n_labels=100):
    def one_hot_encode(points):
        return np.hstack(
            [
                points[:, :3],
                *(points[:, [axis]] == np.arange(n_labels) for axis in (3, 4)),
            ]
        )

    targets = one_hot_encode(targets)
    return np.array(
        [np.linalg.norm(targets - query, axis=1) for query in one_hot_encode(queries)]
    )


@pytest.fixture
def search(frame):
    def to_df(points):
        rows = (
            (row_id, *point, -row_id) for row_id, point in enumerate(points.tolist())
        )
        return frame(
            "id bigint, x double, y double, z double, colour double, shape double, tag int",
            *rows,
        )

    def run(queries, targets, **options):
        matches = nearest_neighbours(
            to_df(queries), to_df(targets), SPACE, **options
        ).collect()
        return sorted(matches, key=lambda row: (row.id, row.distance, row.neighbour_id))

    return run


@settings(max_examples=25, deadline=None, database=None)
@given(integers(0, 99), integers(1, 1_500), integers(0, 100), integers(1, 4))
def test_search_within_a_cell_is_exact(seed, n_targets, n_labels, k):
    queries = random_points(seed, 40, n_labels)
    targets = random_points(seed + 1, n_targets, n_labels)
    matches = boxes.Cell(targets, 3).nearest(
        queries, np.full(40, np.inf), k, shrink=1.0
    )
    assert np.sqrt(matches.squared) == pytest.approx(
        np.sort(pairwise_distances(queries, targets))[:, :k].ravel()
    )


def test_breaks_ties_by_lowest_id_with_skew_on_both_sides(search, at_any_size):
    queries = random_points(0, 600, whole=True)
    targets = random_points(1, 1_500, whole=True)
    queries[::3] = targets[::3] = targets[7]
    matches = search(queries, targets, k=3, carry=["tag"])
    expected = np.argsort(pairwise_distances(queries, targets), kind="stable")[:, :3]
    assert (
        [row.neighbour_id for row in matches]
        == [-row.tag for row in matches]
        == expected.ravel().tolist()
    )


def test_slack_bounds_relative_distance_error(search, as_if_huge):
    queries = random_points(2, 500, n_labels=2)
    targets = random_points(3, 1_500, n_labels=1)
    matches = search(queries, targets, slack=0.3)
    distances = pairwise_distances(queries, targets)
    assert [row.distance for row in matches] == pytest.approx(
        [distances[row.id, row.neighbour_id] for row in matches]
    )
    assert ([row.distance for row in matches] <= 1.3 * distances.min(1)).all()


@pytest.mark.parametrize(
    ("n_queries", "n_targets", "n_matches"), [(5, 2, 10), (5, 0, 0), (0, 5, 0)]
)
def test_handles_tables_with_fewer_than_k_rows(search, n_queries, n_targets, n_matches):
    assert (
        len(search(random_points(4, n_queries), random_points(5, n_targets), k=3))
        == n_matches
    )


@pytest.mark.parametrize("n_labels", [3, 400])
def test_search_prunes_most_leaves(n_labels):
    queries = random_points(6, 300, n_labels)
    targets = random_points(7, 200_000, n_labels)
    queries[:, -1] = targets[:, -1] = 0
    cell = boxes.Cell(targets, 3)
    initial_bounds = [
        boxes.squared_distance(query[None], targets[cell.members[leaf]], 3).min()
        for query, leaf in zip(queries, cell.tree.nearby_leaf(queries))
    ]
    query_indices, _ = cell.tree.leaves_within(queries, np.array(initial_bounds))
    assert len(cell.members) > 500 and np.median(np.bincount(query_indices)) <= 3


def test_rare_target_label_keeps_query_fanout_low(search, monkeypatch):
    queries = random_points(8, 200)
    targets = random_points(9, 30_000)
    queries[:, 3:], targets[:, 3:] = (1, 0), (0, 0)
    targets[:40] += (40, 0, 0, 1, 0)
    targets[40:80] += (-40, 0, 0, 1, 0)
    probe_counts = []
    original_meet = neighbour_join._meet

    def count_probes(probes, *args):
        probe_counts.append(probes.rows.count())
        return original_meet(probes, *args)

    monkeypatch.setattr(neighbour_join, "_meet", count_probes)
    monkeypatch.setattr(neighbour_join, "MAX_CELL_TARGETS", 200)
    matches = search(queries, targets)
    assert [row.distance for row in matches] == pytest.approx(
        pairwise_distances(queries, targets, n_labels=2).min(1)
    )
    assert sum(probe_counts) < 5 * len(queries)


def test_oversized_cells_are_sharded_spatially_to_limit_query_fanout(
    search, monkeypatch
):
    queries = random_points(12, 200, n_labels=2)
    targets = random_points(13, 30_000, n_labels=2)
    probe_counts = []
    shard_sizes = []
    original_meet = neighbour_join._meet

    def count_probes(probes, cells, task):
        probe_counts.append(probes.rows.count())
        shard_sizes[:] = [
            row["count"]
            for row in cells.targets.groupBy("cell", "shard").count().collect()
        ]
        return original_meet(probes, cells, task)

    monkeypatch.setattr(neighbour_join, "_meet", count_probes)
    monkeypatch.setattr(neighbour_join, "MAX_SAMPLE", 40)
    monkeypatch.setattr(neighbour_join, "SHARD_TARGETS", 500)
    matches = search(queries, targets)
    assert [row.distance for row in matches] == pytest.approx(
        pairwise_distances(queries, targets, n_labels=2).min(1)
    )
    assert (
        len(shard_sizes) > 100
        and max(shard_sizes) <= 500
        and sum(shard_sizes) == len(targets)
    )
    assert sum(probe_counts) < 4 * len(queries)


@pytest.mark.parametrize("wide", [["shape"], ["colour", "shape"]])
def test_joining_on_shared_labels_keeps_the_search_exact(frame, as_if_huge, wide):
    queries = random_points(10, 300, 40, whole=True)
    targets = random_points(11, 900, 40, whole=True)
    schema = "id bigint, x double, y double, z double, colour double, shape double"
    dfs = (
        frame(schema, *((i, *point) for i, point in enumerate(side.tolist())))
        for side in (queries, targets)
    )
    matches_df = nearest_neighbours(
        *dfs, FeatureSpace(SPACE.numbers, SPACE.labels, wide), k=2
    ).orderBy("id", "distance")
    distances = [row.distance for row in matches_df.collect()]
    assert distances == pytest.approx(
        np.sort(pairwise_distances(queries, targets))[:, :2].ravel()
    )


def test_probe_count_scales_linearly_with_three_high_cardinality_columns(
    spark, monkeypatch
):
    probe_counts = []
    original_meet = neighbour_join._meet
    label_cols = ["a", "b", "c"]

    def count_probes(probes, *args):
        probe_counts[-1] += probes.rows.count()
        return original_meet(probes, *args)

    monkeypatch.setattr(neighbour_join, "_meet", count_probes)
    monkeypatch.setattr(neighbour_join, "MAX_CELL_TARGETS", 500)
    for n in (4_000, 16_000):
        label_exprs = (
            f"pmod(hash(id, '{name}'), {n // 4}) AS {name}" for name in label_cols
        )
        df = spark.range(2 * n).selectExpr("id", "sin(id) AS x", *label_exprs)
        probe_counts.append(0)
        matches_df = nearest_neighbours(
            df.where(df.id < n),
            df.where(df.id >= n),
            FeatureSpace(["x"], label_cols, label_cols),
        )
        assert matches_df.count() == n
    assert probe_counts[1] < 4.5 * probe_counts[0] and probe_counts[1] < 8 * n


def nearest_with_peak_bytes(cell, queries):
    tracemalloc.start()
    try:
        matches = cell.nearest(queries, np.full(len(queries), np.inf), 1, shrink=1.0)
        return matches, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_is_bounded_when_all_queries_probe_one_leaf():
    targets = np.column_stack([np.arange(380) * boxes.GROUP_SEPARATION, np.ones(380)])
    matches, peak_bytes = nearest_with_peak_bytes(
        boxes.Cell(targets, 1), np.zeros((50_000, 2))
    )
    assert matches.query.tolist() == list(range(50_000))
    assert set(matches.target) == {0} and set(matches.squared) == {2.0}
    assert peak_bytes < 32 << 20


def test_memory_is_bounded_when_queries_probe_every_leaf():
    rng = np.random.default_rng(14)
    targets, queries = rng.normal(size=(25_000, 5)), rng.normal(0, 0.001, (6_000, 5))
    targets /= np.linalg.norm(targets, axis=1, keepdims=True)
    matches, peak_bytes = nearest_with_peak_bytes(boxes.Cell(targets, 5), queries)
    assert matches.target.tolist() == [(targets @ query).argmax() for query in queries]
    assert peak_bytes < 32 << 20


def test_cell_count_scales_with_table_size(spark):
    n_targets = 2_000_000 * spark.sparkContext.defaultParallelism
    space = FeatureSpace(["x"])
    targets = space.points(spark.range(n_targets).selectExpr("id", "id AS x"))
    tree = boxes.BoxTree.around(
        neighbour_join._sample(targets, space, n_targets),
        1,
        neighbour_join.SAMPLES_PER_CELL,
    )
    assert n_targets / np.count_nonzero(tree.left == 0) < 100_000
