from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm.support import (
    collect_row_counts,
    create_corpus_df,
    brute_force_components,
    min_group_id,
)
from understudy.llm import collision_search, queries
from understudy.llm.batches import map_cogroups
from understudy.llm.cap_filters import CapFilters
from understudy.llm.collision_search import CollisionIndex, nearest_by_inner_product
from understudy.llm.near_vectors import build_filter_tiles, group_near_vectors
from understudy.llm.staging import staging
from understudy.llm.vectors import normalise_rows
from understudy.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def test_list_decoding_matches_brute_force_filter_counts():
    filters = CapFilters.design(
        dimension=16, n_vectors=2, cosine=0.9, recall=0.9, seed=0
    )
    unit_vectors = normalise_rows(
        np.random.default_rng(0).standard_normal((40, 16))
    ).astype(np.float32)
    expected_counts = [
        sum(
            np.count_nonzero(np.add.outer(*(code @ vector)) >= filters.level)
            for code in filters.codes
        )
        for vector in unit_vectors
    ]
    assert (
        np.bincount(filters.passed(unit_vectors)[0], minlength=40).tolist()
        == expected_counts
    )


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(3, 50), (64, 5_000), (200, 10**8)]
)
def test_filters_have_high_recall_at_threshold_and_few_false_positives(
    dimension, n_vectors
):
    filters = CapFilters.design(
        dimension, n_vectors, cosine=0.93, recall=0.9999, seed=0
    )
    base, unrelated = normalise_rows(
        np.random.default_rng(1).standard_normal((2, 1_000, dimension))
    )
    similar = 0.93 * base + (1 - 0.93**2) ** 0.5 * normalise_rows(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )
    base_hits, similar_hits, unrelated_hits = (
        set(zip(*filters.passed(vectors))) for vectors in (base, similar, unrelated)
    )
    assert len({row for row, _ in base_hits & similar_hits}) >= 995
    assert dimension < 64 or len({row for row, _ in base_hits & unrelated_hits}) <= 5


def test_components_match_brute_force(spark, tiny_shards):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((6, 24))
    vectors = [
        centroids[i % 6] + (i % 6 + 0.2) / 12 * rng.standard_normal(24)
        for i in range(240)
    ]
    vectors += [
        vectors[0],
        vectors[0],
        1e200 * vectors[0],
        1e-200 * vectors[0],
        np.ones(3),
        2 * np.ones(3),
        np.ones(5),
    ]
    rows = [(i, vector.tolist(), int(i % 5 == 3)) for i, vector in enumerate(vectors)]
    rows += [rows[1], (None, rows[2][1], 0), (1, rows[4][1], 0)]
    unit_vectors = [normalise_rows(np.array(vector)) for _, vector, _ in rows]

    def is_similar(left, right):
        is_comparable = rows[left][2] == rows[right][2] and len(
            unit_vectors[left]
        ) == len(unit_vectors[right])
        return (
            is_comparable
            and left != right
            and unit_vectors[left] @ unit_vectors[right] >= 0.93
        )

    expected = Counter()
    for i, component in enumerate(brute_force_components(len(rows), is_similar)):
        component_id = min_group_id(rows, component)
        expected[
            rows[i][0],
            sum(is_similar(i, j) for j in component),
            component_id,
            component_id == rows[i][0],
        ] += 1
    invalid_rows = [
        *((500 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)),
        (600, [1.0], None),
        (601, [1.0], None),
    ]
    expected.update((vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows)
    result_df = group_near_vectors(
        create_corpus_df(spark, rows + invalid_rows, SCHEMA), label_column="label"
    )
    assert (
        collect_row_counts(result_df, "vec_id", "n_links", "component_id", "kept")
        == expected
    )


def test_skewed_filter_is_split_into_bounded_tiles_covering_all_pairs(
    spark, tiny_shards
):
    posting_lists = {1: range(90), 2: range(90), 3: [5, 200], 4: [5, 200], 5: [300]}
    postings = [
        (filter_id, block_id)
        for filter_id, block_ids in posting_lists.items()
        for block_id in block_ids
    ]
    with staging(spark) as checkpoint:
        tiles = build_filter_tiles(
            create_corpus_df(spark, postings, "filter bigint, pack bigint"), checkpoint
        ).collect()
    pair_counts = Counter(
        pair
        for tile in tiles
        for pair in set(map(frozenset, product(*tile)))
        if len(pair) == 2
    )
    assert pair_counts == Counter(
        map(frozenset, [*combinations(range(90), 2), (5, 200)])
    )
    assert max(len(side) for tile in tiles for side in tile) <= 12


def test_empty_input_returns_empty_result(spark):
    empty_df = create_corpus_df(spark, [], SCHEMA)
    assert group_near_vectors(empty_df).collect() == []
    assert nearest_by_inner_product(empty_df, empty_df).collect() == []


def compute_recall(result_rows, ids, vectors, query_ids, k):
    """Return recall@k, asserting that the reported scores and their ranking are exact."""
    scores = {
        query_id: dict(zip(ids, vectors @ vectors[ids.index(query_id)]))
        for query_id in query_ids
    }
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(row[1:] for row in result_rows if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda neighbour: (-neighbour[2], neighbour[1])
        )
        assert [score for _, _, score in neighbours] == pytest.approx(
            [scores[query_id][vec_id] for _, vec_id, _ in neighbours], 1e-12
        )
        true_top_k = sorted(set(ids) - {query_id}, key=scores[query_id].get)[-k:]
        hits += len(set(true_top_k) & {vec_id for _, vec_id, _ in neighbours})
    return hits / (k * len(query_ids))


def test_sharded_search_meets_recall_target_on_unnormalised_vectors(spark, tiny_shards):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 20)) * rng.lognormal(size=(600, 1))
    vectors_df = create_corpus_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    result_rows = nearest_by_inner_product(
        vectors_df.where("vec_id < 200"), vectors_df, k=10
    ).collect()
    assert (
        compute_recall(result_rows, list(range(600)), vectors, range(200), 10) >= 0.97
    )


def test_search_handles_ties_few_candidates_and_invalid_rows(spark):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (3, [2.0, 7.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), (6, [9.0, 9.0, 9.0]), *enumerate(INVALID_VECTORS, 20)]
    vectors_df = create_corpus_df(spark, [(*row, None) for row in rows], SCHEMA)
    result_df = nearest_by_inner_product(
        vectors_df.where("vec_id IN (5, 6) OR vec_id >= 20"), vectors_df
    )
    assert sorted(result_df.collect()) == [
        (5, 1, 3, 2.0),
        (5, 2, 9, 2.0),
        (5, 3, 4, -1.0),
        (5, 4, 4, -1.0),
    ]


def test_duplicate_rows_fill_top_k_without_skewing_shards(spark, monkeypatch):
    shard_sizes = []

    def spy_map_cogroups(queries_df, candidates_df, group_key, *args):
        shard_sizes.extend(
            size for _, size in candidates_df.groupBy(group_key).count().collect()
        )
        return map_cogroups(queries_df, candidates_df, group_key, *args)

    monkeypatch.setattr(collision_search, "map_cogroups", spy_map_cogroups)
    vectors_df = create_corpus_df(
        spark,
        [(0, [1.0, 0.0], 0), (1, [3.0, 0.0], 0), *[(2, [2.0, 1.0], 0)] * 500],
        SCHEMA,
    )
    result_df = nearest_by_inner_product(
        vectors_df.where("vec_id = 0"), vectors_df, k=3
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 2.0),
        (0, 3, 2, 2.0),
    ]
    assert max(shard_sizes) == 5


def test_collision_index_prunes_most_candidates_before_verification():
    vectors = normalise_rows(np.random.default_rng(4).standard_normal((16_000, 64)))
    ids = np.arange(16_000)
    index = CollisionIndex(ids, vectors, n_projections=128, miss_rate=0.05, seed=0)
    query_ids, neighbour_ids, _ = index.search(ids[:50], vectors[:50], 20)
    true_top_k = np.argsort(-vectors[:50] @ vectors.T)[:, 1:21]
    expected_pairs = {
        pair
        for query_id in range(50)
        for pair in product([query_id], true_top_k[query_id])
    }
    assert len(expected_pairs & set(zip(query_ids, neighbour_ids))) >= 0.97 * len(
        expected_pairs
    )
    assert index.n_verified < 0.15 * 50 * len(vectors)


def test_neighbour_query_meets_recall_target(spark, large_tables):
    ids, vectors = zip(
        *read_table(spark, large_tables, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result_rows = queries.embedding_neighbours(spark, large_tables).collect()
    assert (
        compute_recall(
            result_rows,
            ids,
            np.array(vectors),
            [vec_id for vec_id in ids if vec_id % 20 == 0],
            20,
        )
        >= 0.97
    )
