"""Approximate nearest neighbour search by counting collisions in query-centred windows.

Based on Huang, Feng, Zhang, Fang and Ng, "Query-Aware Locality-Sensitive Hashing" (2015). Each shard
sorts its vectors along many random projections. For a given radius, a vector *collides* with a query
on a projection if it falls in a window around the query's projected value. It is scored exactly if it
collides about as often as a vector within that radius would. The radius then grows over the same
sorted arrays (virtual rehashing) until the top ``k`` scored vectors all lie within it.

Rows are partitioned into shards, each query block searches every shard, and the per-shard results are merged.
"""

from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from understudy.functions.columns import col
from understudy.llm.batches import (
    Columns,
    group_count,
    hash_bucket,
    map_cogroups,
    numbers,
)
from understudy.llm.vectors import (
    is_finite_nonzero,
    to_matrix,
    random_orthonormal_matrix,
    normalise_rows,
)

SHARD_COMPONENTS = 1 << 20
SHARD_VECTORS = 16_384
QUERIES_PER_STEP = 128

# Vectors are mapped onto the unit sphere, so no distance exceeds LAST_RADIUS. Unrelated vectors are
# nearly orthogonal to the query, so the step size shrinks as the radius approaches RIGHT_ANGLE.
FIRST_RADIUS = 0.5
RIGHT_ANGLE = sqrt(2)
LAST_RADIUS = 2.0
STEP_SHARE, SMALLEST_STEP = 0.25, 0.03
WINDOW_RADII = 1.5
N_CHECKPOINTS = 128
TRIAL_DIRECTIONS = 2_000


def nearest_by_inner_product(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 20,
    n_projections: int = 128,
    miss_rate: float = 0.05,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product, as rows (query_id, rank, <id_column>, score).

    Scores are exact, computed in double precision on the input vectors. Ranks start at 1, with ties broken
    by ascending id. A true neighbour is missed with a probability of at most about ``miss_rate``. A query
    never matches rows with its own id, and matches all other rows if there are ``k`` or fewer.

    A row is skipped if its id is null, or its vector is null, empty, zero or has a null or non-finite
    component. Vectors of different dimensions are not compared. Duplicate rows are returned once per
    occurrence, while queries are deduplicated. An empty input produces an empty result, and other
    columns are ignored.
    """
    if k < 1 or n_projections < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "k and n_projections must be positive, and miss_rate must lie between 0 and 1"
        )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.select(
            col(id_column).cast("bigint"), col(vector_column).cast("array<double>")
        ).toDF("id", "vector")
        return df.where(F.col("id").isNotNull() & is_finite_nonzero(F.col("vector")))

    def compute_bucket_count(df: DataFrame) -> int:
        n_vectors, n_components = df.agg(F.count("*"), F.sum(size("vector"))).first()
        return max(
            group_count(n_vectors, SHARD_VECTORS),
            group_count(n_components, SHARD_COMPONENTS),
        )

    def assign_tiles(df: DataFrame, **tile_columns: Column) -> DataFrame:
        tile = struct("shard", "block", size("vector").alias("dimension")).alias("tile")
        return df.withColumns(tile_columns).select(
            tile, "id", xxhash64("vector").alias("mark"), "vector"
        )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

    queries = select_valid_vectors(queries).distinct()
    rows = select_valid_vectors(rows)
    n_shards = compute_bucket_count(rows)
    # Cap duplicates at k per row: they all hash to the same shard, and no query can return more than k.
    copy_number = explode(sequence(lit(1), least("count", lit(k))))
    rows = rows.groupBy("id", "vector").count().withColumn("count", copy_number)
    n_blocks = max(
        compute_bucket_count(queries),
        rows.sparkSession.sparkContext.defaultParallelism // n_shards,
    )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> Iterator[Columns]:
        if len(query_block) and len(shard):
            shard = shard.sort_by("id")
            index = CollisionIndex(
                *numbers(shard, "id"),
                to_matrix(shard["vector"]),
                n_projections,
                miss_rate,
                seed,
            )
            for start in range(0, len(query_block), QUERIES_PER_STEP):
                batch = query_block.slice(start, QUERIES_PER_STEP)
                query_idx, ids, scores = index.search(
                    *numbers(batch, "id"), to_matrix(batch["vector"]), k
                )
                yield batch["id"].take(query_idx), batch["mark"].take(
                    query_idx
                ), ids, scores

    hits = map_cogroups(
        assign_tiles(
            queries,
            shard=explode_range(n_shards),
            block=hash_bucket(n_blocks, "id", "vector"),
        ),
        assign_tiles(
            rows,
            shard=hash_bucket(n_shards, "id", "vector"),
            block=explode_range(n_blocks),
        ),
        "tile",
        search_tile,
        "query_id bigint, mark bigint, id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "mark").orderBy(desc("score"), "id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    ).where(F.col("rank") <= k)


class CollisionIndex:
    """Index of the sorted random projections of one shard.

    Vectors are augmented with one component to equalise their norms, so the nearest has the largest inner
    product. At evenly spaced checkpoints in each sorted projection, a prefix bitmap records all preceding
    vectors. A window is then the XOR of two bitmaps, and collisions are counted 64 vectors at a time.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_projections: int,
        miss_rate: float,
        seed: int,
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.n_verified = 0
        scaled = vectors / np.abs(vectors).max()
        sq_norms = (scaled**2).sum(axis=1)
        self.lifted = np.column_stack(
            [scaled, np.sqrt(sq_norms.max() - sq_norms)]
        ) / sqrt(sq_norms.max())
        rng = np.random.default_rng(seed)
        dim = self.lifted.shape[1]
        bases = [
            random_orthonormal_matrix(rng, dim, min(dim, n_projections))
            for _ in range(ceil(n_projections / dim))
        ]
        self.directions = sqrt(dim) * np.hstack(bases).T[:n_projections]
        # The collision count of a vector exactly at the search radius depends only on its direction from the query.
        trials = (
            normalise_rows(rng.standard_normal((TRIAL_DIRECTIONS, dim)))
            @ self.directions.T
        )
        self.threshold = int(
            np.quantile((np.abs(trials) <= WINDOW_RADII).sum(axis=1), miss_rate)
        )

        stride = ceil(len(ids) / N_CHECKPOINTS)
        n_words = ceil(len(ids) / 64)
        self.marks, self.before = [], []
        for projection in self.directions @ self.lifted.T:
            order = np.argsort(projection)
            bits = np.zeros((N_CHECKPOINTS + 1) * n_words, np.uint64)
            word_idx = (np.arange(len(ids)) // stride + 1) * n_words + order // 64
            np.add.at(bits, word_idx, np.uint64(1) << (order % 64).astype(np.uint64))
            self.marks.append(projection[order[::stride]])
            self.before.append(bits.reshape(-1, n_words).cumsum(axis=0))

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, neighbour id and score of each match."""
        unit_queries = normalise_rows(queries)
        centres = self.directions[:, :-1] @ unit_queries.T
        seen = ids[:, None] == self.ids
        top_rows = [np.zeros(0, np.int64)] * len(ids)
        scores = [np.zeros(0)] * len(ids)
        radius = np.full(len(ids), FIRST_RADIUS)
        active = np.arange(len(ids))
        while len(active):
            new_candidates = (
                self._colliding(centres[:, active], radius[active]) & ~seen[active]
            )
            seen[active] |= new_candidates
            self.n_verified += np.count_nonzero(new_candidates)
            kth_distance = np.full(len(active), LAST_RADIUS)
            for i, (query, rows) in enumerate(
                zip(active, map(np.flatnonzero, new_candidates))
            ):
                if len(rows):
                    merged_scores = np.append(
                        scores[query],
                        np.einsum("ij,j->i", self.vectors[rows], queries[query]),
                    )
                    rows = np.append(top_rows[query], rows)
                    top_k = np.lexsort((self.ids[rows], -merged_scores))[:k]
                    top_rows[query], scores[query] = rows[top_k], merged_scores[top_k]
                if len(top_rows[query]) == k:
                    kth_distance[i] = sqrt(
                        max(
                            2
                            - 2
                            * self.lifted[top_rows[query][-1], :-1]
                            @ unit_queries[query],
                            0,
                        )
                    )
            step = np.maximum(
                STEP_SHARE * np.abs(RIGHT_ANGLE - radius[active]), SMALLEST_STEP
            )
            needs_expansion = kth_distance > radius[active]
            radius[active] = np.minimum(radius[active] + step, kth_distance)
            active = active[needs_expansion]
        query_idx = np.repeat(np.arange(len(ids)), list(map(len, top_rows)))
        return query_idx, self.ids[np.concatenate(top_rows)], np.concatenate(scores)

    def _colliding(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a mask of (query, vector) pairs that meet the collision threshold, widening windows to checkpoints."""
        half_width = np.where(radius < LAST_RADIUS, WINDOW_RADII * radius, np.inf)
        windows = (
            bitmaps[checkpoints.searchsorted(centre + half_width, "right")]
            ^ bitmaps[checkpoints[1:].searchsorted(centre - half_width)]
            for checkpoints, bitmaps, centre in zip(self.marks, self.before, centres)
        )
        bits = _threshold_bitmaps(windows, self.threshold).view(np.uint8)
        return np.unpackbits(bits, axis=1, count=len(self.ids), bitorder="little").view(
            bool
        )


def _threshold_bitmaps(bitmaps: Iterable[np.ndarray], threshold: int) -> np.ndarray:
    """Return the bits set in at least ``threshold`` bitmaps, counting with a carry-save adder."""
    bit_planes: list[list[np.ndarray]] = []

    def add(bitmap: np.ndarray, plane: int) -> None:
        if plane == len(bit_planes):
            bit_planes.append([])
        bit_planes[plane].append(bitmap)
        if len(bit_planes[plane]) == 3:
            a, b, c = bit_planes[plane]
            partial_sum = a ^ b
            bit_planes[plane] = [partial_sum ^ c]
            add(a & b | partial_sum & c, plane + 1)

    for bitmap in bitmaps:
        add(bitmap, 0)
    mask = ~np.zeros_like(bit_planes[0][0])
    for plane, pending in enumerate(bit_planes):
        if len(pending) == 2:
            add(np.zeros_like(mask), plane)
        mask = (
            mask & bit_planes[plane][0]
            if threshold >> plane & 1
            else mask | bit_planes[plane][0]
        )
    return mask
