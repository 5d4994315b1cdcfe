"""Group near-duplicate embeddings: compute spherical-cap filters, join on them, and verify the candidates.

Identical vectors are deduplicated into one node with a count. Nodes with the same nearest filter direction
are grouped into bounded-size blocks (the ``pack`` column), and two blocks that share any filter are compared
once by matrix multiplication. This spreads a large group of near-duplicates over many tasks, each of which
emits only per-vector link counts and a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from understudy.functions.columns import col
from understudy.llm.arrays import lengths_to_offsets, slice_by_cost, is_run_start
from understudy.llm.batches import Columns, hash_bucket, map_batches, numbers
from understudy.llm.cap_filters import CapFilters
from understudy.llm.components import find_component_roots, spanning_stars, with_roots
from understudy.llm.documents import attach
from understudy.llm.staging import Store, materialise_result, staging
from understudy.llm.vectors import is_finite_nonzero, to_matrix, normalise_rows

PACK_VECTORS = 256
LANE_PACKS = 256
DECODE_VECTORS = 1_024


def group_near_vectors(
    df: DataFrame,
    cosine: float = 0.93,
    label_column: str | None = None,
    recall: float = 0.9999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same label and cosine similarity >= ``cosine``, and find the connected components.

    Adds ``n_links`` (the number of other directly linked rows), ``component_id`` (the minimum id in the
    component) and ``kept`` (whether the row has that id). Similarity uses double precision. Pairs below the
    threshold are never linked; pairs at it are found with probability ``recall``, and closer pairs more often.

    Returns one row per input row. Vectors that are null, empty or zero, or have a null or non-finite element
    or a null label, are never linked; neither are vectors of different dimensions. Duplicate rows are linked
    like any identical vectors. ``component_id`` is null only if all ids in the component are null. Empty input
    gives empty output. Existing columns with the output names are overwritten, and all others are preserved.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "cosine must be above 0 and at most 1, and recall must lie between 0 and 1"
        )
    row_id = col(id_column).cast("bigint")
    vector = col(vector_column).cast("array<double>")
    label = lit(0) if label_column is None else col(label_column)
    fingerprint = struct(
        *(xxhash64(lit(half), label, vector).alias(half) for half in ("high", "low"))
    )
    key = when(is_finite_nonzero(vector) & label.isNotNull(), fingerprint)
    keyed = df.select(
        key.alias("key"),
        row_id.alias("id"),
        label.alias("label"),
        vector.alias("vector"),
    )
    nodes = keyed.where("key IS NOT NULL").groupBy(
        "key", "label", "vector", size("vector").alias("dimension")
    )
    nodes = nodes.agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))

    with staging(df.sparkSession) as store:
        nodes = store(nodes.withColumn("node", monotonically_increasing_id()))
        max_counts = (
            nodes.groupBy("dimension", "label")
            .count()
            .where("count > 1")
            .groupBy("dimension")
            .max("count")
        )
        filters = {
            dim: CapFilters.design(dim, count, cosine, recall, seed)
            for dim, count in max_counts.collect()
        }
        blocks = store(
            _build_blocks(
                nodes.where(F.col("dimension").isin(list(filters))), filters, store
            )
        )
        links = store(
            _verify_candidate_pairs(
                _find_candidate_pairs(blocks, filters, store), blocks, cosine
            )
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        roots = find_component_roots(
            links.where("n_links = 0").select("node", "other"), store
        )
        nodes = store(
            with_roots(nodes.drop("label", "vector"), roots).join(
                degrees, "node", "left"
            )
        )
        min_ids = store(
            nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        n_links = coalesce("n_links", lit(0)) + F.col("copies") - 1
        lookup = materialise_result(
            nodes.join(min_ids, "root").select(
                "key", n_links.alias("n_links"), "component_id"
            )
        )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        component_id = coalesce(matched.component_id, row_id)
        return {
            "n_links": coalesce(matched.n_links, lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(row_id),
        }

    return attach(df, key, lookup, build_output_columns)


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    (dimensions,) = numbers(batch, "dimension")
    return (
        (dim, batch.filter(dimensions == dim)) for dim in np.unique(dimensions).tolist()
    )


def _build_blocks(
    nodes: DataFrame, filters: Mapping[int, CapFilters], store: Store
) -> DataFrame:
    """Assign each node to exactly one block and return rows of (pack, label, dimension, members)."""

    def assign_cells(batch: pa.RecordBatch) -> Iterator[Columns]:
        for dim, group in _split_by_dimension(batch):
            for start in range(0, len(group), DECODE_VECTORS):
                chunk = group.slice(start, DECODE_VECTORS)
                yield chunk["node"], filters[dim].nearest(
                    normalise_rows(to_matrix(chunk["vector"]))
                ).view(np.int64)

    cells = store(
        map_batches(
            nodes.select("node", "dimension", "vector"),
            assign_cells,
            "node bigint, cell bigint",
        )
    )
    hot_cells = (
        cells.groupBy("cell")
        .agg(ceil(F.count("*") / PACK_VECTORS).alias("lanes"))
        .where("lanes > 1")
    )
    salt = hash_bucket(coalesce("lanes", lit(1)), "node").alias("lane")
    blocks = (
        cells.join(store(hot_cells), "cell", "left")
        .join(nodes, "node")
        .groupBy("label", "dimension", "cell", salt)
    )
    members = collect_list(struct("node", "copies", "vector"))
    return blocks.agg(F.min("node").alias("pack"), members.alias("members")).drop(
        "cell", "lane"
    )


def _find_candidate_pairs(
    blocks: DataFrame, filters: Mapping[int, CapFilters], store: Store
) -> DataFrame:
    """Return the distinct (left, right) block pairs to compare, including self-pairs for multi-node blocks."""

    def build_postings(batch: pa.RecordBatch) -> Iterator[Columns]:
        for dim, group in _split_by_dimension(batch):
            for rows in slice_by_cost(
                group["members"].value_lengths().to_numpy(), DECODE_VECTORS
            ):
                members, (block_ids, scope_hashes) = group["members"][rows], numbers(
                    group[rows], "pack", "scope"
                )
                member_idx, filter_ids = filters[dim].passed(
                    normalise_rows(to_matrix(members.flatten().field("vector")))
                )
                block_idx = members.value_parent_indices().to_numpy()[member_idx]
                order = np.lexsort((filter_ids, block_idx))
                order = order[is_run_start(filter_ids[order], block_idx[order])]
                yield filter_ids[order].view(np.int64) ^ scope_hashes[
                    block_idx[order]
                ], block_ids[block_idx[order]]

    scoped = blocks.withColumn("scope", xxhash64("label", "dimension")).drop("label")
    tiles = build_filter_tiles(
        store(map_batches(scoped, build_postings, "filter bigint, pack bigint")), store
    )
    pairs = tiles.select(explode("some").alias("one"), "others").select(
        "one", explode("others").alias("other")
    )
    pairs = (
        pairs.where("one != other")
        .select(least("one", "other"), greatest("one", "other"))
        .distinct()
    )
    return pairs.union(blocks.where(size("members") > 1).select("pack", "pack")).toDF(
        "left", "right"
    )


def build_filter_tiles(postings: DataFrame, store: Store) -> DataFrame:
    """Self-join (filter, pack) rows on filter into tiles: two short block lists (some, others) to cross join.

    A hot filter's posting list is small relative to the pairs it generates, so Spark would not detect the skew.
    The list is salted into buckets, one tile per bucket pair. Near-duplicates share many filters, so tiles are deduplicated.
    """
    shared = postings.join(
        store(postings.groupBy("filter").count().where("count > 1")).hint(
            "shuffle_hash"
        ),
        "filter",
    )
    n_salts = ceil(F.col("count") / LANE_PACKS)
    salt = F.col("own")
    other_salt = F.col("other")
    salted = shared.withColumns(
        {
            "own": hash_bucket(n_salts, "pack"),
            "other": explode(sequence(lit(0), n_salts - 1)),
        }
    )
    tiles = salted.groupBy(
        struct("filter", least(salt, other_salt), greatest(salt, other_salt))
    )
    left, right = (
        sort_array(collect_list(when(side, F.col("pack"))))
        for side in (salt <= other_salt, salt >= other_salt)
    )
    return (
        tiles.agg(left.alias("some"), right.alias("others"))
        .select("some", "others")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, blocks: DataFrame, cosine: float
) -> DataFrame:
    """Return (node, other, n_links) rows: a node's partial link count, or a spanning forest edge if n_links is 0."""

    def unpack_blocks(
        members: pa.Array,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        node_ids, copies, vectors = members.flatten().flatten()
        offsets = lengths_to_offsets(members.value_lengths().to_numpy())[1:-1]
        return zip(
            *(
                np.split(array, offsets)
                for array in (
                    node_ids.to_numpy(),
                    copies.to_numpy(),
                    normalise_rows(to_matrix(vectors)),
                )
            )
        )

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        results = []
        for _, group in _split_by_dimension(batch):
            for left, right in zip(
                unpack_blocks(group["members"]), unpack_blocks(group["others"])
            ):
                (left_ids, left_copies, left_vectors), (
                    right_ids,
                    right_copies,
                    right_vectors,
                ) = (left, right)
                adjacency = left_vectors @ right_vectors.T >= cosine
                if not adjacency.any():
                    continue
                if left_ids[0] == right_ids[0]:
                    adjacency = np.triu(adjacency, 1)
                node_ids = np.append(left_ids, right_ids)
                degrees = np.append(adjacency @ right_copies, left_copies @ adjacency)
                member, root = spanning_stars(
                    *(
                        ids[idx]
                        for ids, idx in zip((left_ids, right_ids), adjacency.nonzero())
                    )
                )
                results += [
                    np.stack([node_ids, node_ids, degrees])[:, degrees > 0],
                    np.stack([member, root, 0 * root]),
                ]
        if results:
            yield list(np.hstack(results).copy(order="C"))

    left = blocks.withColumnRenamed("pack", "left")
    right = blocks.withColumnsRenamed({"pack": "right", "members": "others"})
    joined = pairs.join(left, "left").join(right, ["right", "label", "dimension"])
    schema = "node bigint, other bigint, n_links bigint"
    return map_batches(
        joined.select("dimension", "members", "others"), verify_batch, schema
    )
