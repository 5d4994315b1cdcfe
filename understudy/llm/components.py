"""Distributed connected components for graphs of any size.

Alternates two steps, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
each task contracts its edges into stars, then a join points every node at its grandparent (pointer jumping).
Edges are partitioned by their larger endpoint and each task emits at most one edge per node, which avoids
skew: the members of a huge component are never all shuffled to its root's task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from understudy.llm.batches import (
    Columns,
    group_count,
    hash_bucket,
    map_batches,
    map_groups,
    numbers,
)
from understudy.llm.staging import Store

LINKS_PER_TASK = 500_000

STAR_EDGES_SCHEMA = "node bigint, root bigint"


def find_component_roots(links: DataFrame, store: Store) -> DataFrame:
    """Return (node, root) rows for a two-column edge list. A root is its component's smallest node and has no row."""
    stars = store(map_batches(links.toDF("node", "root"), _contract, STAR_EDGES_SCHEMA))
    while True:
        n_groups = group_count(stars.count(), LINKS_PER_TASK)
        stars = store(
            map_groups(
                stars.withColumn("group", hash_bucket(n_groups, "node")),
                "group",
                _contract,
                STAR_EDGES_SCHEMA,
            )
        )
        if n_groups == 1:
            return stars
        parents = store(
            stars.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        reparented = stars.join(parents, "root", "left").groupBy(
            "node", coalesce("above", "root").alias("root")
        )
        reparented = store(reparented.agg(count("above").alias("moves")))
        stars = reparented.drop("moves")
        if (
            reparented.groupBy("node")
            .agg(F.sum(col("moves") + 1).alias("open"))
            .where("open > 1")
            .isEmpty()
        ):
            return stars


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``. An isolated node is its own root."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars, connecting each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]


def _contract(links: pa.RecordBatch | pa.Table) -> Iterator[Columns]:
    yield spanning_stars(*numbers(links, "node", "root"))
