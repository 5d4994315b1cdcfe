"""Exact Jaccard similarity self-join on word shingles, using set relations to avoid redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).
Similar sets must share a token in their *prefixes*, so only prefixes are indexed (prefix filtering).
An index entry's *reach* is the maximum size of a similar set whose first shared token is that entry's.
The later the token appears in its set, the lower this bound (positional filtering).

1. Each set is compared with a candidate from the heads of its posting lists. If they are similar, the
   candidate becomes its *pivot* and the set is delta-encoded against it. Sets that share a pivot are split
   into *families* of bounded size, so a large cluster of near-duplicates is connected in linear time.
2. Posting lists are split into blocks by set size and sorted by position. A probe scans a block only
   while the entries' reach covers its size, and pairs that are already connected are skipped.
3. For each candidate pair of families, only the pivots need a full set intersection. The overlaps
   between their members are derived from that result and the deltas.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from understudy.functions.columns import col
from understudy.llm.arrays import (
    lengths_to_offsets,
    slice_by_cost,
    is_run_start,
    explode_indices,
)
from understudy.llm.batches import (
    Columns,
    hash_bucket,
    map_batches,
    numbers,
    unpack_binary,
)
from understudy.llm.components import find_component_roots, with_roots
from understudy.llm.documents import attach, document_key, keyed_texts
from understudy.llm.shingles import build_ordered_shingle_sets
from understudy.llm.staging import Store, materialise_result, staging

FAMILY_BYTES = 128 << 10
MEMBER_BYTES = 256
LANE_ENTRIES = 2_000
PAIRS_PER_STEP = 500_000

FAMILY_KEY_TYPE = "struct<pivot: bigint, part: bigint>"


def group_similar(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking pairs with shingle Jaccard similarity >= ``threshold``.

    Adds ``n_shingles``; ``component_id``, the smallest id in the component, including the row's own;
    and ``component_size``, the component's row count. Text is tokenised on ASCII whitespace and
    A-Z is lower-cased. A text with fewer than ``shingle_words`` words produces a single shingle.

    Returns one row per input row. Null or blank texts have no shingles and never match. Duplicate
    rows match like any other identical texts, and the threshold is inclusive. ``component_id`` is null
    only if every id in the component is null. Texts are never truncated, and empty input produces empty
    output. Existing columns with the output names are overwritten, and all others pass through.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_shingles": coalesce(match.n_shingles, lit(0)),
            "component_id": coalesce(match.component_id, col(id_column).cast("bigint")),
            "component_size": coalesce(match.component_size, lit(1)),
        }

    groups = _build_similarity_groups(
        keyed_texts(docs, id_column, text_column), threshold, shingle_words
    )
    return attach(
        docs, document_key(id_column, text_column), groups, build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each `group_similar` component to one row with the smallest id. The schema is unchanged."""
    groups = _build_similarity_groups(
        keyed_texts(docs, id_column, text_column), threshold, shingle_words
    )
    rows = docs.select(
        document_key(id_column, text_column).alias("doc"), struct("*").alias("row")
    )
    rows = attach(
        rows,
        F.col("doc"),
        groups,
        lambda match: {"leading_rows": coalesce(match.leading_rows, lit(1))},
    )
    return (
        rows.where("leading_rows = 1")
        .union(rows.where("leading_rows > 1").dropDuplicates(["doc"]))
        .select("row.*")
    )


def _build_similarity_groups(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return one row of component details for each document that has shingles.

    ``leading_rows`` is the document's row count if it is its component's representative, otherwise 0.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words must be positive"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    with staging(texts.sparkSession) as store:
        sizes = store(
            texts.groupBy("doc", length("text").alias("n_bytes")).agg(
                count("*").alias("n_rows")
            )
        )
        rows = build_ordered_shingle_sets(texts, sizes, shingle_words, ratio).where(
            "size > 0"
        )
        rows = store(rows.withColumn("row", monotonically_increasing_id()))
        nodes = rows.groupBy("high", "low").agg(F.min("row").alias("node"))
        sets = rows.where(length("tokens") > 0).select(
            F.col("row").alias("node"), "size", "tokens"
        )
        sets = store(sets.join(nodes.hint("shuffle_hash"), "node", "left_semi"))
        nodes = with_roots(nodes, _find_components(sets, ratio, store))

        documents = (
            rows.select("doc", "size", "high", "low")
            .dropDuplicates(["doc"])
            .join(sizes, "doc")
        )
        documents = store(
            documents.join(store(nodes), ["high", "low"]).select(
                "doc", "size", "n_rows", "root"
            )
        )
        groups = documents.groupBy("root").agg(
            F.min(struct(isnull("doc.id"), "doc")).doc.alias("leader"),
            F.sum("n_rows").alias("component_size"),
        )
        return materialise_result(
            documents.join(store(groups), "root").select(
                "doc",
                F.col("size").alias("n_shingles"),
                F.col("leader.id").alias("component_id"),
                "component_size",
                when(F.col("doc") == F.col("leader"), F.col("n_rows"))
                .otherwise(0)
                .alias("leading_rows"),
            )
        )


def _find_components(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Build the similarity graph over distinct sets (node, size, tokens) and run `find_component_roots` on it."""
    entries = store(_index_prefixes(sets, threshold))
    members = store(
        _encode_pivot_deltas(sets, _choose_pivot_candidates(entries, store), threshold)
    )
    pivot_roots = find_component_roots(members.select("node", "pivot"), store)

    total_bytes = F.sum(length("added") + length("removed") + MEMBER_BYTES)
    parts = (
        members.groupBy("pivot")
        .agg(ceil(total_bytes / FAMILY_BYTES).alias("parts"))
        .where("parts > 1")
    )
    family = struct(
        "pivot", hash_bucket(coalesce("parts", lit(1)), "node").alias("part")
    )
    members = store(
        with_roots(members, pivot_roots)
        .join(store(parts), "pivot", "left")
        .withColumn("family", family)
    )

    entries = entries.join(members.select("node", "family", "root"), "node")
    entries = store(
        entries.groupBy("token", "family", "root", "size").agg(
            F.max("reach").alias("reach")
        )
    )
    candidate_pairs = _probe_posting_lists(entries, threshold, store)
    families = members.groupBy("family").agg(
        collect_list(struct("size", "added", "removed")).alias("members")
    )
    families = families.join(sets, F.col("family.pivot") == F.col("node")).select(
        "family", "tokens", "members"
    )
    return find_component_roots(
        pivot_roots.union(_link_families(candidate_pairs, families, threshold)), store
    )


def _is_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _index_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()

    def index_prefixes(batch: pa.RecordBatch) -> Iterator[Columns]:
        (node, size), (tokens, n_tokens) = numbers(
            batch, "node", "size"
        ), unpack_binary(batch["tokens"], np.int64)
        set_idx, token_idx = explode_indices(
            n_tokens - _min_overlap(size, threshold) + 1
        )
        remaining = n_tokens[set_idx] - token_idx
        size = size[set_idx]
        reach = remaining * (numerator + denominator) // numerator - size
        yield tokens[lengths_to_offsets(n_tokens)[set_idx] + token_idx], node[
            set_idx
        ], size, size - remaining, reach

    return map_batches(
        sets,
        index_prefixes,
        "token bigint, node bigint, size bigint, position bigint, reach bigint",
    )


def _min_overlap(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap needed to meet the threshold, which is also the minimum size of a similar set."""
    return -(size * threshold.numerator // -threshold.denominator)


def _choose_pivot_candidates(entries: DataFrame, store: Store) -> DataFrame:
    """Return (node, head) rows, choosing the similarly sized posting list head with the lowest token position."""
    banded = entries.withColumn("band", floor(8 * log2("size")))
    head = F.min(struct("position", "node", "size", "reach"))
    heads = (
        banded.groupBy("token", "band")
        .agg(head.alias("head"), count("*").alias("n"))
        .where("n > 1")
    )
    candidates = banded.join(store(heads), ["token", "band"]).where(
        "head.node != node AND head.size <= reach AND size <= head.reach"
    )
    return candidates.groupBy("node").agg(F.min("head").node.alias("head"))


def _encode_pivot_deltas(
    sets: DataFrame, heads: DataFrame, threshold: Fraction
) -> DataFrame:
    """Delta-encode each set against its pivot, returning (node, pivot, size, added, removed) rows.

    A set that is not similar to its pivot candidate (``head``) becomes its own pivot.
    """

    def encode_deltas(batch: pa.RecordBatch) -> Iterator[Columns]:
        deltas = []
        for row in batch.to_pylist():
            pivot, added, removed = row["node"], b"", b""
            if row["head"] is not None:
                tokens = np.frombuffer(row["tokens"], np.uint64)
                head = np.frombuffer(row["head_tokens"], np.uint64)
                in_head = _contains_tokens(head, tokens)
                if _is_similar(
                    int(in_head.sum()), row["size"] + row["head_size"], threshold
                ):
                    pivot = row["head"]
                    added = tokens[~in_head].tobytes()
                    removed = head[~_contains_tokens(tokens, head)].tobytes()
            deltas.append((row["node"], pivot, row["size"], added, removed))
        yield list(map(list, zip(*deltas)))

    head_sets = heads.join(sets.toDF("head", "head_size", "head_tokens"), "head")
    schema = "node bigint, pivot bigint, size bigint, added binary, removed binary"
    return map_batches(sets.join(head_sets, "node", "left"), encode_deltas, schema)


def _contains_tokens(sorted_tokens: np.ndarray, query_tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, query_tokens), mode="clip")
        == query_tokens
    )


def _probe_posting_lists(
    entries: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return distinct (left, right) pairs of unconnected families that pass the positional filter on a shared token.

    Entries of a posting list's most frequent component are only indexed, while the rest also act as probes.
    Long lists are salted on both sides to handle skew, with one tile per (entry salt, probe salt) pair.
    """
    counts = entries.groupBy("token", "root").count().groupBy("token")
    token_stats = counts.agg(
        F.max(struct("count", "root")).alias("main"), F.sum("count").alias("n")
    )
    token_stats = token_stats.where("n > main.count").select(
        "token",
        F.col("main.root").alias("main"),
        ceil(F.col("n") / LANE_ENTRIES).alias("entry_lanes"),
        ceil((F.col("n") - F.col("main.count")) / LANE_ENTRIES).alias("probe_lanes"),
    )
    candidates = entries.join(store(token_stats), "token")

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str, is_probe: bool
    ) -> DataFrame:
        entry = struct(
            lit(is_probe).alias("probing"),
            "family.pivot",
            "family.part",
            "root",
            "size",
            "reach",
        )
        salts = explode(sequence(lit(0), F.col(replica_col) - 1)).alias(replica_col)
        return df.select(
            "token",
            hash_bucket(F.col(salt_col), "family").alias(salt_col),
            salts,
            entry.alias("entry"),
        )

    tiles = salt_and_replicate(candidates, "entry_lanes", "probe_lanes", False)
    tiles = tiles.unionByName(
        salt_and_replicate(
            candidates.where("root != main"), "probe_lanes", "entry_lanes", True
        )
    )
    # Repartition explicitly, or Spark reuses the join's partitioning by token and runs all of a list's tiles in one task.
    tile_key = "token", "entry_lanes", "probe_lanes"
    tiles = (
        tiles.repartition(*tile_key)
        .groupBy(*tile_key)
        .agg(collect_list("entry").alias("entries"))
    )

    def probe_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        tile = batch["entries"].value_parent_indices().to_numpy().astype(np.int64)
        fields = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["entries"].flatten().flatten()
        )
        is_probe, pivot, part, root, size, reach = fields
        families, family_idx = np.unique(
            np.column_stack([pivot, part]), axis=0, return_inverse=True
        )
        keys = pa.StructArray.from_arrays(list(families.T.copy()), ["pivot", "part"])
        for probe, entry in _probe_with_block_skipping(
            tile, is_probe, size, np.minimum(reach, 0xFFFFFFFF), threshold
        ):
            pairs = np.sort(
                np.stack([family_idx[probe], family_idx[entry]])[
                    :, root[probe] != root[entry]
                ],
                axis=0,
            )
            yield [
                keys.take(side)
                for side in np.divmod(
                    np.unique(pairs[0] * len(keys) + pairs[1]), len(keys)
                )
            ]

    return map_batches(
        tiles.select("entries"),
        probe_tiles,
        f"left {FAMILY_KEY_TYPE}, right {FAMILY_KEY_TYPE}",
    ).distinct()


def _probe_with_block_skipping(
    tile: np.ndarray,
    is_probe: np.ndarray,
    size: np.ndarray,
    reach: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, entry) indices in the same tile whose sizes are within each other's reach, skipping the rest."""
    entries = np.flatnonzero(~is_probe)
    probes = np.flatnonzero(is_probe)
    entries = entries[np.lexsort((-reach[entries], size[entries], tile[entries]))]
    is_block_start = is_run_start(tile[entries], size[entries])
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (tile[entries] << 32 | size[entries])[is_block_start]
    entry_keys = (np.cumsum(is_block_start) << 32) - reach[entries]

    first_block = np.searchsorted(
        block_keys, tile[probes] << 32 | _min_overlap(size[probes], threshold)
    )
    n_blocks = np.maximum(
        np.searchsorted(block_keys, tile[probes] << 32 | reach[probes], "right")
        - first_block,
        0,
    )
    for probe_slice in slice_by_cost(n_blocks, PAIRS_PER_STEP):
        probe_idx, block_offset = explode_indices(n_blocks[probe_slice])
        probe = probes[probe_slice][probe_idx]
        block = first_block[probe_slice][probe_idx] + block_offset
        scan_lengths = (
            np.searchsorted(entry_keys, ((block + 1) << 32) - size[probe], "right")
            - block_starts[block]
        )
        for scan_slice in slice_by_cost(scan_lengths, PAIRS_PER_STEP):
            scan_idx, entry_offset = explode_indices(scan_lengths[scan_slice])
            yield probe[scan_slice][scan_idx], entries[
                block_starts[block[scan_slice]][scan_idx] + entry_offset
            ]


def _link_families(
    pairs: DataFrame, families: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return an edge between the pivots of two families if any member of one is similar to any member of the other."""

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        sides = (
            map(_Family, batch[f"{side}_tokens"], batch[f"{side}_members"])
            for side in ("left", "right")
        )
        matches = batch.filter(
            [left.is_linked_to(right, threshold) for left, right in zip(*sides)]
        )
        yield matches["left"].field("pivot"), matches["right"].field("pivot")

    for side in ("left", "right"):
        pairs = pairs.join(
            families.toDF(side, f"{side}_tokens", f"{side}_members"), side
        )
    return map_batches(pairs, verify_pairs, "node bigint, root bigint")


class _Family:
    """A group of sets stored as a pivot plus each member's added (+1) and removed (-1) tokens."""

    def __init__(self, pivot: pa.BinaryScalar, members: pa.ListScalar) -> None:
        sizes, added, removed = (
            field.to_pylist() for field in members.values.flatten()
        )
        counts = [len(tokens) // 8 for tokens in added + removed]
        self.pivot = np.frombuffer(pivot.as_py(), np.uint64)
        self.sizes = np.array(sizes)
        self.changes = np.frombuffer(b"".join(added + removed), np.uint64)
        was_removed, self.member = np.divmod(
            np.repeat(np.arange(len(counts)), counts), len(sizes)
        )
        self.signs = 1 - 2 * was_removed

    def is_linked_to(self, other: "_Family", threshold: Fraction) -> bool:
        overlaps = (
            _contains_tokens(self.pivot, other.pivot).sum()
            + self._gains(other.pivot)[:, None]
            + other._gains(self.pivot)
        )
        changed_in_both = np.intersect1d(self.changes, other.changes)
        if len(changed_in_both):
            overlaps += self._table(changed_in_both) @ other._table(changed_in_both).T
        return bool(
            _is_similar(overlaps, self.sizes[:, None] + other.sizes, threshold).any()
        )

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``tokens`` minus the pivot's overlap."""
        return np.bincount(
            self.member,
            self.signs * _contains_tokens(tokens, self.changes),
            len(self.sizes),
        )

    def _table(self, tokens: np.ndarray) -> np.ndarray:
        """Build the member-by-token delta matrix for ``tokens``: +1 if added, -1 if removed, otherwise 0."""
        deltas = np.zeros((len(self.sizes), len(tokens)))
        mask = _contains_tokens(tokens, self.changes)
        deltas[self.member[mask], np.searchsorted(tokens, self.changes[mask])] = (
            self.signs[mask]
        )
        return deltas
