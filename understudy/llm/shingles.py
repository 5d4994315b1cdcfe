"""Build each document's set of word shingles, ordered by ascending document frequency.

Documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts, and shards
sum those counts and return the frequencies of shingles that occur in more than one document. A shingle
costs one entry per block regardless of its frequency. Shingles are identified by their hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from understudy.llm.arrays import (
    lengths_to_offsets,
    distinct_per_list,
    list_sums,
    slice_by_cost,
    is_run_start,
    explode_indices,
)
from understudy.llm.batches import (
    SLICE_BYTES,
    Columns,
    pack_binary,
    group_count,
    hash_bucket,
    map_cogroups,
    map_groups,
    numbers,
    unpack_binary,
)
from understudy.llm.documents import DOCUMENT_KEY
from understudy.llm.hashing import GOLDEN_GAMMA, HashTable, mix64, split_words

BLOCK_BYTES = 4 << 20
BLOCKS_PER_SHARD = 2
ROW_BYTES = 64


def build_shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their list offsets. A text under ``width`` words is one shingle."""
    words = split_words([text.lower() for text in texts])
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that a short one still fills a single shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    counts = np.where(n_words < width, np.minimum(n_words, 1), n_words - width + 1)
    run_lengths = np.column_stack([counts, n_words + width - counts]).ravel()
    is_shingle_start = np.repeat(np.tile([True, False], len(texts)), run_lengths)[
        : len(hashes)
    ]
    return distinct_per_list(
        mix64(hashes[is_shingle_start]), lengths_to_offsets(counts)
    )


def build_ordered_shingle_sets(
    texts: DataFrame, sizes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return (doc, size, high, low, tokens) rows with each set's size, 128-bit fingerprint and shared shingles.

    A *token* is a shingle hash prefixed with a one-byte frequency bucket, so rare shingles sort first.
    Shingles unique to one document are omitted. If there are so many of them that the set cannot
    reach the similarity threshold, ``tokens`` is empty. ``sizes`` holds each document's ``n_bytes`` and
    ``n_rows``. Duplicate rows of a document may or may not be deduplicated in the output.
    """
    row_bytes = col("n_bytes") + ROW_BYTES
    n_bytes, max_duplicate_bytes = sizes.agg(
        F.sum(row_bytes * col("n_rows")), F.max(row_bytes * (col("n_rows") - 1))
    ).first()
    if n_bytes and max_duplicate_bytes > BLOCK_BYTES:
        # Duplicate rows would all hash to one block, so deduplicate them map-side to avoid skew.
        texts = texts.distinct()
    n_blocks = group_count(n_bytes, BLOCK_BYTES)
    n_shards = np.uint64(group_count(n_blocks, BLOCKS_PER_SHARD))

    def to_counter_keys(shingles: np.ndarray) -> np.ndarray:
        """Pack the shard id above the low 32 bits of each hash. Collisions only overestimate frequencies."""
        return ((shingles >> 32) * n_shards >> 32) << 32 | shingles & 0xFFFFFFFF

    def iter_shingle_sets(
        block: pa.Table,
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        strings = block["text"].to_pylist()
        for rows in slice_by_cost(
            np.array([len(string) + 1 for string in strings]), SLICE_BYTES
        ):
            yield rows, *build_shingle_sets(strings[rows], width)

    def count_block_shingles(block: pa.Table) -> Iterator[Columns]:
        keys = np.concatenate(
            [to_counter_keys(shingles) for _, shingles, _ in iter_shingle_sets(block)]
        )
        keys, counts = np.unique(keys, return_counts=True)
        shard_starts = np.flatnonzero(is_run_start(keys >> 32))
        offsets = np.append(shard_starts, len(keys))
        repeated_indices = np.flatnonzero(counts > 1)
        extra_counts = keys[repeated_indices] << 32 | (
            counts[repeated_indices] - 1
        ).astype(np.uint64)
        yield (
            keys[shard_starts] >> 32,
            pa.repeat(block["block"][0], len(shard_starts)),
            pack_binary(keys.astype(np.uint32), offsets),
            pack_binary(extra_counts, np.searchsorted(repeated_indices, offsets)),
        )

    def aggregate_shard_counts(shard: pa.Table) -> Iterator[Columns]:
        (keys, lengths), (extra_counts, _) = unpack_binary(
            shard["counters"], np.uint32
        ), unpack_binary(shard["extras"], np.uint64)
        sorted_keys = np.sort(keys)
        duplicate_keys = sorted_keys[~is_run_start(sorted_keys)]
        shared_keys, inverse = np.unique(
            np.concatenate([duplicate_keys, extra_counts >> 32]), return_inverse=True
        )
        frequency = 1 + np.bincount(
            inverse,
            np.concatenate([np.ones(len(duplicate_keys)), extra_counts & 0xFFFFFFFF]),
        )
        freq_buckets = HashTable(
            shared_keys, (4 * np.log2(frequency)).astype(np.uint8)
        ).get(keys.astype(np.uint64))
        shared_indices = np.flatnonzero(freq_buckets)
        offsets = np.searchsorted(shared_indices, lengths_to_offsets(lengths))
        yield shard["block"], shard["shard"], pack_binary(
            keys[shared_indices], offsets
        ), pack_binary(freq_buckets[shared_indices], offsets)

    def order_block_shingles(
        block: pa.Table, frequencies: pa.Table
    ) -> Iterator[Columns]:
        keys, lengths = unpack_binary(frequencies["counters"], np.uint32)
        shards = np.repeat(numbers(frequencies, "shard")[0].astype(np.uint64), lengths)
        bucket_by_key = HashTable(
            shards << 32 | keys, unpack_binary(frequencies["grades"], np.uint8)[0]
        )
        for rows, shingles, offsets in iter_shingle_sets(block):
            size = np.diff(offsets)
            freq_buckets = bucket_by_key.get(to_counter_keys(shingles))
            shared_indices = np.flatnonzero(freq_buckets)
            shared_offsets = np.searchsorted(shared_indices, offsets)
            n_tokens = np.diff(shared_offsets)
            n_tokens[n_tokens * threshold.denominator < size * threshold.numerator] = 0
            row, position = explode_indices(n_tokens)
            shared_indices = shared_indices[shared_offsets[row] + position]
            tokens = (
                freq_buckets[shared_indices].astype(np.uint64) << 56
                | shingles[shared_indices] >> 8
            )
            high, low = (
                list_sums(values, offsets).view(np.int64)
                for values in (shingles, mix64(shingles))
            )
            yield block["doc"][rows], size, high, low, pack_binary(
                *distinct_per_list(tokens, lengths_to_offsets(n_tokens))
            )

    blocks = texts.withColumn("block", hash_bucket(n_blocks, "doc"))
    counts = map_groups(
        blocks,
        "block",
        count_block_shingles,
        "shard bigint, block bigint, counters binary, extras binary",
    )
    frequencies = map_groups(
        counts,
        "shard",
        aggregate_shard_counts,
        "block bigint, shard bigint, counters binary, grades binary",
    )
    schema = f"doc {DOCUMENT_KEY}, size bigint, high bigint, low bigint, tokens binary"
    return map_cogroups(
        blocks,
        frequencies.where(length("grades") > 0),
        "block",
        order_block_shingles,
        schema,
    )
