"""Corpus-wide removal of exact and near-duplicate lines, using word-level edit distance.

Two lines are within ``k`` edits if and only if deleting up to ``k`` words from each yields the same
*deletion variant* with at most ``k`` *gaps* (deletion positions), counting a gap shared by both lines
once (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007).

1. Deduplicate identical lines by fingerprint, keeping the first occurrence.
2. Prune lines that share no segment with another line. ``k`` edits leave at least one of ``k + 1``
   segments unchanged, so these lines cannot match and need no variants.
3. Emit every variant of the remaining lines as a hashed join key. A variant and its gaps determine
   which lines are within ``k`` edits, so each line is joined to the earliest match instead of all matches.
4. Verify the edit distance of each candidate pair on the original words.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    count,
    explode,
    first,
    getbit,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from understudy.functions.columns import col
from understudy.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    slice_by_cost,
    prefix_sums,
    explode_indices,
)
from understudy.llm.batches import Columns, to_list_array, map_batches, make_text_udf
from understudy.llm.documents import attach, document_key, keyed_texts, text_bytes
from understudy.llm.hashing import mix64, positional_hashes, split_words
from understudy.llm.staging import Store, materialise_result, staging

VARIANTS_PER_BATCH = 200_000

LINE_POSITION_TYPE = "struct<id: bigint, mark: bigint, line: int>"


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line within ``max_edits`` of an earlier line, even if that line is also removed.

    An edit inserts, deletes or substitutes a word. Words are case-sensitive and split on ASCII
    whitespace. Lines with fewer than ``min_words`` words only match exactly, and blank lines are always
    kept. Lines are ordered by document id (nulls first), then by line number. A line of ``n`` words
    has about ``n ** max_edits`` variants, so ``max_edits`` above 1 is best suited to short lines.

    Rewrites the text column and adds ``removed_lines``, the zero-based numbers of the removed lines.
    Returns one row per input row. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. Null texts stay null, long texts
    and lines are never truncated, and empty input returns an empty DataFrame. An existing
    ``removed_lines`` column is overwritten; other columns pass through.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    texts = keyed_texts(docs, id_column, text_column)
    with staging(docs.sparkSession) as store:
        lines = store(_index_lines(texts, max_edits, min_words))
        distinct = lines.groupBy("high", "low").agg(
            F.min("place").alias("first"),
            first("parts").alias("parts"),
            count("*").alias("copies"),
        )
        distinct = store(distinct)
        segments = distinct.select(
            F.col("first").alias("place"), explode(array_distinct("parts")).alias("key")
        )
        near_duplicates = _find_near_duplicate_lines(
            store(_fetch_lines(texts, _filter_shared_keys(segments, store))),
            max_edits,
            store,
        )
        exact_duplicates = lines.join(
            distinct.where("copies > 1").hint("shuffle_hash"), ["high", "low"]
        ).where("place != first")
        removed = materialise_result(
            _group_lines_by_document(
                exact_duplicates.select("place").union(near_duplicates)
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        line_numbers = coalesce(result.lines, array().cast("array<int>"))
        # Mark the UDF nondeterministic so the optimiser does not evaluate it for a filter and again for the output.
        cleaned_text = make_text_udf(_without_lines, "binary").asNondeterministic()(
            text_bytes(text_column), line_numbers
        )
        return {
            text_column: when(
                col(text_column).isNotNull(), cleaned_text.cast("string")
            ),
            "removed_lines": line_numbers,
        }

    return attach(
        docs, document_key(id_column, text_column), removed, build_output_columns
    )


def within_edit_distance(left: Sequence, right: Sequence, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``."""
    if abs(len(left) - len(right)) > max_distance:
        return False
    if max_distance == 0:
        return left == right
    mismatch = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edits = ((1, 1), (1, 0), (0, 1))
    return mismatch is None or any(
        within_edit_distance(
            left[mismatch + i :], right[mismatch + j :], max_distance - 1
        )
        for i, j in edits
    )


def _index_lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the position, 128-bit fingerprint and segment hashes of every non-blank line."""

    def index_lines(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = split_words(batch["text"].to_pylist())
        line_starts = (
            np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
        )
        word_counts = np.diff(np.searchsorted(words.starts, line_starts))
        non_blank = np.flatnonzero(word_counts)
        row_idx = (
            np.searchsorted(words.text_starts, line_starts[non_blank], "right") - 1
        )
        line_numbers = (
            non_blank - np.searchsorted(line_starts, words.text_starts)[row_idx]
        ).astype(np.int32)
        positions = pa.StructArray.from_arrays(
            [*batch["doc"].take(row_idx).flatten(), line_numbers],
            ["id", "mark", "line"],
        )

        hashes = words.hashes()
        offsets = lengths_to_offsets(word_counts[non_blank])
        terms = positional_hashes(hashes, explode_indices(word_counts[non_blank])[1])
        high, low = (
            list_sums(values, offsets).view(np.int64)
            for values in (terms, mix64(terms))
        )
        yield positions, high, low, _hash_parts(hashes, offsets, max_edits, min_words)

    return map_batches(
        texts,
        index_lines,
        f"place {LINE_POSITION_TYPE}, high bigint, low bigint, parts array<bigint>",
    )


def _hash_parts(
    hashes: np.ndarray, offsets: np.ndarray, max_edits: int, min_words: int
) -> pa.Array:
    """Hash each line's segments into blocking keys, so that near-duplicate lines share at least one key.

    Some segment ``j`` of the shorter line is unchanged, with at most ``j`` edits before it and
    ``max_edits - j`` after it (Li et al., "Pass-Join", 2011). This bounds its shift relative to the
    nearer end of the line. Segment widths are rounded so that lines of similar length use the same width.
    """
    word_counts = np.diff(offsets)
    line_idx_chunks, keys, previous_width = [], [], 0
    for length_diff in range(max_edits + 1):
        exact_width = np.maximum(word_counts - length_diff, min_words) // (
            max_edits + 1
        )
        dropped_bits = np.maximum(np.frexp(exact_width)[1] - 4, 0)
        width = exact_width >> dropped_bits << dropped_bits
        eligible = (
            (word_counts - length_diff >= min_words)
            & (width != previous_width)
            & (max_edits > 0)
        )
        previous_width = width
        for segment in range(max_edits + 1):
            max_shift = min(segment, max_edits - segment)
            base_start = (
                segment * width
                if segment == max_shift
                else word_counts - (max_shift + 1) * width
            )
            for start in (
                base_start + shift for shift in range(-max_shift, max_shift + 1)
            ):
                line_idx = np.flatnonzero(
                    eligible & (start >= 0) & (start + width <= word_counts)
                )
                parent_idx, word_pos = explode_indices(width[line_idx])
                terms = positional_hashes(
                    hashes[
                        (offsets[line_idx] + start[line_idx])[parent_idx] + word_pos
                    ],
                    word_pos,
                )
                line_idx_chunks.append(line_idx)
                keys.append(
                    list_sums(terms, lengths_to_offsets(width[line_idx]))
                    + np.uint64(segment)
                )
    parent_idx = np.concatenate(line_idx_chunks)
    keys_by_line = np.concatenate(keys).view(np.int64)[
        np.argsort(parent_idx, kind="stable")
    ]
    return to_list_array(
        keys_by_line,
        lengths_to_offsets(np.bincount(parent_idx, minlength=len(word_counts))),
    )


def _filter_shared_keys(df: DataFrame, store: Store) -> DataFrame:
    shared_keys = store(df.groupBy("key").count().where("count > 1"))
    return df.join(shared_keys.hint("shuffle_hash"), "key", "left_semi")


def _group_lines_by_document(line_positions: DataFrame) -> DataFrame:
    doc_key = struct("place.id", "place.mark").alias("doc")
    return line_positions.groupBy(doc_key).agg(
        sort_array(collect_set("place.line")).alias("lines")
    )


def _fetch_lines(texts: DataFrame, line_positions: DataFrame) -> DataFrame:
    """Return (place, text) rows for the lines at the given positions."""

    def fetch_lines(batch: pa.RecordBatch) -> Iterator[Columns]:
        lines = [text.split(b"\n") for text in batch["text"].to_pylist()]
        row_idx = batch["lines"].value_parent_indices()
        line_numbers = batch["lines"].flatten()
        positions = pa.StructArray.from_arrays(
            [*batch["doc"].take(row_idx).flatten(), line_numbers],
            ["id", "mark", "line"],
        )
        yield positions, [
            lines[row][number]
            for row, number in zip(row_idx.to_pylist(), line_numbers.to_pylist())
        ]

    matched_texts = texts.join(
        _group_lines_by_document(line_positions).hint("shuffle_hash"), "doc"
    )
    return map_batches(
        matched_texts, fetch_lines, f"place {LINE_POSITION_TYPE}, text binary"
    ).distinct()


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Given distinct (place, text) lines, return the positions of those within ``max_edits`` of an earlier line."""
    variants = store(
        _filter_shared_keys(_generate_deletion_variants(lines, max_edits), store)
    )

    def select_gaps(bitmask: int) -> Column:
        return F.filter("gaps", lambda _, index: getbit(lit(bitmask), index) == 1)

    # Including the shared gaps in the join key limits each row to one match per deletion count.
    gap_subset = explode(array_distinct(array(*map(select_gaps, range(2**max_edits)))))
    variants = variants.select(
        "place", "key", size("gaps").alias("deleted"), gap_subset.alias("common")
    )
    earliest = variants.groupBy("key", "common", F.col("deleted").alias("others")).agg(
        F.min("place").alias("other")
    )
    within_max_edits = F.col("deleted") + F.col("others") - size("common") <= max_edits
    pairs = variants.join(earliest, ["key", "common"]).where(
        within_max_edits & (F.col("other") < F.col("place"))
    )
    pairs = pairs.select("place", "other").distinct()
    texts = pairs.join(lines.toDF("other", "other_text"), "other").join(lines, "place")

    def verify_edits(batch: pa.RecordBatch) -> Iterator[Columns]:
        text_pairs = zip(batch["text"].to_pylist(), batch["other_text"].to_pylist())
        yield [
            batch["place"].filter(
                [
                    within_edit_distance(left.split(), right.split(), max_edits)
                    for left, right in text_pairs
                ]
            )
        ]

    return map_batches(texts, verify_edits, f"place {LINE_POSITION_TYPE}")


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return a (place, key, gaps) row for every way to delete up to ``max_edits`` words from each line.

    A gap id encodes the number of retained words before a deletion and its index among consecutive
    deletions. The size of the union of two lines' gaps is then the number of edits in their alignment.
    """

    def emit_variants(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = split_words(batch["text"].to_pylist())
        hashes, offsets = words.hashes(), words.bounds
        _, word_pos = explode_indices(np.diff(offsets))
        # Prefix sums give the hash of any left-shifted word range with a single subtraction.
        shifted_sums = [
            prefix_sums(positional_hashes(hashes, word_pos - shift))
            for shift in range(max_edits + 1)
        ]

        def expand_variants(
            line_idx: np.ndarray,
            start: np.ndarray,
            prefix_hash: np.ndarray,
            gaps: np.ndarray,
        ) -> Iterator[Columns]:
            """Yield variants, then recurse with one more deletion. ``prefix_hash`` covers the words retained before ``start``."""
            n_deleted = gaps.shape[1]
            end = offsets[line_idx + 1]
            keys = (
                prefix_hash
                + shifted_sums[n_deleted][end]
                - shifted_sums[n_deleted][start]
            ).view(np.int64)
            yield batch["place"].take(line_idx), keys, to_list_array(
                gaps.ravel(), n_deleted * np.arange(len(line_idx) + 1)
            )
            for chunk in (
                slice_by_cost(end - start, VARIANTS_PER_BATCH)
                if n_deleted < max_edits
                else ()
            ):
                parent_idx, n_skipped = explode_indices((end - start)[chunk])
                parent_idx += chunk.start
                word_idx = start[parent_idx] + n_skipped
                gap = (word_pos[word_idx] - n_deleted) * max_edits
                if n_deleted:
                    gap = np.where(n_skipped == 0, gaps[parent_idx, -1] + 1, gap)
                next_hash = (
                    prefix_hash[parent_idx]
                    + shifted_sums[n_deleted][word_idx]
                    - shifted_sums[n_deleted][start[parent_idx]]
                )
                yield from expand_variants(
                    line_idx[parent_idx],
                    word_idx + 1,
                    next_hash,
                    np.column_stack([gaps[parent_idx], gap]),
                )

        empty_gaps = np.zeros((len(batch), 0), np.int64)
        yield from expand_variants(
            np.arange(len(batch)),
            offsets[:-1],
            np.zeros(len(batch), np.uint64),
            empty_gaps,
        )

    return map_batches(
        lines,
        emit_variants,
        f"place {LINE_POSITION_TYPE}, key bigint, gaps array<bigint>",
    )


def _without_lines(texts: list[bytes], removed: pa.Array) -> list[bytes]:
    def drop_lines(text: bytes, line_numbers: set[int]) -> bytes:
        return b"\n".join(
            line
            for number, line in enumerate(text.split(b"\n"))
            if number not in line_numbers
        )

    return [
        drop_lines(text, set(line_numbers)) if line_numbers else text
        for text, line_numbers in zip(texts, removed.to_pylist())
    ]
