"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes of one text. The suffix array of a whole corpus does
not fit on one machine, so windows are partitioned such that equal windows land in the same shard:

1. A window's *anchor* (its minimizer) is the smallest hash among its fixed-length substrings.
   Adjacent windows usually share an anchor and are shuffled together as one *segment*.
2. A segment whose anchor occurs only once contains no duplicate window and is never extracted.
3. Identical segments are merged into one with a count. If an anchor still has too many segments for
   one shard, they are split again using longer anchors, up to the full window length.
4. Each shard builds its suffix array by induced sorting. Equal windows are then adjacent, with a
   common prefix of at least ``min_bytes``.

Anchors only determine partitioning, so a hash collision between anchors cannot change the result.

A passage of many short words may be shorter than a window. To report such passages shared between
documents, steps 1 to 3 are repeated with word windows, and each shard gives equal windows the same id.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from understudy.llm.arrays import lengths_to_offsets, is_run_start, explode_indices
from understudy.llm.batches import (
    Columns,
    group_count,
    hash_bucket,
    to_list_array,
    map_batches,
    map_groups,
    numbers,
    make_text_udf,
)
from understudy.llm.documents import attach, document_key, keyed_texts, text_bytes
from understudy.llm.hashing import GOLDEN_GAMMA, WordSpans, split_words
from understudy.llm.induced_sorting import permuted_lcp_array, suffix_array
from understudy.llm.staging import Store, materialise_result, staging

SHARD_BYTES = 1 << 20
SEGMENT_WINDOWS = 4096

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
MULTIPLE_OWNERS = 0


class _WindowStrategy(NamedTuple):
    """The steps that differ between byte windows and word windows.

    A segment's *tally* is its occurrence count for byte windows, or the hash of its sole owner for word windows.
    """

    places: Callable[[DataFrame, int, int], DataFrame]
    merge_tallies: Callable[[str], Column]
    search: Callable[[pa.Table, int], Columns]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    shared_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    Adds ``removed_spans``, the maximal removed spans as sorted byte offsets (start, end), and
    ``kept_bytes``, the remaining UTF-8 text. The latter is binary because a removal may split a character.

    All occurrences are removed, including those within one text, overlapping ones and those in duplicate
    rows. Matches never cross text boundaries. Each input row yields one output row, regardless of its id.
    Null text is treated as empty, texts are never truncated, and empty input yields empty output.
    Existing columns with the output names are replaced, and all others pass through.

    With ``shared_words``, also adds ``shared_spans``: the byte offsets of passages of at least that many
    words that also occur in another document, merged where they overlap. These do not affect what is
    removed. Words are split on any run of ASCII whitespace and compared case-sensitively. For this
    check, rows with the same id and text count as one document.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if shared_words is not None and shared_words < 1:
        raise ValueError("shared_words must be positive")
    texts = keyed_texts(docs, id_column, text_column).withColumnRenamed("doc", "owner")
    doc_spans = _find_spans(
        texts.withColumn("tally", lit(1)),
        min_bytes,
        _WindowStrategy(_locate_byte_segments, F.sum, _repeated_runs),
    )
    if shared_words:
        word_strategy = _WindowStrategy(
            _locate_word_segments, _unique_owner, _shared_runs
        )
        shared_spans = _find_spans(
            texts.withColumn("tally", xxhash64("owner")), shared_words, word_strategy
        )
        doc_spans = doc_spans.join(
            shared_spans.withColumnRenamed("spans", "shared"), "owner", "full"
        )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        spans = coalesce(matched.spans, array().cast(SPANS_TYPE))
        kept_bytes = make_text_udf(_without, "binary")(text_bytes(text_column), spans)
        extra_columns = (
            {"shared_spans": coalesce(matched.shared, array().cast(SPANS_TYPE))}
            if shared_words
            else {}
        )
        return {"removed_spans": spans, "kept_bytes": kept_bytes, **extra_columns}

    return attach(
        docs, document_key(id_column, text_column), doc_spans, build_output_columns
    )


def _find_spans(texts: DataFrame, window: int, strategy: _WindowStrategy) -> DataFrame:
    """Return (owner, spans) for each (owner, text, tally) row in which the strategy finds duplicate spans."""
    anchor_length = max(1, window // 4)
    with staging(texts.sparkSession) as store:
        positions = store(strategy.places(texts, window, anchor_length))
        repeated_anchors = store(
            positions.groupBy("anchor")
            .agg(F.sum("sightings").alias("n"))
            .where("n > 1")
        )
        candidates = positions.join(
            repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"
        )
        return materialise_result(
            _repeated_spans(
                _extract_segments(texts, candidates),
                window,
                anchor_length,
                strategy,
                store,
            )
        )


def _locate_byte_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the position and anchor occurrence count of every segment in each (owner, text) row."""

    def locate_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        strings = batch["text"].to_pylist()
        data = b"".join(strings)
        offsets = lengths_to_offsets(np.array([len(string) for string in strings]))
        if len(data) >= window:
            row, *segment_columns = _compute_segments(
                np.frombuffer(data, np.uint8).astype(np.uint64),
                offsets,
                window,
                anchor_bytes,
            )
            yield batch["owner"].take(row), *segment_columns

    return _map_segment_positions(texts, locate_segments)


def _locate_word_segments(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Locate word-window segments. Each counts as one occurrence, since matches within one text are ignored."""

    def locate_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = split_words(batch["text"].to_pylist())
        if len(words.starts) >= window:
            row, anchors, first_word, n_words, _ = _compute_segments(
                words.hashes(), words.bounds, window, anchor_words
            )
            starts, ends = _byte_spans(words, row, first_word, n_words)
            yield batch["owner"].take(
                row
            ), anchors, starts, ends - starts, np.ones_like(row)

    return _map_segment_positions(texts, locate_segments)


def _map_segment_positions(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterator[Columns]]
) -> DataFrame:
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, anchor bigint, start int, length int, sightings int"
    return map_batches(texts.select("owner", "text"), batch_fn, schema)


def _compute_segments(
    symbols: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row, anchor, start, length and anchor occurrence count, given bytes or word hashes."""
    hashes = _sliding_reduce(symbols, anchor_length, _combine_hashes) * GOLDEN_GAMMA
    # Pack the position into the low 32 bits, so the minimum key locates the leftmost minimum hash.
    keys = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    min_keys = _sliding_reduce(
        keys, window - anchor_length + 1, lambda left, right, _: np.minimum(left, right)
    )
    starts = np.union1d(
        np.flatnonzero(is_run_start(min_keys)), offsets[offsets < len(min_keys)]
    )
    row = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(min_keys)) + window - 1, offsets[row + 1]
    )
    has_full_window = ends - starts >= window
    anchors = hashes[min_keys[starts[has_full_window]] & np.uint64(0xFFFFFFFF)].view(
        np.int64
    )
    row, starts, ends = (
        row[has_full_window],
        (starts - offsets[row])[has_full_window],
        (ends - offsets[row])[has_full_window],
    )
    # Periodic text repeats the same anchor, so merge adjacent segments that share one.
    group_starts = np.flatnonzero(is_run_start(row, anchors, starts // SEGMENT_WINDOWS))
    occurrences = np.diff(group_starts, append=len(row))
    lengths = ends[group_starts + occurrences - 1] - starts[group_starts]
    return (
        row[group_starts],
        anchors[group_starts],
        starts[group_starts],
        lengths,
        occurrences,
    )


def _byte_spans(
    words: WordSpans, row: np.ndarray, first_word: np.ndarray, n_words: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the start and end byte offsets of each run of words. Offsets and ``first_word`` are relative to the text."""
    first_word = words.bounds[row] + first_word
    text_start = words.text_starts[row]
    last_word = first_word + n_words - 1
    return (
        words.starts[first_word] - text_start,
        words.starts[last_word] + words.lengths[last_word] - text_start,
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    hashes = left * np.uint64(pow(int(GOLDEN_GAMMA), covered, 1 << 64))
    hashes += right
    return hashes


def _extract_segments(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Extract the segments at ``positions`` from (owner, text, tally) rows, each identified by a content digest."""
    sorted_positions = sort_array(collect_set(struct("start", "length", "anchor")))
    texts_with_positions = texts.join(
        positions.groupBy("owner")
        .agg(sorted_positions.alias("at"))
        .hint("shuffle_hash"),
        "owner",
    )

    def slice_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        strings = batch["text"].to_pylist()
        row = batch["at"].value_parent_indices()
        start, length, anchor = batch["at"].flatten().flatten()
        slices = zip(row.to_pylist(), start.to_pylist(), length.to_pylist())
        segments = [
            strings[index][offset : offset + size] for index, offset, size in slices
        ]
        yield batch["owner"].take(row), batch["tally"].take(
            row
        ), start, length, anchor, segments

    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, tally bigint, start int, length int, anchor bigint, text binary"
    return map_batches(texts_with_positions, slice_segments, schema).withColumn(
        "digest", unhex(substring(sha2("text", 256), 1, 32))
    )


def _repeated_spans(
    segments: DataFrame,
    window: int,
    anchor_length: int,
    strategy: _WindowStrategy,
    store: Store,
) -> DataFrame:
    """Return (owner, spans) rows with the byte spans covered by duplicate windows in each owner's segments."""
    segments = store(segments)
    anchor_sizes = (
        segments.select("anchor", "digest", "length")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("length").alias("n"))
    )
    anchor_sizes = store(
        anchor_sizes.withColumn(
            "crowded", (col("n") > SHARD_BYTES) & lit(anchor_length < window)
        )
    )
    bytes_by_skew = dict(anchor_sizes.groupBy("crowded").sum("n").collect())
    distinct = segments.groupBy("anchor", "digest", "text").agg(
        strategy.merge_tallies("tally").alias("tally")
    )
    distinct = distinct.withColumnRenamed("digest", "owner")
    if True in bytes_by_skew:
        distinct = store(
            distinct.join(anchor_sizes.where("crowded").drop("n"), "anchor", "left")
        )
        skewed = distinct.where("crowded")
        next_anchor_length = window - (window - anchor_length) // 4
        subsegments = _extract_segments(
            skewed.select("owner", "text", "tally"),
            strategy.places(skewed, window, next_anchor_length),
        )
        runs = _repeated_spans(
            subsegments, window, next_anchor_length, strategy, store
        ).select("owner", inline("spans"))
        non_skewed = distinct.where("crowded IS NULL")
        runs = runs.union(
            _search_shards(
                non_skewed, bytes_by_skew.get(False), window, strategy.search
            )
        )
    else:
        runs = _search_shards(
            distinct, bytes_by_skew.get(False), window, strategy.search
        )
    runs = store(runs.toDF("digest", "run_start", "run_end"))
    span = struct(
        *(
            (col("start") + col(f"run_{bound}")).alias(bound)
            for bound in ("start", "end")
        )
    )
    by_owner = (
        segments.select("owner", "start", "digest")
        .join(runs, "digest")
        .groupBy("owner")
    )
    owner_spans = by_owner.agg(sort_array(collect_set(span)).alias("spans"))
    return owner_spans.withColumn("spans", arrow_udf(_merge_spans, SPANS_TYPE)("spans"))


def _unique_owner(tally: str) -> Column:
    return when(F.min(tally) == F.max(tally), F.min(tally)).otherwise(MULTIPLE_OWNERS)


def _search_shards(
    segments: DataFrame,
    n_bytes: int | None,
    window: int,
    search: Callable[[pa.Table, int], Columns],
) -> DataFrame:
    """Shard distinct segments by anchor and return (owner, start, end) for each run of duplicate windows."""

    def search_shard(shard: pa.Table) -> Iterator[Columns]:
        yield search(shard, window)

    shard = hash_bucket(group_count(n_bytes, SHARD_BYTES), "anchor").alias("shard")
    sharded = segments.select(shard, "owner", "text", "tally")
    return map_groups(
        sharded, "shard", search_shard, "owner binary, start bigint, end bigint"
    )


def _repeated_runs(shard: pa.Table, window: int) -> Columns:
    """Find the runs of byte windows in a shard that occur more than once."""
    strings, (occurrences,) = shard["text"].to_pylist(), numbers(shard, "tally")
    data = b"".join(strings)
    lengths = np.array([len(string) for string in strings])
    suffixes = suffix_array(data)
    matches_previous = (permuted_lcp_array(data, suffixes) >= window).take(suffixes)
    # Weight each position by its segment's occurrence count, or by 0 if its window would overrun the segment.
    run_lengths = np.column_stack(
        [lengths - window + 1, np.full(len(lengths), window - 1)]
    ).ravel()
    counts = np.repeat(
        np.column_stack([np.minimum(occurrences, 2), 0 * occurrences])
        .ravel()
        .astype(np.int8),
        run_lengths,
    )
    match_ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    group = np.cumsum(~matches_previous[match_ranks])
    positions = suffixes[match_ranks]
    is_repeated = counts > 1
    is_repeated[positions] = (np.bincount(group, counts[positions])[group] > 1) & (
        counts[positions] > 0
    )

    offsets = lengths_to_offsets(lengths)
    run_bounds = np.union1d(np.flatnonzero(is_run_start(is_repeated)), offsets)
    runs = np.flatnonzero(is_repeated[run_bounds[:-1]])
    row = np.searchsorted(offsets, run_bounds[runs], "right") - 1
    return (
        shard["owner"].take(row),
        run_bounds[runs] - offsets[row],
        run_bounds[runs + 1] + window - 1 - offsets[row],
    )


def _shared_runs(shard: pa.Table, window: int) -> Columns:
    """Find the runs of word windows in a shard that have more than one owner."""
    words, (owners,) = split_words(shard["text"].to_pylist()), numbers(shard, "tally")
    window_ids = _sliding_reduce(
        _factorize(words.data.split()),
        window,
        lambda left, right, _: _factorize(left << 32 | right),
    )
    row, position = explode_indices(np.diff(words.bounds) - window + 1)
    window_ids = window_ids[words.bounds[row] + position]
    owners = owners[row]
    reference_owner = np.zeros(len(words.starts), np.int64)
    reference_owner[window_ids] = owners
    is_shared = (
        np.bincount(
            window_ids,
            (owners != reference_owner[window_ids]) | (owners == MULTIPLE_OWNERS),
        )[window_ids]
        > 0
    )

    # Adjacent windows overlap and form one run, unless they are single words.
    run_starts = np.flatnonzero(is_run_start(row, is_shared) | (window == 1))
    shared_starts = run_starts[is_shared[run_starts]]
    n_windows = np.diff(run_starts, append=len(row))[is_shared[run_starts]]
    return shard["owner"].take(row[shared_starts]), *_byte_spans(
        words, row[shared_starts], position[shared_starts], n_windows + window - 1
    )


def _factorize(values: np.ndarray | list[bytes]) -> np.ndarray:
    """Dictionary-encode the values as zero-based integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge adjacent or overlapping spans within each sorted list."""
    row = spans.value_parent_indices().to_numpy().astype(np.int64)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    max_end = np.maximum.accumulate(row << 32 | ends)
    is_first = is_run_start(row) | ((row << 32 | starts) > np.roll(max_end, 1))
    merged = pa.StructArray.from_arrays(
        [starts[is_first], max_end[np.roll(is_first, -1)] & 0xFFFFFFFF],
        ["start", "end"],
    )
    return to_list_array(
        merged, np.searchsorted(row[is_first], np.arange(len(spans) + 1))
    )


def _without(texts: list[bytes], removed: pa.Array) -> list[bytes]:
    def remove_from_text(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return list(map(remove_from_text, texts, removed.to_pylist()))
