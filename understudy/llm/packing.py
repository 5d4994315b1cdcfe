"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence capacity.

Only the length histogram is collected to the driver, where `complements.plan_sequences` uses it to plan
the whole corpus at once. Chunks are then numbered in order of length, and each chunk's row number
determines its slot in the plan.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from understudy.functions.columns import col
from understudy.llm.arrays import lengths_to_offsets, explode_indices
from understudy.llm.batches import Columns, pack_binary, map_batches, numbers
from understudy.llm.complements import PackingPattern, plan_sequences
from understudy.llm.documents import attach, text_bytes, unique_column_name
from understudy.llm.staging import materialise_result
from understudy.llm.tokens import distribute_encoder
from understudy.operators.ordering import number_rows


def split_into_chunks(
    docs: DataFrame,
    capacity: int = 2048,
    eos_token_id: int = 0,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and return chunks as (<id_column>, piece, start, length, ids).

    Documents longer than ``capacity`` are split into full chunks, except that the first may be shorter.
    ``piece`` is the zero-based chunk index, ``start`` is the chunk's token offset in the document, and ``ids``
    holds little-endian uint32 token ids. Every row is treated as a document, even with a null or duplicate
    id. Null or empty text produces one chunk containing only the EOS token. Text is tokenised in full
    regardless of length, empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file)

    def tokenise(batch: pa.RecordBatch) -> Iterator[Columns]:
        encoded = list(map(get_encoder(), batch["text"].to_pylist()))
        n_tokens = np.array([len(ids) for ids in encoded])
        ids = np.insert(np.concatenate(encoded), np.cumsum(n_tokens), eos_token_id)
        row, chunk_idx = explode_indices(n_tokens // capacity + 1)
        end = n_tokens[row] % capacity + 1 + chunk_idx * capacity
        length = np.minimum(end, capacity)
        yield batch["id"].take(row), chunk_idx, end - length, length, pack_binary(
            ids, lengths_to_offsets(length)
        )

    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), text_bytes(text_column).alias("text")
    )
    chunks = map_batches(
        texts, tokenise, "id bigint, piece int, start bigint, length bigint, ids binary"
    )
    return chunks.withColumnRenamed("id", id_column)


def pack(
    chunks: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences as the planner can find, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and are filled contiguously from offset 0.
    Chunks of equal length are assigned slots by ``order``, so the result does not depend on partitioning.
    Duplicate rows each get a slot. Raises ValueError if a length is null or outside 1 to ``capacity``.
    Existing columns with the output names are overwritten, and all others are preserved.
    """
    row_id_column = unique_column_name()
    chunks = materialise_result(
        chunks.withColumn(row_id_column, monotonically_increasing_id())
    )
    length = when(F.col("length").between(1, capacity), F.col("length")).alias("length")
    lengths = chunks.select(
        length,
        struct(lit(0), *map(col, order)).alias("turn"),
        F.col(row_id_column).alias("row"),
    )
    counts = dict(lengths.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    slots = _slot_runs(plan_sequences(counts, capacity))

    def assign_slots(batch: pa.RecordBatch) -> Iterator[Columns]:
        (row_number,), run_starts = numbers(batch, "number"), lengths_to_offsets(
            slots[:, -1]
        )
        run = np.searchsorted(run_starts, row_number, "right") - 1
        length, first_sequence, first_offset, slots_per_sequence, _ = slots[run].T
        sequence_idx, slot_idx = np.divmod(
            row_number - run_starts[run], slots_per_sequence
        )
        yield batch[
            "row"
        ], first_sequence + sequence_idx, first_offset + slot_idx * length

    def build_output_columns(slot: Column) -> dict[str, Column]:
        return {"sequence_id": slot.sequence_id, "offset": slot.offset}

    numbered, _ = number_rows(lengths, lengths.columns, "number")
    assignments = map_batches(
        numbered.select("row", "number"),
        assign_slots,
        "row bigint, sequence_id bigint, offset bigint",
    )
    return attach(chunks, F.col(row_id_column), assignments, build_output_columns).drop(
        row_id_column
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return (sequence_id, offsets, ids) rows with the concatenated token ids and chunk offsets for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id", F.col("pieces.offset").alias("offsets"), ids.alias("ids")
    )


def _slot_runs(patterns: Sequence[PackingPattern]) -> np.ndarray:
    """Return rows of (length, first sequence, first offset, slots per sequence, total slots), sorted by length."""
    runs = []
    for pattern, first_sequence in zip(
        patterns, accumulate((pattern.sequences for pattern in patterns), initial=0)
    ):
        offset = 0
        for length, group in groupby(pattern.lengths):
            repeats = len(list(group))
            runs.append(
                (length, first_sequence, offset, repeats, repeats * pattern.sequences)
            )
            offset += repeats * length
    return np.array(sorted(runs), np.int64).reshape(-1, 5)
