"""Running array code inside Spark tasks, on pieces of bounded size.

The work functions yield columns in the order of the declared schema, as NumPy arrays, Arrow arrays or lists.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from understudy.llm.arrays import slice_by_cost

# Array code needs some tens of bytes per byte of text; slices of this size keep it in the processor's cache.
SLICE_BYTES = 256 << 10

Columns = Sequence[np.ndarray | pa.Array | list]


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to all rows, batch by batch. A column named ``text`` limits the bytes in a batch."""
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for rows in (
                _slice_by_bytes(batch["text"])
                if "text" in batch.schema.names
                else [slice(None)]
            ):
                yield from _to_record_batches(work(batch[rows]), fields)

    task.__name__ = work.__name__
    return df.mapInArrow(task, schema)


def map_groups(
    df: DataFrame, by: str, work: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to each group. The caller chooses groups of bounded size."""
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def task(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_to_record_batches(work(rows), fields), fields)

    task.__name__ = work.__name__
    return df.groupBy(by).applyInArrow(task, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    by: str,
    work: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the rows that both tables have in each group. The caller chooses groups of bounded size."""
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def task(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_record_batches(work(left_rows, right_rows), fields), fields
        )

    task.__name__ = work.__name__
    # Fresh names keep the sides apart when both derive from one table.
    right = right.select(*(col(name).alias(name) for name in right.columns))
    return left.groupBy(by).cogroup(right.groupBy(by)).applyInArrow(task, schema)


def make_text_udf(
    work: Callable[..., np.ndarray | pa.Array | list], returns: str
) -> Callable[..., Column]:
    """A column function from ``work``, which maps a list of byte strings, and any further arrays, to a value each."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def task(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        parts = [
            work(texts[rows].to_pylist(), *(other[rows] for other in others))
            for rows in _slice_by_bytes(texts)
        ]
        return pa.concat_arrays(
            [_to_arrow_array(part, arrow_type) for part in parts or [[]]]
        )

    task.__name__ = work.__name__
    return arrow_udf(task, returns)


def group_count(amount: int | None, per_group: int) -> int:
    """How many groups it takes to hold ``amount``; at least one."""
    return max(1, ceil((amount or 0) / per_group))


def hash_bucket(groups: int | Column, *columns: str | Column) -> Column:
    """Deal rows into numbered groups by a hash of the given columns."""
    return pmod(xxhash64(*columns), lit(groups))


def numbers(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each list of ``values`` as one byte string, which Spark moves far faster than an array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The values that `blobs` packed, end to end, and how many each row holds."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    return slice_by_cost(pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES)


def _to_arrow_array(
    values: np.ndarray | pa.Array | pa.ChunkedArray | list, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _to_record_batches(
    results: Iterable[Columns], fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        arrays = [
            _to_arrow_array(values, field.type)
            for values, field in zip(columns, fields, strict=True)
        ]
        if len(arrays[0]):
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)
