"""Index arithmetic for ragged arrays: variable-length lists flattened into one NumPy array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and its position within that list."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - lengths_to_offsets(lengths)[list_idx]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, preserving the dtype so that hashes wrap on overflow."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    return np.diff(prefix_sums(values)[offsets])


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into consecutive slices that cost at most ``budget`` plus the cost of their last row."""
    slice_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(costs)[:-1] // budget)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(costs)])
    )


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = is_run_start(values)
    is_first[offsets[offsets < len(values)]] = True
    distinct_idx = np.flatnonzero(is_first)
    return values[distinct_idx], np.searchsorted(distinct_idx, offsets)
