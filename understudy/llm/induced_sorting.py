"""Suffix array and longest common prefix (LCP) array construction for a single shard.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type*
if it sorts before the suffix at the next position, and *L-type* otherwise. An *LMS* (leftmost S-type)
suffix is an S-type suffix preceded by an L-type suffix.
"""

import numpy as np

from understudy.llm.arrays import is_run_start
from understudy.llm.hashing import sliding_uint64_view

PENDING = -1
SHORTEST_WAVE, LONGEST_WAVE = 6, 1 << 15
SINGLE_STEPS = 64


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic suffix order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:] if data else np.zeros(0, np.int32)


def permuted_lcp_array(data: bytes, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length in bytes of its suffix and the previous suffix in sorted order.

    Only irreducible LCP values, where the two suffixes are preceded by different bytes, are computed
    by direct comparison. Every other value is one less than the value at the previous position.
    """
    size = len(data)
    symbols = np.frombuffer(data, np.uint8)
    words = sliding_uint64_view(data)
    previous = np.roll(order, 1)
    previous[:1] = size
    irreducible = np.flatnonzero(
        is_run_start(symbols.take(order - 1)) | (order == 0) | (previous == 0)
    )
    starts = order[irreducible]
    distance = previous[irreducible] - order[irreducible]
    offsets = starts.astype(np.int64)
    limit = size - np.maximum(distance, 0)
    ends = np.zeros(size, np.int32)
    while len(offsets):
        diff_bits = words[offsets] ^ words[offsets + distance]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ends[starts] = offsets = np.minimum(offsets + equal_bytes, limit)
        active = np.flatnonzero((diff_bits == 0) & (offsets < limit))
        starts = starts[active]
        distance = distance[active]
        offsets = offsets[active]
        limit = limit[active]
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS. ``text`` must end with a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)
    order = buckets.induce(lms_positions)
    sorted_lms = order[is_lms.take(order)]
    lms_index = np.empty(len(text), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_index.take(sorted_lms)
    names = _name_substrings(
        text,
        sorted_lms,
        np.diff(lms_positions, append=lms_positions[-1]).take(lms_order) + 1,
    )
    if names[-1] + 1 < len(names):
        reduced_text = np.empty(len(names), np.int32)
        reduced_text[lms_order] = names
        lms_order = _sort_suffixes(reduced_text)
    return buckets.induce(lms_positions.take(lms_order))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The symbol after a run of equal symbols determines the run's type."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=len(text) + 1) > 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks (SA-IS names) to sorted substrings. Equal substrings share a rank."""
    words = sliding_uint64_view(text.tobytes())
    offsets = starts.astype(np.int64) * text.itemsize
    sizes = lengths * text.itemsize

    def read_word(rows: np.ndarray | slice, depth: int) -> np.ndarray:
        return words[offsets[rows] + depth] << (
            64 - 8 * np.minimum(sizes[rows] - depth, 8)
        ).astype(np.uint64)

    is_new = is_run_start(sizes, read_word(slice(None), 0))
    unresolved, depth = np.flatnonzero(~is_new & (sizes > 8)), 8
    while len(unresolved):
        is_new[unresolved] = differs = read_word(unresolved, depth) != read_word(
            unresolved - 1, depth
        )
        depth += 8
        unresolved = unresolved[~differs & (sizes[unresolved] > depth)]
    return np.cumsum(is_new, dtype=np.int32) - 1


class _Buckets:
    """Suffix array buckets, keyed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        type_counts = np.bincount(
            2 * text + is_s_type, minlength=2 * int(text.max()) + 2
        )
        sizes = type_counts[::2] + type_counts[1::2]
        self.text = text
        self.heads = np.cumsum(sizes) - sizes
        self.tails = len(text) - np.cumsum(sizes)
        self.holds_smaller = np.repeat(
            np.arange(len(type_counts)) % 2 == 1, type_counts
        )
        # The preceding symbol if it starts an L-type (larger) or S-type (smaller) suffix respectively, otherwise 0.
        self.larger_before = np.roll(text * ~is_s_type, 1)
        self.smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes, then induce L-type suffixes left to right and S-type suffixes right to left."""
        slots = self.holds_smaller.astype(np.int32) + PENDING
        _append_to_buckets(
            slots[::-1],
            self.tails.copy(),
            self.text.take(lms_positions[::-1]),
            lms_positions[::-1],
        )
        _induce_sort(slots, self.heads.copy(), self.larger_before)
        slots[1:][self.holds_smaller[1:]] = PENDING
        reversed_slots = slots[::-1].copy()
        _induce_sort(reversed_slots, self.tails.copy(), self.smaller_before)
        return reversed_slots[::-1].copy()


def _induce_sort(
    slots: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Scan the slots in order, appending each suffix's predecessor in the text to its bucket.

    All slots before the first pending one are final, so they are processed as one vectorised batch (a wave).
    Runs of a repeated symbol produce batches too small to benefit, so these fall back to a scalar loop.
    """
    offset, batch_size = 0, SINGLE_STEPS
    while offset < len(slots):
        batch = slots[offset : offset + batch_size]
        if batch[min_index := batch.argmin()] == PENDING:
            batch = batch[:min_index]
        if len(batch) >= SHORTEST_WAVE:
            symbols = preceding_symbols.take(batch)
            inducing = (symbols > 0).nonzero()[0]
            _append_to_buckets(
                slots, heads, symbols.take(inducing), batch.take(inducing) - 1
            )
        else:
            batch = slots[offset : offset + SINGLE_STEPS]
            for suffix in batch:
                if symbol := preceding_symbols[suffix]:
                    slots[heads[symbol]] = suffix - 1
                    heads[symbol] += 1
        offset = offset + len(batch)
        batch_size = min(batch_size // 2 + 4 * len(batch), LONGEST_WAVE)


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append each suffix to its symbol's bucket, preserving input order."""
    if not len(symbols):
        return
    indices = np.arange(len(symbols))
    sort_keys = symbols.astype(np.int64) << 32 | indices
    sort_keys.sort()
    symbols = sort_keys >> 32
    run_starts = is_run_start(symbols).nonzero()[0]
    heads[symbols.take(run_starts)] -= run_starts
    slots[heads.take(symbols) + indices] = suffixes.take(sort_keys & 0xFFFFFFFF)
    heads[symbols.take(run_starts[:-1])] += run_starts[1:]
    heads[symbols[-1]] += len(symbols)
