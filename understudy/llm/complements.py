"""Plan sequence packing from a histogram of chunk lengths.

A plan is a list of *patterns*: chunk lengths packed together, and the number of sequences with that layout.
Its size and cost depend on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack chunks into exact-fit patterns, longest first, then pack the residual chunks with best-fit.

    The last exact-fit patterns hold the shortest chunks. They are undone if using those chunks to fill
    the gaps left by the residuals reduces the number of sequences.
    """
    index = SumIndex(counts, capacity)
    patterns = []
    residuals = Counter()
    for length in sorted(counts, reverse=True):
        while index.counts[length]:
            if pattern := index.consume_around(length):
                patterns.append(pattern)
            else:
                residuals[length] = index.withdraw(length)
    lower_bound = -(
        sum(length * count for length, count in counts.items()) // -capacity
    )
    plan = patterns + best_fit(residuals, capacity)
    n_to_undo = 1
    while patterns and count_sequences(plan) > lower_bound:
        for lengths, n_sequences in patterns[-n_to_undo:]:
            for length in lengths:
                residuals[length] += n_sequences
        patterns = patterns[:-n_to_undo]
        n_to_undo = 2 * n_to_undo
        plan = min(plan, patterns + best_fit(residuals, capacity), key=count_sequences)
    return plan


def count_sequences(plan: Iterable[PackingPattern]) -> int:
    return sum(pattern.sequences for pattern in plan)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack chunks with best-fit decreasing, processing identical sequences as a group."""
    # (free space, lengths, sequence count), sorted by free space. The last entry is the pool of empty sequences.
    bins = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, lengths, n_sequences = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(bins, (free_space, lengths, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    return [
        PackingPattern(lengths, n_sequences)
        for _, lengths, n_sequences in bins
        if lengths
    ]


class SumIndex:
    """Tracks the available chunks and how many multisets of one, two or three lengths produce each sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = Counter(counts)
        self.ways = np.zeros((4, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in +self.counts:
            self._update(length, 1)

    def consume_around(self, longest: int) -> PackingPattern | None:
        """Find an exact-fit pattern with the ``longest`` available length and apply it as many times as possible."""
        # Repeat the chunk if it is too short for three more to fill the sequence.
        min_repeats = max(1, -(self.capacity // -longest) - 3)
        for repeats in range(
            min_repeats, min(self.counts[longest], self.capacity // longest) + 1
        ):
            for n_terms in range(4):
                if lengths := self._complete((longest,) * repeats, n_terms):
                    required = Counter(lengths)
                    n_sequences = min(
                        self.counts[length] // count
                        for length, count in required.items()
                    )
                    for length, count in required.items():
                        self.counts[length] -= n_sequences * count
                        if not self.counts[length]:
                            self._update(length, -1)
                    return PackingPattern(
                        tuple(sorted(lengths, reverse=True)), n_sequences
                    )
        return None

    def withdraw(self, length: int) -> int:
        """Remove all chunks of the given length and return their count."""
        self._update(length, -1)
        return self.counts.pop(length)

    def _complete(
        self, chosen: tuple[int, ...], n_terms: int
    ) -> tuple[int, ...] | None:
        """Fill the gap exactly with ``n_terms`` available lengths, saving short chunks because they fit anywhere."""
        gap = self.capacity - sum(chosen)
        if not self.ways[n_terms, gap]:
            return None
        if not n_terms:
            return chosen
        candidates = np.arange(gap // n_terms, 0, -1)
        for length in candidates[
            self.ways[1, candidates] * self.ways[n_terms - 1, gap - candidates] > 0
        ].tolist():
            if self.counts[length] > chosen.count(length) and (
                lengths := self._complete((*chosen, length), n_terms - 1)
            ):
                return lengths
        return None

    def _update(self, length: int, sign: int) -> None:
        """Add (``sign=1``) or remove (``sign=-1``) the multisets that contain ``length``."""
        for n_terms in (1, 2, 3)[::sign]:
            self.ways[n_terms, length:] += (
                sign * self.ways[n_terms - 1, : self.capacity + 1 - length]
            )
