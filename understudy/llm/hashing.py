"""Vectorised 64-bit hashing of the words in a batch of texts."""

from typing import NamedTuple

import numpy as np

from understudy.llm.arrays import lengths_to_offsets, list_sums, explode_indices

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def positional_hashes(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Mix each hash with its position, so that the results sum to an order-sensitive hash of the sequence."""
    return mix64(hashes + (positions + 1).astype(np.uint64) * GOLDEN_GAMMA)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset from 0 to ``len(data)``, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each of the given non-empty byte spans of ``data``."""
    blocks = sliding_uint64_view(data)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return positional_hashes(
            mix64(
                blocks[offsets] << (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
            ),
            remaining,
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    long_span_idx, block_idx = explode_indices(n_extra)
    span = long_spans[long_span_idx]
    offset = 8 * (block_idx + 1)
    hashes[long_spans] += list_sums(
        hash_blocks(starts[span] + offset, lengths[span] - offset),
        lengths_to_offsets(n_extra),
    )
    return hashes


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``, which concatenates texts with a newline before and after each."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    text_starts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: list[bytes], separators: bytes = WHITE_SPACE) -> WordSpans:
    """Split texts into maximal runs of non-separator bytes. ``separators`` must include the newline byte."""
    data = b"\n".join([b"", *texts, b""])
    table = bytearray(b"\x01" * 256)
    for separator in separators:
        table[separator] = 0
    in_word = np.frombuffer(data.translate(table), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    text_starts = 1 + lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    return WordSpans(
        data, boundaries[::2].copy(), boundaries[1::2] - boundaries[::2], text_starts
    )


class HashTable:
    """Maps 64-bit hashes to values, optimised for bulk lookups where most keys are absent."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values = values[order]
        self.occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        self.occupied[self._cells(hashes)] = True

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is absent."""
        result = np.zeros(len(hashes), self.values.dtype)
        candidates = np.flatnonzero(self.occupied[self._cells(hashes)])
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        result[candidates] = self.values[positions] * (
            self.hashes[positions] == hashes[candidates]
        )
        return result

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.occupied) - 1)
