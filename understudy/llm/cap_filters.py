"""Locality-sensitive spherical-cap filters built from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching" (2016). A code
splits the space into orthogonal blocks and samples unit codewords in each. Every combination of one codeword
per block defines a filter direction, so a thousand dot products can evaluate millions of filters.
"""

from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np

from understudy.llm.arrays import lengths_to_offsets, explode_indices
from understudy.llm.hashing import positional_hashes
from understudy.llm.vectors import random_orthonormal_matrix, normalise_rows

FILTERS_PASSED_PER_CODE = 2
FILTERS_PER_VECTOR = 256
MAX_CODEWORDS = 400
MIN_BLOCK_SIZE = 8
TRIAL_PAIRS = 2_000


@dataclass(frozen=True)
class CapFilters:
    """Independent codes with shape (code, block, codeword, component), and the minimum total score to pass a filter."""

    codes: np.ndarray
    level: float

    @staticmethod
    def design(
        dimension: int, n_vectors: int, cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Build enough filters that unrelated vectors rarely collide, and enough codes for ``recall`` at ``cosine``.

        Per-code recall is estimated on random pairs; it does not depend on the data.
        """
        rng = np.random.default_rng([seed, dimension])
        n_blocks = ceil(log(FILTERS_PER_VECTOR * n_vectors, MAX_CODEWORDS))
        n_codewords = ceil((FILTERS_PER_VECTOR * n_vectors) ** (1 / n_blocks))
        block_size = max(ceil(dimension / n_blocks), MIN_BLOCK_SIZE)
        padded_dim = n_blocks * block_size
        level = sqrt(n_blocks) * _cap_height(
            padded_dim, FILTERS_PASSED_PER_CODE / n_codewords**n_blocks
        )

        def sample_code(dim: int) -> np.ndarray:
            codewords = normalise_rows(
                rng.standard_normal((n_blocks, n_codewords, block_size))
            )
            return (
                codewords
                @ random_orthonormal_matrix(rng, padded_dim, dim).reshape(
                    n_blocks, block_size, dim
                )
            ).astype(np.float32)

        code_recall = CapFilters(sample_code(padded_dim)[None], level)._share_caught(
            cosine, rng
        )
        n_codes = ceil(
            log(1 - recall) / log(1 - np.clip(code_recall, 1 / TRIAL_PAIRS, 0.9))
        )
        return CapFilters(
            np.stack([sample_code(dimension) for _ in range(n_codes)]), level
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, filter hash) pairs where the unit vector lies in the filter's cap."""
        rows, hashes = zip(
            *(
                self._list_decode(unit_vectors, code_idx)
                for code_idx in range(len(self.codes))
            )
        )
        return np.concatenate(rows), np.concatenate(hashes)

    def nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hash of each vector's closest direction in the first code."""
        codeword_idx = self._scores(unit_vectors, 0).argmax(axis=2)
        return positional_hashes(
            codeword_idx.astype(np.uint64), np.arange(codeword_idx.shape[1])
        ).sum(axis=1)

    def _scores(self, vectors: np.ndarray, code_idx: int) -> np.ndarray:
        code = self.codes[code_idx]
        return (vectors.astype(np.float32) @ code.reshape(-1, code.shape[2]).T).reshape(
            len(vectors), *code.shape[:2]
        )

    def _list_decode(
        self, unit_vectors: np.ndarray, code_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate codeword combinations block by block, pruning those that cannot reach the score threshold."""
        scores = self._scores(unit_vectors, code_idx)
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=1) - self.level
        rows = np.arange(len(unit_vectors))
        margin = slack
        hashes = np.full(len(unit_vectors), code_idx, np.uint64)
        for block in range(scores.shape[1]):
            candidates = np.flatnonzero(
                scores[:, block] >= (max_scores[:, block] - slack)[:, None]
            )
            candidate_rows, codeword_idx = np.divmod(candidates, scores.shape[2])
            candidate_counts = np.bincount(candidate_rows, minlength=len(unit_vectors))
            path_idx, branch_idx = explode_indices(candidate_counts[rows])
            rows = rows[path_idx]
            codeword_idx = codeword_idx[
                lengths_to_offsets(candidate_counts)[rows] + branch_idx
            ]
            margin = margin[path_idx] - (
                max_scores[rows, block] - scores[rows, block, codeword_idx]
            )
            viable = margin >= 0
            rows = rows[viable]
            margin = margin[viable]
            hashes = positional_hashes(hashes[path_idx], codeword_idx)[viable]
        return rows, hashes

    def _share_caught(self, cosine: float, rng: np.random.Generator) -> float:
        x, noise = normalise_rows(
            rng.standard_normal((2, TRIAL_PAIRS, self.codes.shape[3]))
        )
        y = cosine * x + sqrt(1 - cosine**2) * normalise_rows(
            noise - x * (x * noise).sum(axis=1, keepdims=True)
        )
        (x_rows, x_hashes), (y_rows, y_hashes) = self.passed(x), self.passed(y)
        return (
            len(
                np.unique(
                    x_rows[
                        np.isin(
                            positional_hashes(x_hashes, x_rows),
                            positional_hashes(y_hashes, y_rows),
                        )
                    ]
                )
            )
            / TRIAL_PAIRS
        )


def _cap_height(dimension: int, fraction: float) -> float:
    """Return the dot product with a fixed direction that the given fraction of unit vectors exceeds."""
    heights = np.linspace(1, -1, 200_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(np.interp(fraction, area / area[-1], heights))
