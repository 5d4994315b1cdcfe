"""Vector utilities shared by the embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def normalise_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow and underflow."""
    rows = rows / np.abs(rows).max(axis=-1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)


def random_orthonormal_matrix(
    rng: np.random.Generator, n_rows: int, n_columns: int
) -> np.ndarray:
    """Sample a random matrix with orthonormal columns."""
    q, r = np.linalg.qr(rng.standard_normal((n_rows, n_columns)))
    return q * np.sign(np.diag(r))
