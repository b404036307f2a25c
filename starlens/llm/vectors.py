"""Utilities for validating embedding columns and processing them as matrices within a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_VALID_VECTOR_SQL = """vec_id IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)"""

# 128-bit vector hash, used to find duplicates without shuffling the vectors themselves.
DIGEST_SQL = "named_struct('high', xxhash64(embedding), 'low', xxhash64(size(embedding), embedding))"

_ROW_BATCH_SIZE = 512


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `id`, `vector` and `digest` for rows with an ID and a finite, nonzero vector."""
    return embeddings.filter(IS_VALID_VECTOR_SQL).selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector", f"{DIGEST_SQL} AS digest"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. All-zero rows are left unchanged."""
    matrix = matrix / np.abs(matrix).max(
        axis=1, keepdims=True, initial=np.finfo(matrix.dtype).tiny
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def make_vector_udf(
    func: Callable[[np.ndarray], pa.Array], width: int, return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies `func` to valid vectors in batches of a few hundred."""

    @F.arrow_udf(return_type)
    def vector_udf(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors.slice(offset, _ROW_BATCH_SIZE)
            for offset in range(0, len(vectors), _ROW_BATCH_SIZE)
        )
        return pa.concat_arrays([func(as_matrix(batch, width)) for batch in batches])

    return vector_udf


def rank_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. `keys` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)
