"""Column functions for embeddings, and batched matrix operations that run in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    rint,
)

# Rank scores at nine decimal places so that floating-point noise doesn't break ties between equal vectors.
_RANK_SCALE = 1e9
_SLICE_ROWS = 2_000


def is_valid_vector(embedding: Column | str) -> Column:
    """Return whether a vector is non-zero and all of its values are finite."""
    min_value = array_min(embedding)
    max_value = array_max(embedding)
    infinity = float("inf")
    # array_contains returns null if an element is null, and Spark orders NaN above infinity.
    is_finite = ~array_contains(embedding, -infinity) & (max_value < infinity)
    return is_finite & ((min_value != 0) | (max_value != 0))


def score_rank(score: Column | str) -> Column:
    """Return the sort key for a similarity score, using the same rounding as ``top_k_per_row``."""
    return rint((col(score) if isinstance(score, str) else score) * _RANK_SCALE)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each slice's matrix takes only a few megabytes."""
    for batch in batches:
        yield from (
            batch.slice(start, _SLICE_ROWS)
            for start in range(0, len(batch), _SLICE_ROWS)
        )


def pack_vectors(embeddings: pa.ListArray) -> pa.BinaryArray:
    """Pack each vector into one binary value, so Spark doesn't serialize it element by element."""
    values = np.asarray(embeddings.flatten())
    offsets = np.asarray(embeddings.offsets)
    byte_offsets = ((offsets - offsets[0]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(embeddings),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def pack_vector_column(embedding: Column | str) -> Column:
    """Convert a column of valid float vectors to the binary format of ``pack_vectors``."""

    @arrow_udf("binary")
    def pack(embeddings: pa.Array) -> pa.Array:
        return pack_vectors(embeddings)

    return pack(embedding)


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more vectors of equal dimension, packed or unpacked, as the rows of a matrix."""
    if embeddings.type in (pa.binary(), pa.large_binary()):
        values = np.frombuffer(b"".join(embeddings.to_pylist()), np.float32)
    else:
        values = np.asarray(pc.list_flatten(embeddings))
    return values.astype(np.float64).reshape(len(embeddings), -1)


def to_unit_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack valid vectors into a matrix and L2-normalize each row."""
    matrix = as_matrix(embeddings)
    matrix /= np.sqrt(np.vecdot(matrix, matrix))[:, None]
    return matrix


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``count`` finite scores; lower columns win ties."""
    kth = max(scores.shape[1] - count, 0)
    # Lower the threshold enough to include every score that ties with the k-th best after rounding.
    threshold = np.nan_to_num(
        np.partition(scores, kth, axis=1)[:, [kth]] - 2 / _RANK_SCALE
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= threshold), scores.shape[1])
    sort_keys = np.rint(scores[rows, columns] * _RANK_SCALE)
    order = np.lexsort((columns, -sort_keys, rows))
    order = order[np.isfinite(sort_keys[order])]
    rows, columns = rows[order], columns[order]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[in_top_k], columns[in_top_k]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each unit-norm point to each centroid."""
    return 1 - 2 * (points @ centroids.T) + (centroids**2).sum(axis=1)
