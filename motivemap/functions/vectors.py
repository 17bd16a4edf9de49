"""Vector column validation and conversion between Arrow and NumPy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from motivemap.functions.distances import CACHE_BLOCK_VALUES, row_chunks

STORED_WIDTH = 64


def vector_status(vector: str, width: int = STORED_WIDTH) -> Column:
    """Return the first matching status: ``failed``, ``wrong_width``, ``not_finite`` or ``ok``."""
    # array_contains is false only when the array contains neither the value nor a null.
    return F.expr(f"""
        CASE WHEN {vector} IS NULL OR size({vector}) = 0 THEN 'failed'
             WHEN size({vector}) != {width} THEN 'wrong_width'
             WHEN NOT array_contains({vector}, float('NaN'))
                  AND array_min({vector}) > float('-Infinity')
                  AND array_max({vector}) < float('Infinity') THEN 'ok'
             ELSE 'not_finite' END
    """)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    width = len(vectors[0]) if len(vectors) else 0
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return to_ragged_lists(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def to_ragged_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def map_vectors(
    vector: Column | str, func: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` to batches of vectors. It must return one scalar or row per vector."""

    @F.arrow_udf(return_type)
    def transform_batch(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors))
        return to_lists(result) if result.ndim == 2 else pa.array(result)

    return transform_batch(vector)


def distances_to(vector: Column | str, centres: np.ndarray) -> Column:
    """Return an array of Euclidean distances from ``vector`` to a small set of ``centres``."""

    def compute_distances(vectors: np.ndarray) -> np.ndarray:
        distances = np.empty((len(vectors), len(centres)))
        for rows in row_chunks(len(vectors), 8 * vectors.shape[1], CACHE_BLOCK_VALUES):
            for index, centre in enumerate(centres):
                distances[rows, index] = np.linalg.norm(vectors[rows] - centre, axis=1)
        return distances

    return map_vectors(vector, compute_distances, "array<double>")
