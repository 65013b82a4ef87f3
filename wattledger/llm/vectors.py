"""Column expressions and matrix helpers for embeddings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    size,
)


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    # NaN sorts above infinity.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return coalesce(has_no_nulls & (max_abs > 0) & (max_abs < float("inf")), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to the rows of a float64 matrix."""
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows are scaled first to prevent overflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
