"""Expressions over ``array<double>`` vectors, and their conversion between Arrow and NumPy."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array literal in one JVM call, where ``lit`` would make one call per element."""
    elements = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return F.from_json(F.lit(json.dumps(elements)), f"array<{element_type}>")


def is_finite(value: Column) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and both infinities, and null for null input."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    return F.when(is_finite(value), value).otherwise(0.0)


def assemble_vector(columns: Iterable[str]) -> Column:
    """Assemble numeric columns into a vector, replacing null and non-finite values with 0."""
    return F.transform(F.array(*columns).cast("array<double>"), finite_or_zero)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_signs(components: np.ndarray) -> np.ndarray:
    """Resolve the sign ambiguity of each column, so that refitting produces the same vectors."""
    dominant_values = components[
        np.abs(components).round(12).argmax(axis=0), np.arange(components.shape[1])
    ]
    return components * np.where(dominant_values < 0, -1.0, 1.0)
