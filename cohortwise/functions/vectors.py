"""Executor-side helpers for Arrow/NumPy conversion and block-wise distance computation."""

from typing import TypeVar

import numpy as np
import pyarrow as pa

Rows = TypeVar("Rows", pa.Table, pa.RecordBatch)

# Maximum number of points per tile in distance computations, sized to fit in the CPU cache.
TILE_SIZE = 384


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 0))
    return to_vector(column.flatten()).reshape(len(column), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def indices_by_value(values: np.ndarray) -> dict:
    """Map each distinct value to the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


def split_by(rows: Rows, column: str) -> dict[int, Rows]:
    """Group rows by a column, mapping each distinct value to its rows."""
    return {
        value: rows.take(indices)
        for value, indices in indices_by_value(to_vector(rows[column])).items()
    }


def with_columns(rows: Rows, **columns: np.ndarray | pa.Array) -> Rows:
    """Return the rows with the given columns appended or replaced. Replaced columns keep their position."""
    return type(rows).from_pydict(dict(zip(rows.column_names, rows.columns)) | columns)


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between ``points`` and ``references`` with a single matrix product.

    Both inputs are first centred on the mean of ``references``, which keeps the cancellation error near 1e-15.
    A distance of zero can still come out slightly negative.
    """
    origin = references.mean(axis=0)
    points = points - origin
    references = references - origin
    left = np.column_stack([points, squared_norms(points), np.ones(len(points))])
    right = np.vstack(
        [-2 * references.T, np.ones(len(references)), squared_norms(references)]
    )
    return left @ right
