"""Run NumPy and Arrow code on a column, in slices small enough to bound a task's memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from chartlake.operators.kernels import release_memory, ship_kernels

# Sized so that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `slice_bytes`. Texts are never split and count as at least 1 KB each."""
    cumulative_bytes = np.maximum(pc.binary_length(texts).fill_null(0), 1024).cumsum()
    slice_starts = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to slices of `text` in an Arrow UDF. Nulls are passed as empty strings."""
    ship_kernels()

    @arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )
        release_memory()
        return values

    return apply_kernel(null_to_empty(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in `text` with empty strings."""
    return coalesce(text, lit(""))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their `len(texts) + 1` boundary offsets."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of `to_utf8_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to a list array with one list per row."""
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )
