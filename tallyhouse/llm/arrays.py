"""Moving between Arrow batches and flat numpy arrays inside tasks.

A ragged column is handled as its values end to end and `offsets`, one more than there are rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

ArrowColumn = pa.Array | pa.ChunkedArray


def combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: ArrowColumn) -> np.ndarray:
    return combine_chunks(column).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For every value of a ragged column, the row it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged column of integers or flags."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flags the first of each run of equal values."""
    flags = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=flags[1:])
    return flags


def flatten_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list column without nulls."""
    column = combine_chunks(column)
    return to_numpy(column.flatten()), lengths_to_offsets(
        to_numpy(pc.list_value_length(column))
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column without nulls."""
    column = combine_chunks(column).cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Each row's values as raw bytes."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def iter_slices(column: ArrowColumn, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows in runs of about `slice_bytes`, which keeps working arrays small."""
    starts = lengths_to_offsets(to_numpy(pc.binary_length(column).fill_null(0)))[:-1]
    firsts = np.flatnonzero(flag_run_starts(starts // slice_bytes)).tolist()
    return map(slice, firsts, [*firsts[1:], len(column)])
