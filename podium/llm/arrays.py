"""Executor-side helpers for ragged arrays stored as flat values and row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into balanced contiguous slices that may exceed `limit` by less than one row."""
    offsets = lengths_to_offsets(sizes)
    num_slices = max(1, -(-offsets[-1] // limit))
    split_points = np.searchsorted(
        offsets, np.arange(1, num_slices) * (offsets[-1] / num_slices)
    )
    boundaries = np.unique(np.concatenate([[0], split_points, [len(sizes)]])).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow array of numeric lists into values and row offsets."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().to_numpy())


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
