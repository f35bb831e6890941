"""Ragged array utilities: variable-length lists stored as a flat values array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, dtype)
    np.cumsum(lengths, dtype=dtype, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each list with `ufunc`, returning `fill_value` for empty lists."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def first_element_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of the first element of each non-empty list."""
    return offsets[:-1][np.diff(offsets) > 0]


def batch_slices(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_batch_size`; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_batch_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_arrow(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_arrow(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to flat values and offsets, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
