"""NumPy and Arrow helpers for ragged arrays: variable-length lists stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to 0."""
    nonempty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    if len(nonempty):
        sums[nonempty] = np.add.reduceat(values, offsets[nonempty], dtype=sums.dtype)
    return sums


def batch_slices_by_size(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_batch_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_batch_size, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def factorise(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning integer codes and the distinct values in order of first appearance."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def list_array_to_buffers(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array_from_buffers(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets. Inverse of ``list_array_to_buffers``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def string_array_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that contains no nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, binary: bool = False
) -> pa.Array:
    """Build an Arrow string or binary array without copying the bytes. Inverse of ``string_array_to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary() if binary else pa.large_string(), len(offsets) - 1, buffers
    )
