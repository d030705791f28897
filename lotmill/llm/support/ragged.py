"""Ragged arrays: sequences stored in one flat NumPy array, so tasks can process text batches without a Python loop.

As in Arrow, sequence i lies between `offsets[i]` and `offsets[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers. Unsigned sums wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element and each one that differs from its predecessor in any key."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is many times faster than `numpy.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items. Only a single-item slice may exceed `limit` in total size."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an Arrow string array, treating nulls as empty."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of an Arrow string array, treating nulls as empty."""
    data, offsets = unpack_strings(strings)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return points, offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), offsets
    )


def from_code_points(points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data = np.frombuffer(
        points.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return pack_binary(data, byte_offsets[offsets]).view(pa.large_string())


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_lists(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating nulls as empty."""
    lengths = array.value_lengths().fill_null(0).to_numpy()
    return array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop byte offsets of words delimited by ASCII whitespace. Words never cross text boundaries."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x04)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & is_word_byte),
        np.flatnonzero(is_boundary[1:] & is_word_byte) + 1,
    )
