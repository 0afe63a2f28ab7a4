"""Flat NumPy views of ragged arrays, and varint encoding for sending counts between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    return (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a binary array without copying. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap all values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def encode_varints(
    values: np.ndarray, segment_offsets: np.ndarray | None = None
) -> pa.Array:
    """Varint-encode non-negative integers into one binary value, or one per segment given ``segment_offsets``."""
    byte_widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(byte_widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions, remaining = byte_offsets[:-1], values
    while len(remaining):
        data[positions] = remaining
        pending_indices = np.flatnonzero(remaining > 127)
        positions = positions[pending_indices] + 1
        remaining = remaining[pending_indices] >> 7
        data[positions - 1] |= 128
    return unflatten_bytes(
        data, byte_offsets[[0, -1] if segment_offsets is None else segment_offsets]
    )


def decode_varints(encoded: np.ndarray | pa.Buffer) -> np.ndarray:
    """Decode integers from the concatenated bytes of any number of ``encode_varints`` values."""
    data = np.frombuffer(encoded, np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending_indices = np.flatnonzero(data[positions - 1] >= 128)
    while len(pending_indices):
        positions[pending_indices] -= 1
        values[pending_indices] = (
            values[pending_indices] << 7 | data[positions[pending_indices]] & 127
        )
        pending_indices = pending_indices[data[positions[pending_indices] - 1] >= 128]
    return values
