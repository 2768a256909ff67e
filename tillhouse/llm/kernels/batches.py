"""Helpers for size-bounded batching of a task's rows and for flat views of variable-length values."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the value size, so that batches of empty values are also bounded.
ROW_OVERHEAD_BYTES = 64
_LARGE_INPUT_BYTES = 8 << 20


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds at most ``block_bytes`` of the non-null ``column``, plus one row."""
    pending, total_bytes = [], 0
    for batch in batches:
        row_bytes = pc.binary_length(batch[column]).to_numpy() + np.int64(
            ROW_OVERHEAD_BYTES
        )
        block_ids = (total_bytes + lengths_to_offsets(row_bytes)) // block_bytes
        start = 0
        for end in np.flatnonzero(np.diff(block_ids)) + 1:
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, start = [], end
        if start < len(batch):
            pending.append(batch[start:])
        total_bytes += row_bytes.sum()
    if pending:
        yield pa.concat_batches(pending)
    release_memory(total_bytes)


def release_memory(input_bytes: int) -> None:
    """Release unused memory after a large input; the allocators would otherwise retain it while the worker is idle."""
    if input_bytes > _LARGE_INPUT_BYTES:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *elements.shape[1:]), elements.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(elements, offsets[non_empty])
    return totals


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array without nulls."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    return (
        np.frombuffer(
            data_buffer,
            np.uint8,
            offsets[-1],
            np.frombuffer(offsets_buffer, np.int32)[values.offset],
        ),
        offsets,
    )


def to_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the raw bytes of one segment of ``elements``."""
    offsets_buffer = pa.array(offsets * elements.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(
        np.ascontiguousarray(elements).reshape(-1).view(np.uint8)
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of a string array without nulls."""
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-null string or binary by summing the hashes of its (position, byte) pairs."""
    data, offsets = flatten_bytes(values)
    positions = concat_ranges(np.zeros(len(values), np.int64), np.diff(offsets)).astype(
        np.uint64
    )
    return splitmix64(segment_sum(splitmix64(positions << 8 | data), offsets))
