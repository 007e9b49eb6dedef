"""NumPy views of Arrow batches and array utilities for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 increment and multipliers (all odd).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes``, counting the ``text`` column plus ``row_bytes`` per row."""
    for batch in batches:
        for rows in bounded_slices(
            byte_view(batch["text"])[1] + row_bytes * np.arange(len(batch) + 1),
            max_bytes,
        ):
            yield batch[rows]


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to compressed Arrow IPC bytes, which Spark can store as a single opaque value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: bytes | pa.Buffer) -> pa.RecordBatch:
    """Deserialize a batch written by :func:`serialize_batch`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(counts)[group_ids]


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_runs(
    word_mask: np.ndarray, *breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of true values, also splitting before each index in ``breaks``."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[np.concatenate(breaks)] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    return starts, np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
