"""Serialize text segments for the :mod:`suffix_dedup` shuffle, with one compressed payload per address.

Each payload (the ``parcel`` column) starts with its uncompressed size. The compressed body holds the row count, the
numeric fields in columnar order, and the segment bytes. No schema is stored, so overhead is low even for a single row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from clickdex.llm.arrays import binary_array, byte_view, sizes_to_offsets
from clickdex.llm.documents import DOC_KEY_SCHEMA

SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, lead int, bytes binary"
PACKED_SEGMENTS_SCHEMA = "kind int, address int, rows int, parcel binary"

_NUMERIC_COLUMNS = ("doc_id", "text_key", "start", "lead")
# Two extra columns store the doc_id null flag and the segment length in bytes.
_COLUMN_COUNT = len(_NUMERIC_COLUMNS) + 2


def pack_segments(
    segments: pa.RecordBatch, addresses: np.ndarray, kind: int
) -> Iterator[pa.RecordBatch]:
    """Group segments by address and serialize each group into one compressed payload."""
    if not len(segments):
        return
    segments = segments.take(np.argsort(addresses, kind="stable"))
    (data, byte_offsets), (addresses, counts) = byte_view(segments["bytes"]), np.unique(
        addresses, return_counts=True
    )
    columns = [
        *(segments[name].fill_null(0) for name in _NUMERIC_COLUMNS),
        segments["doc_id"].is_null(),
        np.diff(byte_offsets),
    ]
    metadata = np.array([np.asarray(column) for column in columns], "<i8")
    group_offsets = sizes_to_offsets(counts).tolist()
    codec, payloads = pa.Codec("zstd", 3), []
    for start, end in zip(group_offsets, group_offsets[1:]):
        parts = (
            (end - start).to_bytes(8, "little"),
            metadata[:, start:end].tobytes(),
            data[byte_offsets[start] : byte_offsets[end]],
        )
        content = b"".join(parts)
        payloads.append(
            len(content).to_bytes(4, "little") + codec.compress(content, asbytes=True)
        )
    header_columns = np.int32([np.full(len(payloads), kind), addresses, counts])
    yield pa.record_batch(
        [*header_columns, payloads], names=["kind", "address", "rows", "parcel"]
    )


def unpack_segments(payloads: Iterable[bytes]) -> pa.RecordBatch:
    """Deserialize zero or more payloads into a single batch of segments."""
    codec = pa.Codec("zstd")
    metadata = [np.zeros((_COLUMN_COUNT, 0), np.int64)]
    data = bytearray()
    for payload in map(memoryview, payloads):
        content = memoryview(
            codec.decompress(payload[4:], int.from_bytes(payload[:4], "little"))
        )
        n_rows = int.from_bytes(content[:8], "little")
        metadata.append(
            np.frombuffer(content, "<i8", _COLUMN_COUNT * n_rows, 8)
            .reshape(_COLUMN_COUNT, n_rows)
            .copy()
        )
        data += content[8 + metadata[-1].nbytes :]
    doc_ids, text_keys, starts, leads, id_is_null, sizes = np.hstack(metadata)
    columns = [
        pa.array(doc_ids, mask=id_is_null != 0),
        text_keys,
        starts.astype(np.int32),
        leads.astype(np.int32),
    ]
    content = binary_array(np.frombuffer(data, np.uint8), sizes_to_offsets(sizes)).cast(
        pa.binary()
    )
    return pa.record_batch([*columns, content], names=[*_NUMERIC_COLUMNS, "bytes"])
