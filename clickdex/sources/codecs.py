"""Streaming decompression for the codecs of Spark's text source and sink, selected by file extension."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickdex.functions.text import base_name

CHUNK_BYTES = 1024 * 1024

_STREAM_CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".deflate": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}
_BLOCK_CODECS = {".snappy": "snappy", ".lz4": "lz4_raw"}

# Snappy and LZ4 never exceed this ratio, so it caps the allocation a corrupt length header can cause.
_MAX_COMPRESSION_RATIO = 255


def file_suffix(path: Column | str) -> Column:
    """Return the last file extension, including the dot, or an empty string if there is none."""
    return F.when(
        base_name(path).contains("."),
        F.concat(F.lit("."), F.substring_index(path, ".", -1)),
    ).otherwise("")


def is_compressed(path: Column | str) -> Column:
    """Check whether the file extension matches a supported compression codec, ignoring case."""
    return F.lower(file_suffix(path)).isin(*_STREAM_CODECS, *_BLOCK_CODECS)


def read_decompressed(source: pa.NativeFile, suffix: str) -> Iterator[bytes]:
    """Iterate over decompressed chunks from the file's current position. Corrupt data raises ``OSError``."""
    suffix = suffix.lower()
    if suffix in _BLOCK_CODECS:
        return _decompress_hadoop_blocks(source, pa.Codec(_BLOCK_CODECS[suffix]))
    stream = (
        pa.CompressedInputStream(source, _STREAM_CODECS[suffix])
        if suffix in _STREAM_CODECS
        else source
    )
    return iter(lambda: stream.read(CHUNK_BYTES), b"")


def _decompress_hadoop_blocks(
    source: pa.NativeFile, codec: pa.Codec
) -> Iterator[bytes]:
    """Decompress Hadoop blocks, each framed as its uncompressed length followed by length-prefixed compressed chunks."""

    def read_exactly(num_bytes: int) -> bytes:
        if num_bytes > source.size() - source.tell():
            raise OSError("Truncated compressed stream")
        return source.read(num_bytes)

    while source.tell() < source.size():
        remaining = int.from_bytes(read_exactly(4), "big")
        while remaining:
            chunk = _decompress_chunk(
                codec, read_exactly(int.from_bytes(read_exactly(4), "big")), remaining
            )
            remaining -= len(chunk)
            yield chunk


def _decompress_chunk(codec: pa.Codec, chunk: bytes, max_size: int) -> bytes:
    """Decompress a chunk that expands to at most ``max_size`` bytes.

    Arrow requires the uncompressed size, which is not stored per chunk, so binary search for the
    smallest buffer that fits.
    """

    def can_decompress(buffer_size: int) -> bool:
        try:
            codec.decompress(chunk, buffer_size)
        except (OSError, pa.ArrowInvalid):
            return False
        return True

    max_size = min(max_size, _MAX_COMPRESSION_RATIO * len(chunk))
    if not can_decompress(max_size):
        raise OSError(f"Corrupt {codec.name} compressed data")
    size = (
        bisect.bisect_left(range(max_size), True, key=can_decompress)
        if max_size and can_decompress(max_size - 1)
        else max_size
    )
    return codec.decompress(chunk, size, asbytes=True)
