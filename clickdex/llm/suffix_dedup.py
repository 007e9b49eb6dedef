"""Exact substring deduplication using a distributed suffix sort.

A repeat of ``min_bytes`` appears as two suffixes with a common prefix of that length, so only that *window* of
each suffix is sorted. Sampled splitters partition the windows into buckets. Each bucket is sorted by multikey
quicksort together with its adjacent splitters, which catches duplicates across both bucket boundaries.

Sorting by leading bytes would send adjacent windows to different buckets and shuffle the corpus ``min_bytes``
times. A window's sort key therefore starts with its *minimizer* (``lead`` in the schema): the 32 bytes at its
lowest-hash position. Equal windows have equal minimizers, and adjacent windows usually share one, so they are
shuffled as a single text *segment*. The full key is the minimizer, its offset, the window, and a hash of the
window's location, which acts as a salt so that a splitter can fall inside a run of equal windows.

Segments are shuffled in compressed *blocks* (the ``parcel`` column). One block per bucket would degrade to single
rows, so partitioning has two stages. The shuffle sends segments to a *range* of many buckets, and only that range's
task receives its internal splitters. The task partitions the segments by bucket, Spark's external sort groups them,
and the buckets are sorted sequentially. A task holds one bucket at a time, and bucket size is independent of corpus size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    bounded_slices,
    byte_view,
    sliding_uint64_view,
    expand,
    mix64,
    sizes_to_offsets,
    true_runs,
)
from clickdex.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_key_and_text,
    with_join_hint,
    text_or_empty,
)
from clickdex.llm.parcels import (
    PACKED_SEGMENTS_SCHEMA,
    SEGMENT_SCHEMA,
    unpack_segments,
    pack_segments,
)
from clickdex.llm.suffix_sort import suffix_ranks, find_ties
from clickdex.operators.ordering import number_rows
from clickdex.sources.scratch import materialize, release

# Caps the splitters held by every task at about 16 MB. Beyond this limit, each range gets more buckets.
MAX_RANGES = 1 << 16

# Block kinds, in the order a task reads them. A _SETTLED row is a resolved span, with its length stored in ``lead``.
_SPLITTERS, _SETTLED, _STRETCHES = range(3)

# Up to this many ranges, blocks compress about as well as whole texts.
_CHEAP_RANGES = 256
_SAMPLES_PER_BUCKET = 512
_WINDOWS_PER_BATCH = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 17
_SEGMENTS_PER_COPY = 1 << 14
_LOW_32_MASK = np.uint64(2**32 - 1)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    bucket_bytes: int = 8 * 1024 * 1024,
    range_buckets: int = 256,
) -> DataFrame:
    """Return the key and maximal repeated ``spans`` (``start``, ``end``) of each document that has repeats.

    A byte is repeated if a ``min_bytes`` window containing it also occurs elsewhere: in another row, even one with
    the same id, or in the same text, even overlapping. Offsets are zero-based UTF-8 byte offsets with exclusive ends.
    Null, empty and shorter texts have no repeats. A bucket holds the suffixes of ``bucket_bytes`` of text, and a
    task handles up to ``range_buckets`` buckets; a lower value gives more tasks but a larger shuffle.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    order = _SuffixOrder(min_bytes, lead_bytes=max(8, min(32, min_bytes // 4)))
    texts = select_key_and_text(docs).filter(F.octet_length("text") >= min_bytes)
    borders, splitters = _choose_splitters(texts, order, bucket_bytes, range_buckets)
    raw_spans = (
        texts.mapInArrow(
            partial(_partition_by_range, order, borders), PACKED_SEGMENTS_SCHEMA
        )
        .union(splitters.mapInArrow(_pack_splitters, PACKED_SEGMENTS_SCHEMA))
        .repartitionById(len(borders) + 1, "address")
        .sortWithinPartitions("kind")
        .mapInArrow(partial(_partition_by_bucket, order), PACKED_SEGMENTS_SCHEMA)
        .sortWithinPartitions("kind", "address")
        .mapInArrow(
            partial(_find_spans_in_range, order),
            f"{DOC_KEY_SCHEMA}, start int, end int",
        )
    )
    # Collect a set so that its size depends on the text, not on the number of duplicate rows.
    intervals = raw_spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    endpoints = intervals.select(
        *DOC_KEY,
        *(F.sort_array(f"ranges.{name}").alias(name) for name in ("start", "end")),
    )
    return materialize(
        endpoints.select(*DOC_KEY, _merge_intervals("start", "end").alias("spans"))
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``docs`` with their ``spans`` (possibly empty) and the text outside those spans as ``kept_bytes``.

    A span may end inside a character, so ``kept_bytes`` is binary. Every row is retained, even if no text remains.
    """

    def strip_spans(text: Column) -> Column:
        starts = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.start", F.length(text))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(text, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    joined = join_on_doc_key(docs, with_join_hint(spans)).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    # Wrap the text in a single-element array so that it is copied once rather than once per span.
    return joined.withColumn(
        "kept_bytes",
        F.transform(F.array(text_or_empty().cast("binary")), strip_spans)[0],
    )


@dataclass(frozen=True)
class _TextBatch:
    """A batch of documents or segments concatenated into one buffer. Positions are offsets into ``data``."""

    keys: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _TextBatch:
        data, bounds = byte_view(batch["text"])
        return cls(batch.select(list(DOC_KEY)), data, bounds, bounds)

    @classmethod
    def of_stretches(
        cls, batch: pa.RecordBatch
    ) -> tuple[_TextBatch, np.ndarray, np.ndarray, np.ndarray]:
        """Convert segment rows to a text batch, starts, ends and minimizers. The inverse of :meth:`stretches`."""
        data, bounds = byte_view(batch["bytes"])
        texts = cls(
            batch.select(list(DOC_KEY)),
            data,
            bounds,
            bounds[:-1] - batch["start"].to_numpy(),
        )
        return texts, bounds[:-1], bounds[1:], bounds[:-1] + batch["lead"].to_numpy()

    def places(self, positions: np.ndarray) -> pa.RecordBatch:
        """Return each position's document key and its ``start`` offset within that document."""
        rows = np.searchsorted(self.bounds, positions, "right") - 1
        return self.keys.take(rows).append_column(
            "start", pa.array(positions - self.origins[rows], pa.int32())
        )

    def stretches(
        self, starts: np.ndarray, ends: np.ndarray, minimizers: np.ndarray
    ) -> pa.RecordBatch:
        segments = self.places(starts).append_column(
            "lead", pa.array(minimizers - starts, pa.int32())
        )
        return segments.append_column("bytes", self._cut(starts, ends))

    def copies(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of duplicated segments and of first occurrences. Only fingerprint matches are copied to compare."""
        uint64_view = sliding_uint64_view(self.data)
        fingerprints = mix64(mix64(uint64_view[starts]) + uint64_view[ends - 8]) + (
            ends - starts
        ).view(np.uint64)
        candidates = np.flatnonzero(
            find_ties(np.unique(fingerprints, return_inverse=True)[1])
        )
        codes = (
            self._cut(starts[candidates], ends[candidates])
            .dictionary_encode()
            .indices.to_numpy()
        )
        has_duplicate = np.zeros(len(starts), bool)
        is_first = np.ones(len(starts), bool)
        has_duplicate[candidates], is_first[candidates] = (
            find_ties(codes),
            codes > np.maximum.accumulate(np.append(-1, codes))[:-1],
        )
        return has_duplicate, is_first

    def _cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data, content = self.data.data, bytearray()
        for start, end in zip(starts.data, ends.data):
            content += data[start:end]
        return binary_array(
            np.frombuffer(content, np.uint8), sizes_to_offsets(ends - starts)
        ).cast(pa.binary())


@dataclass(frozen=True)
class _SuffixOrder:
    window_bytes: int
    lead_bytes: int

    @property
    def lead_offsets(self) -> int:
        return self.window_bytes - self.lead_bytes + 1

    def leads(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer position of each window of ``data``: a sliding minimum of hashes, leftmost on ties."""
        minima = sliding_uint64_view(data) * GOLDEN_GAMMA & ~_LOW_32_MASK | np.arange(
            len(data) - 7, dtype=np.uint64
        )
        width = 1
        while width < self.lead_offsets:
            step = min(width, self.lead_offsets - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima[: len(data) - self.window_bytes + 1] & _LOW_32_MASK).view(
            np.int64
        )

    def keys(
        self, texts: _TextBatch, starts: np.ndarray, minimizers: np.ndarray
    ) -> np.ndarray:
        """Return the full sort keys of the given windows as fixed-length byte strings."""
        location_hash = np.zeros(len(starts), np.uint64)
        for column in texts.places(starts).columns:
            location_hash = mix64(
                location_hash + column.fill_null(0).to_numpy().astype(np.uint64)
            )
        parts = (
            sliding_window_view(texts.data, self.lead_bytes)[minimizers],
            (minimizers - starts).astype(">u4").view(np.uint8).reshape(-1, 4),
            sliding_window_view(texts.data, self.window_bytes)[starts],
            location_hash.view(np.uint8).reshape(-1, 8),
        )
        return _as_byte_strings(np.hstack(parts))


def _choose_splitters(
    texts: DataFrame, order: _SuffixOrder, bucket_bytes: int, range_buckets: int
) -> tuple[np.ndarray, DataFrame]:
    """Choose sampled windows at evenly spaced positions in the sort order as splitters.

    Returns the sort keys of the range boundaries, and all splitters by the ``address`` of each range that needs them.
    A range needs its own splitters and the two preceding ones. Only the boundary keys are collected to the driver.
    """
    stride = max(bucket_bytes // _SAMPLES_PER_BUCKET, 1)
    sample = materialize(
        texts.mapInArrow(
            partial(_sample_windows, order, stride),
            f"{SEGMENT_SCHEMA}, sort_key binary",
        )
    )
    num_samples = sample.count()
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = num_samples // max(num_samples * stride // bucket_bytes, num_partitions) + 1
    num_buckets = num_samples // step + 1
    range_width = max(
        min(-(-num_buckets // min(num_partitions, _CHEAP_RANGES)), range_buckets),
        -(-num_buckets // MAX_RANGES),
    )
    selected = number_rows(sample, ["sort_key"], "number").filter(
        F.col("number") % step == 0
    )
    release(sample)

    borders = (
        selected.filter(F.col("number") % (step * range_width) == 0)
        .select("sort_key")
        .toArrow()["sort_key"]
    )
    # Splitter n (1-based) is needed by buckets n - 1 to n + 1.
    first, last = (
        F.expr(
            f"least(number DIV {step} + {shift}, {num_buckets - 1}) DIV {range_width}"
        )
        for shift in (-1, 1)
    )
    splitters = selected.withColumn("address", F.explode(F.sequence(first, last))).drop(
        "number", "sort_key"
    )
    return (
        np.sort(
            np.array(
                borders.to_pylist(), f"S{order.lead_bytes + order.window_bytes + 12}"
            )
        ),
        splitters,
    )


def _sample_windows(
    order: _SuffixOrder, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in map(_TextBatch.of, batches):
        phase = texts.keys["text_key"].to_numpy() % stride
        rows, sample_idx = expand(
            (np.diff(texts.bounds) - order.window_bytes - phase) // stride + 1
        )
        if len(rows):
            starts = texts.bounds[rows] + phase[rows] + sample_idx * stride
            windows = sliding_window_view(texts.data, order.window_bytes)[starts]
            minimizers = (
                starts
                + order.leads(windows.ravel())[:: order.window_bytes]
                % order.window_bytes
            )
            keys = order.keys(texts, starts, minimizers)
            keys = pa.array(keys, pa.binary(keys.itemsize)).cast(pa.binary())
            yield texts.stretches(
                starts, starts + order.window_bytes, minimizers
            ).append_column("sort_key", keys)


def _pack_splitters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pack_segments(batch, batch["address"].to_numpy(), _SPLITTERS)


def _partition_by_range(
    order: _SuffixOrder, borders: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into segments and pack them into blocks by range."""
    for texts in map(_TextBatch.of, batches):
        for segments in _split_into_segments(order, texts):
            yield from _partition_segments(order, borders, texts, *segments)


def _partition_by_bucket(
    order: _SuffixOrder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repack one range's blocks by bucket. Bucket ids are relative to the range's own splitters."""
    splitters, buffer, buffered_rows = [], [], 0

    def partition_buffer() -> Iterator[pa.RecordBatch]:
        return _partition_segments(
            order,
            _sort_splitters(order, splitters)[0],
            *_TextBatch.of_stretches(unpack_segments(buffer)),
        )

    for batch in batches:
        kinds = batch["kind"].to_numpy()
        splitters += batch["parcel"].filter(kinds == _SPLITTERS).to_pylist()
        yield batch.filter(kinds != _STRETCHES)
        for row in np.flatnonzero(kinds == _STRETCHES):
            buffer.append(batch["parcel"][row].as_py())
            if (
                buffered_rows := buffered_rows + batch["rows"][row].as_py()
            ) >= _SEGMENTS_PER_BATCH // 2:
                yield from partition_buffer()
                buffer, buffered_rows = [], 0
    if buffer:
        yield from partition_buffer()


def _partition_segments(
    order: _SuffixOrder,
    keys: np.ndarray,
    texts: _TextBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    minimizers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pack segments into blocks, partitioned by the splitter ``keys``.

    Identical segments are resolved as repeated spans immediately, and only the first occurrence is forwarded.
    """
    has_duplicate, is_first = texts.copies(starts, ends)
    spans = _build_resolved_rows(texts, starts[has_duplicate], ends[has_duplicate])
    yield from pack_segments(
        spans, spans["text_key"].to_numpy() % (len(keys) + 1), _SETTLED
    )

    routed = _route(
        order, keys, texts, starts[is_first], ends[is_first], minimizers[is_first]
    )
    routed = routed[:, np.argsort(routed[0], kind="stable")]
    for partition_ids, *chunk in np.array_split(
        routed, routed.shape[1] // _SEGMENTS_PER_COPY + 1, axis=1
    ):
        yield from pack_segments(texts.stretches(*chunk), partition_ids, _STRETCHES)


def _sort_splitters(
    order: _SuffixOrder, blocks: Iterable[bytes]
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Unpack splitter blocks and return their keys and rows in sorted order."""
    splitters = unpack_segments(blocks)
    if not len(splitters):
        return np.zeros(0, "S1"), splitters
    texts, starts, _, minimizers = _TextBatch.of_stretches(splitters)
    keys = order.keys(texts, starts, minimizers)
    return np.sort(keys), splitters.take(np.argsort(keys))


def _split_into_segments(
    order: _SuffixOrder, texts: _TextBatch
) -> Iterator[np.ndarray]:
    """Yield bounded batches of starts, ends and minimizers for the runs of windows that share a minimizer."""
    buffer = []
    buffered_rows = 0
    num_windows = len(texts.data) - order.window_bytes + 1
    for low in range(0, num_windows, _WINDOWS_PER_BATCH):
        high = min(low + _WINDOWS_PER_BATCH, num_windows)
        minimizers = low + order.leads(texts.data[low : high + order.window_bytes - 1])
        is_start = np.diff(minimizers, prepend=-1) != 0
        is_start[
            texts.bounds[slice(*np.searchsorted(texts.bounds, [low, high]))] - low
        ] = True
        starts = low + np.flatnonzero(is_start)
        text_ends = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        ends = np.minimum(
            np.append(starts[1:], high) + order.window_bytes - 1, text_ends
        )
        buffer.append(
            np.stack([starts, ends, minimizers[is_start]])[
                :, ends - starts >= order.window_bytes
            ]
        )
        buffered_rows += buffer[-1].shape[1]
        if buffered_rows >= _SEGMENTS_PER_BATCH or high == num_windows:
            yield np.hstack(buffer)
            buffer, buffered_rows = [], 0


def _route(
    order: _SuffixOrder,
    keys: np.ndarray,
    texts: _TextBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    minimizers: np.ndarray,
) -> np.ndarray:
    """Return buckets, starts, ends and minimizers, splitting a segment wherever a splitter falls between its windows."""
    segment_prefixes = _as_byte_strings(
        sliding_window_view(texts.data, order.lead_bytes)[minimizers]
    )
    splitter_prefixes = keys.astype(segment_prefixes.dtype)
    buckets = np.searchsorted(splitter_prefixes, segment_prefixes)
    unambiguous = buckets == np.searchsorted(
        splitter_prefixes, segment_prefixes, "right"
    )
    routed = [np.stack([buckets, starts, ends, minimizers])[:, unambiguous]]

    starts, minimizers, counts = (
        starts[~unambiguous],
        minimizers[~unambiguous],
        (ends - starts)[~unambiguous] - order.window_bytes + 1,
    )
    for chunk in bounded_slices(sizes_to_offsets(counts), _WINDOWS_PER_BATCH):
        segment_idx, step = expand(counts[chunk])
        windows = starts[chunk][segment_idx] + step
        window_minimizers = minimizers[chunk][segment_idx]
        bucket = np.searchsorted(
            keys, order.keys(texts, windows, window_minimizers), "right"
        )
        first = np.flatnonzero((step == 0) | (np.diff(bucket, prepend=-1) != 0))
        last = np.append(first[1:], len(windows)) - 1
        routed.append(
            np.stack(
                [
                    bucket[first],
                    windows[first],
                    windows[last] + order.window_bytes,
                    window_minimizers[first],
                ]
            )
        )
    return np.hstack(routed)


def _build_resolved_rows(
    texts: _TextBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert sorted intervals to resolved span rows, merging those that overlap."""
    is_start = starts >= np.append(0, ends)[:-1]
    return texts.stretches(
        starts[is_start], starts[is_start], ends[np.roll(is_start, -1)]
    )


def _build_span_batch(locations: pa.RecordBatch, lengths: np.ndarray) -> pa.RecordBatch:
    ends = pa.array(locations["start"].to_numpy() + lengths, pa.int32())
    return locations.select([*DOC_KEY, "start"]).append_column("end", ends)


def _find_spans_in_range(
    order: _SuffixOrder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one range. Its blocks must be sorted by kind and bucket."""
    rows = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    splitters = unpack_segments([])
    for kind, kind_rows in itertools.groupby(rows, key=lambda row: row["kind"]):
        if kind == _SPLITTERS:
            splitters = _sort_splitters(order, (row["parcel"] for row in kind_rows))[1]
        elif kind == _SETTLED:
            while len(
                spans := unpack_segments(
                    row["parcel"] for row in itertools.islice(kind_rows, 64)
                )
            ):
                yield _build_span_batch(spans, spans["lead"].to_numpy())
        else:
            for bucket, bucket_rows in itertools.groupby(
                kind_rows, key=lambda row: row["address"]
            ):
                yield from _repeats(
                    order,
                    *_with_adjacent_splitters(order, splitters, bucket, bucket_rows),
                )


def _with_adjacent_splitters(
    order: _SuffixOrder,
    splitters: pa.RecordBatch,
    bucket: int,
    bucket_rows: Iterable[dict],
) -> tuple[_TextBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's segments plus the nearest splitter on each side that is not already among them.

    The lower splitter belongs to the bucket, but is missing if it was resolved upstream. If it is present,
    it must not match itself, so the previous splitter represents the windows below the bucket instead.
    """
    first = max(bucket - 2, 0)
    adjacent = splitters[first : bucket + 1]
    splitter_rows = (
        row
        for batch in pack_segments(adjacent, np.zeros(len(adjacent)), _SPLITTERS)
        for row in batch.to_pylist()
    )
    segments = unpack_segments(
        row["parcel"] for row in itertools.chain(splitter_rows, bucket_rows)
    )
    has_lower_splitter = bucket > 0 and _contains_window(
        order, segments[len(adjacent) :], splitters.slice(bucket - 1, 1).to_pylist()[0]
    )
    keep_mask = first + np.arange(len(segments)) != (
        bucket - 1 if has_lower_splitter else bucket - 2
    )
    texts, *columns = _TextBatch.of_stretches(segments)
    return texts, *(column[keep_mask] for column in columns)


def _contains_window(
    order: _SuffixOrder, segments: pa.RecordBatch, window: dict
) -> bool:
    """Return whether any segment contains the window with this document key and ``start``."""
    offsets = window["start"] - segments["start"].to_numpy()
    covers = (offsets >= 0) & (
        offsets <= pc.binary_length(segments["bytes"]).to_numpy() - order.window_bytes
    )
    covers &= segments["text_key"].to_numpy() == window["text_key"]
    return window["doc_id"] in segments["doc_id"].filter(covers).to_pylist()


def _repeats(
    order: _SuffixOrder,
    texts: _TextBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    minimizers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    has_duplicate, is_first = texts.copies(starts, ends)
    yield _build_span_batch(
        texts.places(starts[has_duplicate]), (ends - starts)[has_duplicate]
    )
    run_starts, ends = true_runs(
        _mark_repeated_windows(
            order, texts.data, starts[is_first], ends[is_first], minimizers[is_first]
        )
    )
    yield _build_span_batch(
        texts.places(run_starts), ends - run_starts + order.window_bytes - 1
    )


def _mark_repeated_windows(
    order: _SuffixOrder,
    data: np.ndarray,
    first_starts: np.ndarray,
    ends: np.ndarray,
    minimizers: np.ndarray,
) -> np.ndarray:
    """Return a mask of the start positions of duplicate windows. Segments with a unique minimizer are pruned early."""
    ranks = suffix_ranks(data, minimizers, order.lead_bytes)
    is_shared = find_ties(ranks)
    groups = np.unique(ranks[is_shared], return_inverse=True)[1]
    minimizers = minimizers[is_shared]
    first_starts = first_starts[is_shared]
    last_starts = ends[is_shared] - order.window_bytes

    repeated = np.zeros(len(data), bool)
    width = max(_WINDOWS_PER_BATCH // max(len(minimizers), 1), 1)
    for offset in range(0, order.lead_offsets, width):
        low = np.maximum(first_starts, minimizers - offset - width + 1)
        high = np.minimum(last_starts, minimizers - offset)
        segment_idx, step = expand(np.maximum(high - low + 1, 0))
        starts = low[segment_idx] + step
        sort_groups = (
            groups[segment_idx] * width + minimizers[segment_idx] - starts - offset
        )
        repeated[
            starts[
                find_ties(suffix_ranks(data, starts, order.window_bytes, sort_groups))
            ]
        ] = True
    return repeated


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _merge_intervals(starts: str, ends: str) -> Column:
    """Merge overlapping or adjacent intervals, given their starts and ends as two sorted array columns."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))
