"""Sparse bag-of-words batches and their distributed aggregation into fixed-size matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DOCS_PER_BATCH = 256
_ENTRIES_PER_BATCH = 4096
_BLOCK_CELLS = 1 << 16


@dataclass(frozen=True)
class SparseDocumentBatch:
    """Documents as a sparse COO matrix. Each entry has a row (``owner``), feature ``index``, ``tokens`` and ``weight``."""

    docs: pa.RecordBatch
    owner: np.ndarray
    index: np.ndarray
    tokens: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[SparseDocumentBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCS_PER_BATCH):
                docs = batch.slice(start, _DOCS_PER_BATCH)
                entry_rows = np.repeat(
                    np.arange(len(docs)), docs["entries"].value_lengths().to_numpy()
                )
                fields = (
                    field.to_numpy() for field in docs["entries"].flatten().flatten()
                )
                yield cls(docs.drop_columns("entries"), entry_rows, *fields)

    def sum_by_doc(self, values: np.ndarray) -> np.ndarray:
        """Sum each row of ``values`` by document, reducing one column per entry to one column per document."""
        return np.array(
            [np.bincount(self.owner, row, len(self.docs)) for row in values]
        )

    def padded(
        self, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bucket documents by length into padded matrices, one row per document, that fit in the CPU cache.

        Yields each group's document row indices, entry indices, and zero-padded entry ``values``.
        """
        lengths = np.bincount(self.owner, minlength=len(self.docs))
        starts = np.cumsum(lengths) - lengths
        buckets = np.ceil(2 * np.log2(lengths + 1))
        for bucket in np.unique(buckets):
            members = np.flatnonzero(buckets == bucket)
            offsets = np.arange(lengths[members].max())
            for rows in np.array_split(
                members,
                min(
                    len(members), len(members) * len(offsets) // _ENTRIES_PER_BATCH + 1
                ),
            ):
                is_entry = offsets < lengths[rows, None]
                entries = starts[rows, None] + offsets * is_entry
                yield rows, entries, values[entries] * is_entry


def aggregate_matrix(
    documents: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, SparseDocumentBatch], None],
) -> np.ndarray:
    """Aggregate documents into a zero-initialized matrix per partition with ``accumulate``, then sum them blockwise."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.float32)
        for batch in SparseDocumentBatch.of(batches):
            accumulate(totals, batch)
        for start in range(0, totals.size, _BLOCK_CELLS):
            yield pa.record_batch(
                {
                    "start": [start],
                    "cells": [totals.ravel()[start : start + _BLOCK_CELLS].tobytes()],
                }
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, cells in zip(*batch.to_pydict().values()):
                totals[start] = totals.get(start, 0) + np.frombuffer(
                    cells, np.float32
                ).astype(float)
        for start, cells in totals.items():
            yield pa.record_batch(
                {"start": [start], "cells": [cells.astype(np.float32).tobytes()]}
            )

    schema = "start bigint, cells binary"
    result = np.zeros(shape, np.float32)
    blocks = (
        documents.mapInArrow(aggregate_partition, schema)
        .repartition(F.col("start"))
        .mapInArrow(sum_blocks, schema)
    )
    for start, cells in blocks.collect():
        result.ravel()[start : start + _BLOCK_CELLS] = np.frombuffer(cells, np.float32)
    return result
