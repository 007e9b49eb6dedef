"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sketches have 2^14 registers, for a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def hll_sketch(values: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch of at most 16 KB."""
    return F.hll_sketch_agg(values, SKETCH_LOG_SIZE)


def estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate the distinct count of a sketch, independent of insertion order.

    An unmerged sketch's estimate depends on insertion order, so it can vary between runs.
    Merging the sketch with itself makes the estimate depend only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def checksum_agg(*columns: str) -> Column:
    """Aggregate a multiset of rows into an order-independent checksum string."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    return F.concat_ws("-", F.count("*"), F.lower(F.hex(F.xxhash64(hash_sum))))
