"""Skew-resistant row numbers, prefix sums and lead values.

A plain window sorts each group in a single task. These operators split the ordered rows into
contiguous ranges (slices), process them in parallel, and propagate one summary row per slice
across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickdex.functions.clock import floor_div
from clickdex.operators.joins import join_null_safe
from clickdex.sources.scratch import materialize

SLICE_POSITIONS = 8192

_SLICE = "_slice"
_POSITION_IN_SLICE = "_place_in_slice"
_IS_CARRY_ROW = "_is_carried"
_ROWS_PER_PARTITION_ID = 1 << 33
_SAMPLES_PER_SLICE = 100


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive global row numbers, starting at 1, as ``output_col``.

    Rows that tie on ``order_by`` land in the same partition, so it should end with a unique key.
    """
    sliced = _sort_into_slices(df, order_by)
    # One row per shuffle partition, so both the unpartitioned window and the broadcast stay small.
    offsets = _compute_slice_offsets(sliced, [], {output_col: F.lit(1)})
    joined = sliced.join(F.broadcast(offsets), _SLICE)
    return joined.select(
        *df.columns,
        (F.col(output_col) + F.col(_POSITION_IN_SLICE) + 1).alias(output_col),
    )


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group exclusive prefix sum column for each entry in ``amounts``.

    If ``keys`` is empty, all rows form one group. ``order_by`` must be unique within a group.
    """
    sliced = _sort_into_slices(df, [*keys, *order_by])
    boundary_groups = sliced
    if keys:
        # Only the first group in each slice can continue from an earlier slice and need an offset.
        boundary_groups = join_null_safe(
            sliced,
            F.broadcast(_first_row_per_slice(sliced).select(*keys)),
            keys,
            "left_semi",
        )
    combined = _repartition_by_slice(
        _with_carry_rows(
            sliced, _compute_slice_offsets(boundary_groups, keys, amounts), amounts
        )
    )
    return _sum_within_slices(combined, keys, order_by, amounts).select(
        *df.columns, *amounts
    )


def with_prefix_sums_by_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    amounts: Mapping[str, Column],
    slice_positions: int = SLICE_POSITIONS,
) -> DataFrame:
    """Like :func:`with_prefix_sums`, but ordered by an integer ``position_col`` that is unique within a group.

    The slice is derived from the position, which avoids sampling and a global sort and limits each
    slice of a group to ``slice_positions`` rows. ``df`` is scanned twice.
    """
    sliced = df.withColumn(_SLICE, floor_div(F.col(position_col), slice_positions))
    offsets = _compute_slice_offsets(sliced, keys, amounts)
    # Most groups fit in one slice and have zero offsets. Drop those offsets to avoid shuffling them again.
    offsets = offsets.filter(
        F.greatest(*(F.abs(name) for name in amounts), F.lit(0)) > 0
    )
    combined = _with_carry_rows(sliced, offsets, amounts)
    return _sum_within_slices(combined, keys, [position_col], amounts).select(
        *df.columns, *amounts
    )


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the group's next row as ``output_col``, or null for the group's last row."""
    sliced = _sort_into_slices(df, [*keys, *order_by])
    # Copy each slice's first row to the end of the previous slice so that lead() works across boundaries.
    lookahead = _first_row_per_slice(sliced).select(
        *keys, value_col, F.lag(_SLICE).over(Window.orderBy(_SLICE)).alias(_SLICE)
    )
    next_value = F.lead(value_col).over(
        Window.partitionBy(*keys, _SLICE).orderBy(F.asc_nulls_last(_POSITION_IN_SLICE))
    )
    result = _repartition_by_slice(
        sliced.unionByName(lookahead, allowMissingColumns=True)
    ).withColumn(output_col, next_value)
    return result.dropna(subset=_POSITION_IN_SLICE).select(*df.columns, output_col)


def sort_stored_table(df: DataFrame, key: str, tie_breaker: str) -> DataFrame:
    """Sort a stored table by a non-null integer ``key``, salting equal keys with a hash of ``tie_breaker``.

    Spark's built-in sort reads entire rows to sample range boundaries. This samples just two columns
    and reads the rest only once.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        _POSITION_IN_SLICE,
        F.col(key) + F.pmod(F.xxhash64(tie_breaker), F.lit(2**20)) / 2**20,
    )
    sample = (
        salted.select(_POSITION_IN_SLICE)
        .sample(
            min(num_partitions * _SAMPLES_PER_SLICE / max(row_count, 1), 1.0), seed=0
        )
        .toArrow()
    )
    bounds = np.unique(
        np.sort(sample[_POSITION_IN_SLICE].to_numpy())[
            _SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE
        ]
    ).tolist() or [0.0]
    sliced = Bucketizer(
        splits=[-np.inf, *bounds, np.inf], inputCol=_POSITION_IN_SLICE, outputCol=_SLICE
    ).transform(salted)
    partitioned = sliced.drop(_POSITION_IN_SLICE).repartitionById(
        len(bounds) + 1, F.col(_SLICE).cast("int")
    )
    return partitioned.sortWithinPartitions(key).select(*df.columns)


def _sort_into_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into one slice per shuffle partition, materializing the result to keep the sampled boundaries stable."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    return materialize(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION_IN_SLICE: position}
        )
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Assign each slice its own partition. Slices are large, so hash collisions would cause skew."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _SLICE
    )


def _first_row_per_slice(sliced: DataFrame) -> DataFrame:
    return sliced.filter(F.col(_POSITION_IN_SLICE) == 0)


def _exclusive_prefix_sum(amount: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For each group and slice, sum the amounts over the group's preceding slices."""
    totals = sliced.groupBy(*keys, _SLICE).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)
    return totals.select(
        *keys,
        _SLICE,
        *(_exclusive_prefix_sum(name, window).alias(name) for name in amounts),
    )


def _with_carry_rows(
    sliced: DataFrame, offsets: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Union the offsets into their slices as leading carry rows, which avoids a join."""
    carry_rows = offsets.withColumn(_IS_CARRY_ROW, F.lit(True))
    return sliced.withColumns(dict(amounts)).unionByName(
        carry_rows, allowMissingColumns=True
    )


def _sum_within_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_cols: Iterable[str]
) -> DataFrame:
    window = Window.partitionBy(*keys, _SLICE).orderBy(
        F.asc_nulls_last(_IS_CARRY_ROW), *order_by
    )
    return df.withColumns(
        {name: _exclusive_prefix_sum(name, window) for name in sum_cols}
    ).filter(F.col(_IS_CARRY_ROW).isNull())
