"""Verify candidate similarity on the full sets, without generating every pair in a bucket.

Buckets with the same representative (``first``) are merged into one *group*, so each set is shuffled a few times
instead of once per band. Each task compares the sets in a group and returns a spanning forest of their links.

Groups too large for one task are reduced in two steps that preserve every link. First, sets are regrouped by their
rarest elements, which separates sets that share only boilerplate. Next, each set is compared with its group's
representative, and sets linked to it need not be compared with each other. The rest are compared block by block.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.llm.documents import with_join_hint
from clickdex.operators.joins import skew_aware_lookup
from clickdex.sources.scratch import materialize, release

# A block holds about BLOCK_SETS sets, or fewer if their combined size would exceed BLOCK_ELEMENTS.
BLOCK_SETS = 128
BLOCK_ELEMENTS = 1 << 20

_UNLINKED_BLOCK_FACTOR = 4
_COLUMNS_PER_BATCH = 1 << 13
_LINK_SCHEMA = "first bigint, a bigint, b bigint"


def group_buckets(buckets: DataFrame, min_buckets: int) -> DataFrame:
    """Merge buckets into groups (``first``, ``node``, ``size``), keeping nodes in at least ``min_buckets`` shared buckets.

    Each row of ``buckets`` has a ``bucket``, a ``node`` and the ``size`` of that node's set.
    """
    nodes = _with_bucket_representatives(buckets.withColumn("place", F.lit(0))).groupBy(
        "node", "size"
    )
    nodes = nodes.agg(F.collect_list("first").alias("firsts")).filter(
        F.size("firsts") >= min_buckets
    )
    return nodes.select(
        F.explode(F.array_distinct("firsts")).alias("first"), "node", "size"
    )


def verify_candidate_links(
    groups: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting any two nodes in a group with Jaccard similarity of at least ``threshold``.

    ``sets`` holds the ``elements`` of each ``node``. Edges only join nodes that are linked directly or transitively.
    """

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        tiles = materialize(tiles)
        sets_by_tile = sets.join(with_join_hint(tiles), "node").groupBy(
            "first", "row", "column"
        )
        forests = materialize(
            sets_by_tile.applyInArrow(
                lambda tile: _spanning_forest(threshold, tile), _LINK_SCHEMA
            )
        )
        release(tiles)
        return forests

    sized_groups = materialize(_with_block_count(groups, block_sets))
    fits_in_task = F.col("blocks") <= 2
    if sized_groups.filter(~fits_in_task).isEmpty():
        return compare_tiles(_single_tile_per_group(sized_groups)).select("a", "b")

    sets_to_regroup = sets.join(sized_groups.filter(~fits_in_task), "node", "left_semi")
    regrouped = materialize(
        _with_block_count(
            _group_by_rare_elements(sets_to_regroup, threshold), block_sets
        )
    )
    large_groups = regrouped.filter(~fits_in_task)
    links = compare_tiles(
        _single_tile_per_group(sized_groups.union(regrouped).filter(fits_in_task))
        .distinct()
        .union(_tiles_with_representative(large_groups))
    )

    linked = (
        links.filter(F.col("a") == F.col("first"))
        .select("first", F.col("b").alias("node"))
        .distinct()
    )
    unlinked = materialize(
        large_groups.filter(F.col("node") != F.col("first")).join(
            linked, ["first", "node"], "left_anti"
        )
    )
    if not unlinked.isEmpty():
        # Use larger blocks here, because each set is replicated once per block on the other side.
        links = links.union(
            compare_tiles(
                _tiles_for_unlinked_nodes(
                    unlinked, large_groups, _UNLINKED_BLOCK_FACTOR * block_sets
                )
            )
        )
    release(sized_groups, regrouped, unlinked)
    return links.select("a", "b")


def _with_bucket_representatives(buckets: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each bucket's representative (``first``), ``first_place`` and ``min_size``."""
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min(F.struct("place", "node")).alias("head"),
        F.min("size").alias("min_size"),
        F.count("*").alias("members"),
    )
    shared_buckets = materialize(bucket_stats.filter(F.col("members") > 1))
    joined = skew_aware_lookup(
        buckets, shared_buckets, ["bucket"], weight="members"
    ).dropna(subset="members")
    return joined.withColumns(
        {"first": F.col("head.node"), "first_place": F.col("head.place")}
    )


def _group_by_rare_elements(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets so that every similar pair shares a group, using the positional prefix filter of Xiao et al. (2008).

    Order elements by ascending frequency. Suppose the first element common to two sets is at position i in one set
    of size n, and at position j in the other of size m. Their intersection then has at most n - i elements, and
    their union has at least max(n + j, m + i).
    """
    elements = sets.select(
        "node",
        F.size("elements").cast("long").alias("size"),
        F.explode("elements").alias("bucket"),
    )
    counts = materialize(
        elements.groupBy("bucket")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.asc_nulls_first("sets"), "bucket"
    )
    ranked = skew_aware_lookup(elements, counts, ["bucket"], weight="sets").withColumn(
        "place", F.rank().over(frequency_window) - 1
    )

    size, position = F.col("size"), F.col("place")

    def can_meet_threshold(union_size: Column) -> Column:
        return (
            size - position
        ) * threshold.denominator >= union_size * threshold.numerator

    prefixes = materialize(
        ranked.filter(F.col("sets").isNotNull() & can_meet_threshold(size)).drop("sets")
    )
    min_union_size = F.greatest(
        size + F.col("first_place"), F.col("min_size") + position
    )
    groups = _with_bucket_representatives(prefixes).filter(
        can_meet_threshold(min_union_size) | (F.col("node") == F.col("first"))
    )
    groups = materialize(groups.select("first", "node", "size").distinct())
    release(counts, prefixes)
    return groups


def _block_counts(groups: DataFrame, block_sets: int) -> DataFrame:
    block_fraction = F.greatest(
        F.lit(1 / block_sets), F.least(F.col("size") / BLOCK_ELEMENTS, F.lit(1.0))
    )
    return groups.groupBy("first").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks"), F.count("*").alias("members")
    )


def _with_block_count(groups: DataFrame, block_sets: int) -> DataFrame:
    counts = materialize(_block_counts(groups, block_sets))
    return skew_aware_lookup(groups, counts, ["first"], weight="members").drop(
        "members"
    )


def _single_tile_per_group(groups: DataFrame) -> DataFrame:
    return groups.select(
        "first", F.lit(-1).alias("row"), F.lit(-1).alias("column"), "node"
    )


def _tiles_with_representative(groups: DataFrame) -> DataFrame:
    """Create one tile per block and replicate the group's representative to every tile."""
    assigned_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    tile_rows = F.when(
        F.col("node") == F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(assigned_block)
    return groups.select(
        "first", F.explode(tile_rows).alias("row"), F.lit(-1).alias("column"), "node"
    )


def _tiles_for_unlinked_nodes(
    unlinked: DataFrame, groups: DataFrame, block_sets: int
) -> DataFrame:
    """Create tiles that pair each block of a group's unlinked nodes with each block of the whole group."""
    heights = _block_counts(unlinked, block_sets).select(
        "first", F.col("blocks").alias("height")
    )
    grids = materialize(
        _block_counts(groups, block_sets)
        .withColumnRenamed("blocks", "width")
        .join(heights, "first")
    )
    unlinked, groups = (
        skew_aware_lookup(side, grids, ["first"], weight="members").dropna()
        for side in (unlinked, groups)
    )

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    unlinked_tiles = unlinked.select(
        "first",
        hash_to_block("height").alias("row"),
        explode_blocks("width").alias("column"),
        "node",
    )
    return unlinked_tiles.union(
        groups.select("first", explode_blocks("height"), hash_to_block("width"), "node")
    )


def _spanning_forest(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return an edge to each linked node in a tile from its component's root. The representative is always a root."""
    nodes = tile["node"].to_numpy()
    representative = tile["first"][0].as_py()
    sets = tile["elements"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(sets.flatten().to_numpy(), sizes)
    is_similar = (
        overlaps * threshold.denominator
        >= (sizes + sizes[:, None] - overlaps) * threshold.numerator
    )

    roots = np.arange(len(nodes))
    for node_idx in np.argsort(nodes == representative, kind="stable"):
        merge_mask = np.zeros(len(nodes), bool)
        merge_mask[roots[is_similar[node_idx]]] = merge_mask[roots[node_idx]] = True
        roots[merge_mask[roots]] = node_idx
    is_linked = nodes[roots] != nodes
    return pa.table(
        {
            "first": np.full(is_linked.sum(), representative),
            "a": nodes[roots][is_linked],
            "b": nodes[is_linked],
        }
    )


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix of shared elements by its transpose."""
    order = np.argsort(elements)
    is_repeat = np.append(False, np.diff(elements[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
