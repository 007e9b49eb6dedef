"""Distributional thesaurus for query expansion: terms that occur in similar contexts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.corpus.documents import token_positions
from clickdex.functions.stats import round_for_ranking
from clickdex.operators.joins import skew_aware_lookup
from clickdex.operators.ranking import top_per_group
from clickdex.operators.sizing import tasks_for_texts
from clickdex.sources.scratch import materialize, release

_BUCKET_ENTRIES = 4_000_000
_NEIGHBOUR_SCHEMA = (
    "term string, related_term string, similarity double, shared_contexts bigint"
)


def find_informative_contexts(
    files: DataFrame, window_size: int = 2, min_lift: float = 3.0
) -> DataFrame:
    """Return the informative context words within ``window_size`` tokens of each ``term``.

    A ``context`` word is informative if it co-occurs with the term more than once, and at least ``min_lift``
    times as often as expected by chance. ``weight`` is the pointwise mutual information.
    """
    next_cols = [f"next_{offset}" for offset in range(1, window_size + 1)]
    files = files.repartition(tasks_for_texts(files), "file_path")
    cooccurrences = token_positions(files, "word", *next_cols).select(
        "word", F.explode(F.array(*next_cols)).alias("other")
    )
    pair_counts = materialize(
        cooccurrences.filter(F.col("word") != F.col("other"))
        .groupBy(
            F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")
        )
        .count()
    )
    pairs = pair_counts.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("term", "context"), "count"
    )
    totals = materialize(pairs.groupBy("term").agg(F.sum("count").alias("total")))

    repeated = pair_counts.filter(F.col("count") > 1)
    for side in "ab":
        repeated = skew_aware_lookup(
            repeated, totals.toDF(side, f"{side}_total"), [side], weight=f"{side}_total"
        )
    symmetric_pairs = F.stack(
        F.lit(2), "a", "b", "a_total", "b_total", "b", "a", "b_total", "a_total"
    )
    repeated = repeated.select(
        symmetric_pairs.alias("term", "context", "term_total", "context_total"), "count"
    )
    lift = (F.col("count") / F.col("term_total")) * (
        totals.agg(F.sum("total")).scalar() / F.col("context_total")
    )
    return (
        repeated.withColumn("lift", lift)
        .filter(F.col("lift") >= min_lift)
        .select("term", "context", F.log("lift").alias("weight"))
    )


def related_terms(
    contexts: DataFrame, count: int = 5, min_shared: int = 1, bucket_size: int = 2**18
) -> DataFrame:
    """Return each term's exact top ``count`` neighbours by cosine similarity, breaking ties by name.

    ``contexts`` comes from :func:`find_informative_contexts`. Terms are hashed into buckets of at most about
    ``bucket_size`` terms, or fewer if their vectors are long. Each pair of buckets forms a tile, whose task computes
    the dot products and emits only each term's top neighbours. Partial products are therefore never shuffled, and
    ``bucket_size`` affects only performance. The cost is quadratic in the number of terms per context.
    """
    entries = F.sort_array(F.collect_list(F.struct("context", "weight")))
    vectors = materialize(
        contexts.groupBy("term").agg(
            entries["context"].alias("contexts"), entries["weight"].alias("weights")
        )
    )
    term_count, entry_count = vectors.agg(
        F.count("*"), F.coalesce(F.sum(F.array_size("weights")), F.lit(0))
    ).first()
    parallelism = contexts.sparkSession.sparkContext.defaultParallelism
    min_buckets = math.ceil(
        max(entry_count / _BUCKET_ENTRIES, math.sqrt(2 * parallelism))
    )
    bucket_count = max(min_buckets, math.ceil(term_count / bucket_size))

    low = F.least("bucket", "facing")
    high = F.greatest("bucket", "facing")
    tiles = (
        vectors.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(bucket_count)))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.lit(bucket_count - 1))))
        .withColumn("tile", (high * (high + 1) / 2 + low).cast("int"))
        .repartitionById(min_buckets * (min_buckets + 1) // 2, "tile")
    )

    def find_neighbours(tile: pa.Table) -> pa.Table:
        return _tile_neighbours(tile, count, min_shared)

    candidates = tiles.groupBy("tile").applyInArrow(find_neighbours, _NEIGHBOUR_SCHEMA)
    nearest = top_per_group(
        candidates,
        ["term"],
        [round_for_ranking("similarity").desc(), "related_term"],
        count,
    )
    result = materialize(
        nearest.select("term", "place", "related_term", "similarity", "shared_contexts")
    )
    release(vectors)
    return result


def _tile_neighbours(tile: pa.Table, count: int, min_shared: int) -> pa.Table:
    """For each term in a tile, return its nearest neighbours in the paired (``facing``) bucket."""
    tile = tile.sort_by("term")
    dtype = [
        ("term", np.int64),
        ("related_term", np.int64),
        ("similarity", float),
        ("shared_contexts", np.int64),
    ]
    neighbours = np.fromiter(_top_k_neighbours(tile, count, min_shared), dtype)
    columns = {name: pa.array(neighbours[name]) for name, _ in dtype}
    return pa.table(
        columns
        | {name: tile["term"].take(columns[name]) for name in ("term", "related_term")}
    )


def _top_k_neighbours(
    tile: pa.Table, count: int, min_shared: int
) -> Iterator[tuple[int, int, float, int]]:
    """Yield (row, neighbour row, cosine, shared context count). Only one term's products are in memory at a time."""
    weight_lists = tile["weights"].combine_chunks()
    sizes = weight_lists.value_lengths().to_numpy()
    weights = weight_lists.flatten().to_numpy()
    entry_rows = np.repeat(np.arange(len(tile)), sizes)
    offsets = np.append(0, np.cumsum(sizes))
    weights = weights / np.sqrt(np.bincount(entry_rows, weights**2))[entry_rows]
    context = (
        tile["contexts"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )

    # Build an inverted index with two posting lists per context, one for each bucket.
    bucket = tile["bucket"].to_numpy()
    paired = tile["facing"].to_numpy()
    index_keys = 2 * context + (bucket > paired)[entry_rows]
    probe_keys = 2 * context + (bucket < paired)[entry_rows]
    order = np.argsort(index_keys, kind="stable")
    lengths = np.bincount(index_keys, minlength=probe_keys.max() + 1)
    posting_rows = entry_rows[order]
    posting_weights = weights[order]
    ends = np.cumsum(lengths)

    row_to_slot = np.zeros(len(tile), np.int64)
    for row, span in enumerate(map(slice, offsets[:-1], offsets[1:])):
        hit_counts = lengths[probe_keys[span]]
        positions = np.arange(hit_counts.sum())
        if not len(positions):
            continue
        hits = (
            np.repeat(ends[probe_keys[span]] - hit_counts.cumsum(), hit_counts)
            + positions
        )
        hit_rows = posting_rows[hits]
        # Deduplicate the neighbours and assign dense indices without sorting or scanning the other terms.
        row_to_slot[hit_rows] = positions
        neighbours = hit_rows[row_to_slot[hit_rows] == positions]
        row_to_slot[neighbours] = positions[: len(neighbours)]
        hit_slots = row_to_slot[hit_rows]
        shared_counts = np.bincount(hit_slots)
        cosines = np.minimum(
            np.bincount(
                hit_slots, np.repeat(weights[span], hit_counts) * posting_weights[hits]
            ),
            1.0,
        )
        scores = cosines.round(9)
        candidates = np.flatnonzero((shared_counts >= min_shared) & (neighbours != row))
        if len(candidates) > count:
            candidates = candidates[
                scores[candidates] >= np.partition(scores[candidates], -count)[-count]
            ]
        for slot in candidates[
            np.lexsort((neighbours[candidates], -scores[candidates]))[:count]
        ]:
            yield row, neighbours[slot], cosines[slot], shared_counts[slot]
