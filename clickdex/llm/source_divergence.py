"""Measure how term distributions differ between the sources of each language, and find their distinctive terms.

A *group* is the set of documents with the same ``lang`` and ``source``. Each group and language assigns every term of
the language a smoothed share, scaled to an integer. All metrics are differences of these shares, so they are exact.

A term's share depends only on its count. Terms with equal counts are therefore aggregated into *cells*. Differences
are computed once per cell and weighted by the cell's multiplicity, and only the few cells that appear in a report
are expanded back into terms.

Null texts, languages and sources are treated as empty strings. Every row is a document, even duplicates; ids are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.llm.arrays import split_batches
from clickdex.llm.documents import text_or_empty
from clickdex.llm.terms import LETTERS, TermCounts
from clickdex.operators.joins import (
    broadcast_if_small,
    skew_aware_lookup,
    measure_key_table,
)
from clickdex.operators.ranking import top_per_group
from clickdex.sources.scratch import materialize, release

GROUP_KEYS = ("lang", "source")

_CELL_KEYS = (*GROUP_KEYS, "count", "lang_count")
_SLICE_BYTES = 2 * 1024 * 1024
_MAX_BUFFERED_COUNTS = 1 << 20
_TERM_COUNTS_SCHEMA = "lang string, term binary, source array<string>, count array<bigint>, docs array<bigint>"


@dataclass(frozen=True)
class ShareSmoothing:
    """Additive smoothing: a term with ``count`` of ``total`` occurrences gets ``1 + floor(scale * (count + prior) / mass)``.

    The *mass* is ``total + prior * vocabulary``. The product uses more than 64 bits to avoid overflow on large counts.
    """

    prior: int = 5
    scale: int = 1_000_000_000

    def mass(self, total_col: str, vocabulary_col: str) -> Column:
        return F.greatest(
            F.col(total_col) + self.prior * F.col(vocabulary_col), F.lit(1)
        )

    def of_column(self, count_col: str, mass_col: str) -> Column:
        return 1 + F.expr(
            f"(CAST(`{count_col}` + {self.prior} AS DECIMAL(19, 0)) * {self.scale}) DIV `{mass_col}`"
        )

    def of_array(self, counts: np.ndarray, masses: np.ndarray) -> np.ndarray:
        return 1 + (
            (counts + self.prior).astype(object) * self.scale // masses.astype(object)
        ).astype(np.int64)


@dataclass(frozen=True)
class SourceProfiles:
    """Term statistics computed in one pass over a corpus and shared by all reports.

    Attributes:
        counts: one row per group and retained ``term`` it uses, with the group's ``count`` and the ``lang_count``.
        groups: one row per group, including those without terms, with its number of ``terms`` and its ``mass``, plus
            its language's ``lang_mass``, ``vocabulary`` size and number of ``sources``.
    """

    counts: DataFrame
    groups: DataFrame
    shares: ShareSmoothing


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    top: int = 50,
    smoothing: ShareSmoothing = ShareSmoothing(),
) -> DataFrame:
    """Return both reports as rows of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` comes from :func:`source_distances` and part ``term`` from :func:`top_distinctive_terms`. Extra
    columns in ``docs`` are ignored, and empty input produces no rows.
    """
    profiles = profile_sources(docs, min_documents, smoothing)

    def format_report(report: DataFrame, part_name: str, item_col: str) -> DataFrame:
        return report.select(
            *GROUP_KEYS,
            F.lit(part_name).alias("part"),
            F.col(item_col).alias("item"),
            "value",
            "rank",
        )

    return format_report(source_distances(profiles), "pair", "other").union(
        format_report(top_distinctive_terms(profiles, top), "term", "term")
    )


def profile_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: ShareSmoothing = ShareSmoothing(),
) -> SourceProfiles:
    """Count terms over full texts, keeping those that appear in at least ``min_documents`` documents of a language.

    A term is a maximal run of ASCII letters and non-ASCII characters, with A to Z lowercased. Counts are pre-aggregated
    within each task and then partitioned by term, so a large source or language does not cause skew.
    """
    group_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in GROUP_KEYS
    )
    texts = docs.select(*group_cols, F.make_valid_utf8(text_or_empty()).alias("text"))
    partial_counts = texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA).withColumn(
        "term", F.col("term").cast("string")
    )
    term_window = Window.partitionBy("lang", "term")
    counts = materialize(
        partial_counts.repartition("lang", "term")
        .select("lang", "term", F.inline(F.arrays_zip("source", "count", "docs")))
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumns(
            {
                "lang_count": F.sum("count").over(term_window),
                "docs": F.sum("docs").over(term_window),
                "is_first": F.col("source") == F.min("source").over(term_window),
            }
        )
        .filter(F.col("docs") >= min_documents)
        .drop("docs")
    )

    totals = materialize(
        counts.unionByName(
            texts.select(*GROUP_KEYS, F.lit(0).alias("count")), allowMissingColumns=True
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("count").alias("total"),
            F.count("lang_count").alias("terms"),
            F.count_if("is_first").alias("new"),
        )
    )
    languages = totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("new").alias("vocabulary"),
        F.count("*").alias("sources"),
    )
    mass_cols = {
        "mass": smoothing.mass("total", "vocabulary"),
        "lang_mass": smoothing.mass("lang_total", "vocabulary"),
    }
    group_stats = skew_aware_lookup(
        totals, languages, ["lang"], weight="sources"
    ).withColumns(mass_cols)
    groups = materialize(
        group_stats.select(*GROUP_KEYS, "terms", *mass_cols, "vocabulary", "sources")
    )
    release(totals)
    return SourceProfiles(counts, groups, smoothing)


def top_distinctive_terms(profiles: SourceProfiles, top: int = 50) -> DataFrame:
    """Return each group's ``top`` terms with their ``rank`` by ``value``, the group's share minus the language's.

    Ties are broken by the UTF-8 bytes of ``term``. Groups with no overrepresented terms produce no rows.
    """
    smoothing = profiles.shares
    cells = profiles.counts.groupBy(*_CELL_KEYS).agg(F.count("*").alias("multiplicity"))
    share_diff = smoothing.of_column("count", "mass") - smoothing.of_column(
        "lang_count", "lang_mass"
    )
    scored_cells = skew_aware_lookup(
        cells, profiles.groups, GROUP_KEYS, weight="terms"
    ).select(*cells.columns, share_diff.alias("value"))

    # Each value represents at least one term, so cells outside the ``top`` highest values can be pruned.
    value_window = Window.partitionBy(*GROUP_KEYS).orderBy(F.desc("value"))
    candidate_cells = (
        scored_cells.filter("value > 0")
        .withColumn("tier", F.dense_rank().over(value_window))
        .filter(F.col("tier") <= top)
    )
    rank_offset = F.coalesce(
        F.sum("multiplicity").over(
            value_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    top_cells = materialize(
        candidate_cells.withColumn("ahead", rank_offset)
        .filter(F.col("ahead") < top)
        .drop("tier")
    )

    terms = skew_aware_lookup(
        profiles.counts.select(*_CELL_KEYS, "term"),
        top_cells,
        _CELL_KEYS,
        "multiplicity",
    ).dropna(subset="value")
    ranked_terms = top_per_group(terms, [*GROUP_KEYS, "value"], ["term"], top)
    rank = (F.col("ahead") + F.col("place")).cast("int")
    return ranked_terms.filter(rank <= top).select(
        *GROUP_KEYS, "term", "value", rank.alias("rank")
    )


def source_distances(
    profiles: SourceProfiles, tile_sources: int = 128, shard_terms: int = 2048
) -> DataFrame:
    """Return the L1 distance (``value``) between the shares of each group and each ``other`` source in its language.

    ``rank`` is by descending distance, then by the UTF-8 bytes of ``other``. A language with no retained terms has zero
    distances, and one with a single source has no rows. To avoid generating pairs per term, each task holds counts for
    about ``shard_terms`` terms in two tiles of about ``tile_sources`` sources, and returns one sum per source pair.
    """
    smoothing = profiles.shares

    def compare_tiles(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _compute_tile_distances(
            smoothing, table, *(scalar.as_py() for scalar in key)
        )

    def count_splits(size_col: str, split_size: int) -> Column:
        return F.greatest(F.ceil(F.col(size_col) / split_size), F.lit(1))

    split_cols = count_splits("sources", tile_sources).alias("tiles"), count_splits(
        "vocabulary", shard_terms
    ).alias("shards")
    groups = profiles.groups.select(*GROUP_KEYS, "mass", "vocabulary", *split_cols)
    languages = groups.select("lang", "tiles", "shards").distinct()
    counts = profiles.counts.select(*GROUP_KEYS, "term", "count")
    counts = counts.join(
        broadcast_if_small(languages, measure_key_table(languages, "lang")[1]), "lang"
    )

    # Replicate each group's metadata row (null term) to every shard, since a shard may have no counts for that group.
    group_metadata = groups.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    sharded = counts.withColumn(
        "shard", F.pmod(F.xxhash64("term"), "shards")
    ).unionByName(group_metadata, True)
    partial_sums = (
        sharded.withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("tiles", "shards", "partner")
        .groupBy("lang", "shard", "low", "high")
        .applyInArrow(
            compare_tiles, "lang string, source string, other string, value bigint"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(F.desc("value"), "other")
    )
    return (
        partial_sums.groupBy(*GROUP_KEYS, "other")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", rank)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial occurrence and document counts per source, grouped by language and term."""
    buffered_counts = []
    for batch in split_batches(batches, _SLICE_BYTES):
        buffered_counts.append(_count_by_group(batch))
        if sum(map(len, buffered_counts)) >= _MAX_BUFFERED_COUNTS:
            yield from _merge_counts_by_term(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield from _merge_counts_by_term(buffered_counts)


def _count_by_group(batch: pa.RecordBatch) -> pa.RecordBatch:
    term_counts = TermCounts.of(batch["text"], LETTERS)
    lang, source = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP_KEYS
    )
    _, first_rows, group_ids = np.unique(
        lang << 32 | source, return_index=True, return_inverse=True
    )
    keys, key_indices, doc_counts = np.unique(
        group_ids[term_counts.rows] << 32 | term_counts.codes,
        return_inverse=True,
        return_counts=True,
    )
    group_cols = batch.select(GROUP_KEYS).take(first_rows[keys >> 32]).columns
    term_cols = [
        term_counts.terms.take(keys & 0xFFFFFFFF),
        np.bincount(key_indices, term_counts.counts).astype(np.int64),
        doc_counts,
    ]
    return pa.record_batch(
        [*group_cols, *term_cols], names=[*GROUP_KEYS, "term", "count", "docs"]
    )


def _merge_counts_by_term(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    def aggregate_by(table: pa.Table, keys: list[str], agg_func: str) -> pa.Table:
        value_cols = [name for name in table.column_names if name not in keys]
        grouped = table.group_by(keys, use_threads=False).aggregate(
            [(name, agg_func) for name in value_cols]
        )
        return grouped.rename_columns(
            {f"{name}_{agg_func}": name for name in value_cols}
        )

    sums = aggregate_by(pa.Table.from_batches(batches), [*GROUP_KEYS, "term"], "sum")
    return aggregate_by(sums, ["lang", "term"], "list").to_batches()


def _compute_tile_distances(
    smoothing: ShareSmoothing,
    table: pa.Table,
    lang: str,
    shard: int,
    low_tile: int,
    high_tile: int,
) -> pa.Table:
    """Compute one term shard's contribution to the distances between the sources of two tiles."""
    groups = table.filter(table["term"].is_null())
    entries = table.filter(table["term"].is_valid())
    terms = entries["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(terms.dictionary) + 1, len(groups)), np.int64)
    counts[
        terms.indices.to_numpy(),
        pc.index_in(entries["source"], groups["source"]).to_numpy(),
    ] = entries["count"]
    cells, multiplicity = np.unique(counts, axis=0, return_counts=True)
    # The first cell represents terms unused by these sources: the vocabulary size minus the terms seen in each shard.
    multiplicity[0] = (groups["vocabulary"][0].as_py() if shard == 0 else 0) - len(
        terms.dictionary
    )

    shares = smoothing.of_array(cells, groups["mass"].to_numpy()).T
    low_indices, high_indices = (
        np.flatnonzero(groups["tile"].to_numpy() == tile)
        for tile in (low_tile, high_tile)
    )
    high_tile_shares = shares[high_indices]
    distances = np.array(
        [np.abs(high_tile_shares - shares[idx]) @ multiplicity for idx in low_indices],
        np.int64,
    ).ravel()
    source = np.repeat(low_indices, len(high_indices))
    other = np.tile(high_indices, len(low_indices))
    if low_tile != high_tile:
        source, other, distances = (
            np.append(source, other),
            np.append(other, source),
            np.append(distances, distances),
        )
    pairs = {
        "source": groups["source"].take(source),
        "other": groups["source"].take(other),
        "value": distances,
    }
    return pa.table({"lang": pa.repeat(lang, len(distances)), **pairs}).filter(
        source != other
    )
