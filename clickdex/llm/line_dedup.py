"""Deduplicate lines across documents using only built-in Spark functions.

Line hashes are range-partitioned and sorted by hash, document and position. A single pass then finds
each line's first occurrence and document frequency without shuffling any text. The result is a
run-length encoded bitmap per document, which :func:`apply_bitmaps` can apply later.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    select_key_and_text,
    with_join_hint,
    temp_column_name,
    text_or_empty,
)
from clickdex.sources.scratch import materialize, release

# Maximum number of hot line hashes to salt across tasks. This limits two broadcasts to a few megabytes.
HOT_LINES = 65536

_PART_ROWS = 128
_SAMPLE_ONE_IN = 16
_HASH_BYTES = 16


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True, min_chars: int = 1
) -> DataFrame:
    """Return ``n_lines`` and ``keep_runs`` (zero-based ``start`` and ``length`` of kept lines) per document key.

    Lines are split on LF; an empty or null text counts as one empty line. The deduplication key is the line with
    ASCII whitespace trimmed and A-Z lowercased. Keys are compared by 128 bits of their SHA-256 hash.
    Rows with the same id and text count as one document.

    Args:
        min_documents: drop lines whose key appears in at least this many documents.
        keep_first: keep each key's first occurrence, in the document with the lowest id.
        min_chars: always keep lines with shorter keys. By default, these are the blank lines.
    """
    lines_df = materialize(_hash_lines(docs, min_chars).distinct())
    meets_threshold = F.col("documents") >= min_documents
    should_drop = meets_threshold & ~(F.col("is_first") & F.lit(keep_first))
    occurrences_df = materialize(
        _stream_occurrences(lines_df.dropna(subset="hash")).filter(
            F.col("is_divided") | should_drop
        )
    )
    dropped_df = (
        _merge_split_hash_stats(occurrences_df)
        .filter(should_drop)
        .select(*DOC_KEY, "position")
    )

    line_counts_df = lines_df.filter(F.col("position") == 0).select(*DOC_KEY, "n_lines")
    by_document = line_counts_df.unionByName(
        dropped_df, allowMissingColumns=True
    ).groupBy(*DOC_KEY)
    by_document = by_document.agg(
        F.max("n_lines").alias("n_lines"),
        F.sort_array(F.collect_list("position")).alias("drops"),
    )
    bitmaps_df = materialize(
        by_document.select(
            *DOC_KEY,
            "n_lines",
            _kept_line_ranges("drops", "n_lines").alias("keep_runs"),
        )
    )
    release(lines_df, occurrences_df)
    return bitmaps_df


def apply_bitmaps(docs: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Remove dropped lines from ``text`` and add ``n_lines`` (the original count) and ``n_dropped``.

    All rows are preserved, with empty text if no lines remain. Rows without a bitmap keep all their lines.
    """
    runs_col, lines_col, kept_col = (temp_column_name() for _ in range(3))
    joined_df = join_on_doc_key(
        docs,
        with_join_hint(bitmaps_df.select(*DOC_KEY, F.col("keep_runs").alias(runs_col))),
    )
    slices = F.transform(
        runs_col, lambda run: F.slice(lines_col, run["start"] + 1, run["length"])
    )
    sliced_df = joined_df.withColumn(
        lines_col, F.split(text_or_empty(), "\n")
    ).withColumn(kept_col, F.coalesce(F.flatten(slices), lines_col))
    output_columns = {
        "text": F.array_join(kept_col, "\n"),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": (F.size(lines_col) - F.size(kept_col)).cast("long"),
    }
    return sliced_df.withColumns(output_columns).drop(runs_col, lines_col, kept_col)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Compute a ``hash`` for each normalized line, or null if it is too short to be dropped."""
    split_df = select_key_and_text(docs).select(
        *DOC_KEY, F.split("text", "\n").alias("lines")
    )
    counted_df = split_df.withColumn("n_lines", F.size("lines"))
    lines_df = counted_df.select(
        *DOC_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    lines_df = lines_df.withColumn("line", F.btrim("line", F.lit(string.whitespace)))
    # lower() is much faster than translate() but also changes non-ASCII letters, so use it only on ASCII lines.
    dedup_key = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    digest = F.when(
        F.length("line") >= min_chars,
        F.substring(F.unhex(F.sha2(dedup_key, 256)), 1, _HASH_BYTES),
    )
    return lines_df.select(*DOC_KEY, "n_lines", "position", digest.alias("hash"))


def _stream_occurrences(lines_df: DataFrame) -> DataFrame:
    """Add an ``is_first`` flag and a ``documents`` count to each line, computed per hash and salt.

    Only hashes that are frequent in a sample are salted. The sample affects partitioning, not the final result.
    """
    sample_df = lines_df.filter(
        F.pmod(F.xxhash64(*DOC_KEY, "position"), F.lit(_SAMPLE_ONE_IN)) == 0
    )
    hot_keys_df = sample_df.groupBy("hash").agg(
        F.ceil(F.count("*") * _SAMPLE_ONE_IN / _PART_ROWS).alias("parts")
    )
    hot_keys_df = (
        hot_keys_df.filter(F.col("parts") > 1)
        .orderBy(F.desc("parts"), "hash")
        .limit(HOT_LINES)
    )
    salted_df = lines_df.join(F.broadcast(hot_keys_df), "hash", "left").select(
        "hash",
        F.pmod(F.xxhash64(*DOC_KEY), "parts").alias("part"),
        *DOC_KEY,
        "position",
    )

    window = Window.partitionBy("hash", "part")
    ordered_window = window.orderBy(*DOC_KEY, "position")
    is_new_document = ~F.struct(*DOC_KEY).eqNullSafe(
        F.lag(F.struct(*DOC_KEY)).over(ordered_window)
    )
    return (
        salted_df.repartitionByRange("hash", "part")
        .sortWithinPartitions("hash", "part", *DOC_KEY, "position")
        .withColumns(
            {
                "is_first": F.row_number().over(ordered_window) == 1,
                "opens_document": is_new_document,
            }
        )
        .withColumns(
            {
                "documents": F.count_if("opens_document").over(window),
                "is_divided": F.col("part").isNotNull(),
            }
        )
        .drop("part", "opens_document")
    )


def _merge_split_hash_stats(occurrences_df: DataFrame) -> DataFrame:
    """Merge the per-salt ``is_first`` and ``documents`` values into global values for each salted hash."""
    line_location = F.struct(*DOC_KEY, "position")
    first_per_salt_df = occurrences_df.filter(F.col("is_divided") & F.col("is_first"))
    totals_df = first_per_salt_df.groupBy("hash").agg(
        F.sum("documents").alias("total"), F.min(line_location).alias("first")
    )
    return occurrences_df.join(F.broadcast(totals_df), "hash", "left").withColumns(
        {
            "documents": F.coalesce("total", "documents"),
            "is_first": F.coalesce(line_location == F.col("first"), "is_first"),
        }
    )


def _kept_line_ranges(drops_col: str, n_lines_col: str) -> Column:
    runs = F.zip_with(
        F.array_prepend(drops_col, -1),
        F.array_append(drops_col, F.col(n_lines_col)),
        lambda prev_drop, next_drop: F.struct(
            (prev_drop + 1).alias("start"), (next_drop - prev_drop - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
