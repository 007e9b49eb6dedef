"""Build the inverted index and its derived representations.

The base representation is ``postings``: one row per ``term`` and ``doc`` with an ``occurrences`` count.
Its rows stay small even for the most frequent terms, and the other representations are derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clickdex.corpus.documents import (
    find_duplicate_keys,
    term_counts,
    term_positions,
    token_positions,
    tokenize,
)
from clickdex.functions import text
from clickdex.functions.clock import floor_div
from clickdex.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    join_null_safe,
    skew_aware_lookup,
    measure_key_table,
)
from clickdex.operators.ordering import (
    number_rows,
    with_prefix_sums,
    with_prefix_sums_by_position,
)
from clickdex.operators.sizing import tasks_for_rows, tasks_for_texts
from clickdex.sources.scratch import materialize, release

PART_BYTES = 16 * 1024 * 1024

_COUNT_ENTRY_BYTES = 96


def build_postings(
    texts: DataFrame, *key_cols: str, column: str = "file_text"
) -> DataFrame:
    """Count each term's ``occurrences`` grouped by ``key_cols`` (default: ``doc``).

    Keys with a single row are counted within that row, so only postings for multi-row keys are shuffled.
    ``texts`` is scanned more than once.
    """
    key_cols = key_cols or ("doc",)
    single_row, multi_row = _split_single_and_multi_row(texts, key_cols, column)
    postings = term_counts(single_row, *key_cols, column=column).select(
        "term", *key_cols, "occurrences"
    )
    return (
        postings
        if multi_row is None
        else postings.unionByName(
            aggregate_postings(multi_row, *key_cols, column=column)
        )
    )


def aggregate_postings(
    texts: DataFrame, *key_cols: str, column: str = "file_text"
) -> DataFrame:
    """Build postings in a single scan, for multi-row keys such as a file's lines. See :func:`build_postings`."""
    key_cols = key_cols or ("doc",)
    return (
        tokenize(texts, *key_cols, column=column)
        .groupBy("term", *key_cols)
        .agg(F.count("*").alias("occurrences"))
    )


def _split_single_and_multi_row(
    texts: DataFrame, key_cols: Sequence[str], column: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with unique keys, and the rest repartitioned into small partitions (``None`` if empty)."""
    duplicate_keys = find_duplicate_keys(texts, *key_cols)
    key_count, size_bytes = measure_key_table(
        duplicate_keys.select(F.concat_ws("", *key_cols).alias("name")), "name"
    )
    if not key_count:
        release(duplicate_keys)
        return texts, None
    duplicate_keys = broadcast_if_small(duplicate_keys, size_bytes)
    single_row, multi_row = (
        join_null_safe(texts, duplicate_keys, key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return single_row, multi_row.repartition(tasks_for_texts(multi_row, column))


def term_totals(postings: DataFrame) -> DataFrame:
    """Return each term's total ``occurrences`` and document frequency (``docs``)."""
    return postings.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("docs")
    )


def build_vocabulary(files: DataFrame) -> DataFrame:
    """Compute :func:`term_totals` directly from files, without shuffling most of the postings.

    Terms in single-file documents are deduplicated within the row.
    """
    multi_file_docs = find_duplicate_keys(files)
    single_file_tokens = files.join(multi_file_docs, "doc", "left_anti").select(
        text.tokens("file_text").alias("words")
    )
    # Emit all tokens to count occurrences, followed by the distinct tokens to count documents.
    exploded = single_file_tokens.select(
        F.array_size("words").alias("tokens"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "index", "term"
        ),
    )
    is_occurrence = (F.col("index") < F.col("tokens")).cast("long")
    multi_file_postings = aggregate_postings(
        files.join(multi_file_docs, "doc", "left_semi")
    )
    return (
        exploded.select(
            "term",
            is_occurrence.alias("occurrences"),
            (1 - is_occurrence).alias("docs"),
        )
        .unionByName(
            multi_file_postings.select("term", "occurrences", F.lit(1).alias("docs"))
        )
        .groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("docs").alias("docs"))
    )


def with_document_frequency(
    postings: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add each term's document frequency (``docs``) to materialized postings.

    Counts for the most frequent terms are broadcast, up to ``broadcast_bytes``. These terms account for most
    postings, and only the remaining postings are shuffled.
    """
    doc_freqs = materialize(postings.groupBy("term").agg(F.count("*").alias("docs")))
    # Use eight log-scale buckets per doubling of the count, so there are at most a few hundred to collect.
    bucket = F.floor(8 * F.log2("docs"))
    bucket_sizes = doc_freqs.groupBy(bucket).agg(
        F.sum(F.coalesce(F.octet_length("term"), F.lit(0)) + _COUNT_ENTRY_BYTES)
    )
    for bucket_id, size_bytes in sorted(bucket_sizes.collect(), reverse=True):
        if (broadcast_bytes := broadcast_bytes - size_bytes) < 0:
            frequent_terms = F.broadcast(doc_freqs.filter(bucket > bucket_id))
            rare_terms = doc_freqs.filter(bucket <= bucket_id).hint("merge")
            rare_postings = join_null_safe(
                postings, frequent_terms, ["term"], "left_anti"
            )
            return join_null_safe(postings, frequent_terms, ["term"]).unionByName(
                join_null_safe(rare_postings, rare_terms, ["term"])
            )
    return join_null_safe(postings, F.broadcast(doc_freqs), ["term"])


def _collect_runs(doc_col: str) -> Column:
    """Collect a term's postings as sorted (doc, count) runs, which are expanded only after the shuffle."""
    return F.sort_array(
        F.collect_list(
            F.struct(
                F.col(doc_col).alias("doc"), F.col("occurrences").cast("int").alias("n")
            )
        )
    )


def _expand_runs(runs: Column) -> Column:
    return F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run["doc"], run["n"]))
    ).alias("postings")


def posting_chunks(
    postings: DataFrame, ids_per_chunk: int, tasks: int | None = None
) -> DataFrame:
    """Return sorted ``runs`` and total ``occurrences`` per term and ``chunk`` of consecutive ``doc_id`` values."""
    chunks = _repartition_and_group(
        postings.withColumn("chunk", floor_div(F.col("doc_id"), ids_per_chunk)),
        tasks,
        "term",
        "chunk",
    )
    return chunks.agg(
        _collect_runs("doc_id").alias("runs"), F.sum("occurrences").alias("occurrences")
    )


def _repartition_and_group(
    df: DataFrame, tasks: int | None, *key_cols: str
) -> GroupedData:
    """Group rows for ``collect_list``, repartitioning first to avoid a full map-side sort."""
    return (
        df.repartition(*key_cols) if tasks is None else df.repartition(tasks, *key_cols)
    ).groupBy(*key_cols)


def posting_lists(
    postings: DataFrame, ids_per_chunk: int = 2**18, tasks: int | None = None
) -> DataFrame:
    """Build a sorted ``postings`` array per term, with one ``doc_id`` per occurrence. Each list must fit in a row.

    The chunks of a long list are sorted in parallel across ``tasks``, so the final task only concatenates them.
    """
    runs = F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "runs")))["runs"])
    by_term = _repartition_and_group(
        posting_chunks(postings, ids_per_chunk, tasks), tasks, "term"
    )
    return by_term.agg(_expand_runs(runs), F.sum("occurrences").alias("occurrences"))


def inverted_index(postings: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Build sorted ``postings`` per term and ``part``, with one document name per occurrence.

    Parts are assigned by :func:`split_long_lists`.
    """
    split_postings = split_long_lists(postings, part_bytes)
    parts = _repartition_and_group(
        split_postings, tasks_for_rows(split_postings), "term", "part"
    )
    return parts.agg(
        _expand_runs(_collect_runs("doc")), F.sum("occurrences").alias("occurrences")
    )


def index_report(postings: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return the sorted :func:`inverted_index` formatted as ``postings_text``, with a space after each document name.

    Postings are shuffled as counts and expanded afterwards.
    """
    doc_names = F.transform(
        _collect_runs("doc"),
        lambda run: F.repeat(F.concat(run["doc"], F.lit(" ")), run["n"]),
    )
    split_postings = split_long_lists(postings, part_bytes)
    parts = split_postings.repartitionByRange(
        tasks_for_rows(split_postings), "term", "part"
    ).groupBy("term", "part")
    return parts.agg(
        F.array_join(doc_names, "").alias("postings_text")
    ).sortWithinPartitions("term", "part")


def split_long_lists(postings: DataFrame, part_bytes: int) -> DataFrame:
    """Add a 0-based ``part`` column that splits each term's posting list into parts of roughly ``part_bytes``.

    Each occurrence takes the size of its document name plus a separator byte. Only postings of oversized
    terms are sorted. A document's occurrences may span multiple parts.
    """
    postings = materialize(postings.withColumn("part", F.lit(0).cast("long")))
    entry_bytes = F.octet_length("doc") + 1
    occurrences = F.col("occurrences")
    start_offset = F.col("start")
    list_sizes = postings.groupBy("term").agg(
        F.sum(entry_bytes * occurrences).alias("bytes")
    )
    oversized_terms = list_sizes.filter(F.col("bytes") > part_bytes).select("term")
    if oversized_terms.isEmpty():
        return postings
    oversized_terms = materialize(oversized_terms)

    def count_entries_before(part: Column) -> Column:
        entry_count = F.ceil((part * part_bytes - start_offset) / entry_bytes)
        return F.least(F.greatest(entry_count, F.lit(0)), occurrences)

    oversized_postings = postings.join(oversized_terms, "term", "left_semi")
    parts = F.sequence(
        floor_div(start_offset, part_bytes),
        floor_div(start_offset + entry_bytes * (occurrences - 1), part_bytes),
    )
    split_postings = (
        with_prefix_sums(
            oversized_postings, ["term"], ["doc"], {"start": entry_bytes * occurrences}
        )
        .withColumn("part", F.explode(parts))
        .withColumn(
            "occurrences",
            count_entries_before(F.col("part") + 1)
            - count_entries_before(F.col("part")),
        )
        .filter(occurrences > 0)
        .drop("start")
    )
    return postings.join(oversized_terms, "term", "left_anti").unionByName(
        split_postings
    )


def term_dictionary(vocabulary: DataFrame) -> DataFrame:
    """Extend :func:`term_totals` with each term's rank in byte order and the total occurrences of preceding terms."""
    increments = {"terms_before": F.lit(1), "postings_before": F.col("occurrences")}
    return with_prefix_sums(vocabulary, [], ["term"], increments).select(
        "term",
        (F.col("terms_before") + 1).alias("term_no"),
        "occurrences",
        "docs",
        "postings_before",
    )


def positional_postings(files: DataFrame) -> DataFrame:
    """Return ascending ``positions`` per term and file. Positions are shuffled only for paths with multiple rows."""
    single_row, multi_row = _split_single_and_multi_row(
        files, ["file_path"], "file_text"
    )
    if multi_row is None:
        return term_positions(single_row)
    merged_positions = F.sort_array(F.flatten(F.collect_list("positions"))).alias(
        "positions"
    )
    return term_positions(single_row).unionByName(
        term_positions(multi_row).groupBy("term", "file_path").agg(merged_positions)
    )


def normalize_postings(postings: DataFrame) -> DataFrame:
    """Merge postings after normalizing case, Unicode form and outer punctuation, counting variants as ``spellings``."""
    # Filter on the count: filtering on the term would make Spark evaluate the normalization twice.
    is_non_empty = F.col("term") != ""
    return (
        postings.withColumn("term", text.normalize_token(F.col("term")))
        .groupBy("term", "doc")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_if(is_non_empty).alias("spellings"),
        )
        .filter(F.col("spellings") > 0)
    )


def document_numbers(files: DataFrame) -> DataFrame:
    """Return every ``doc``, including empty ones, with its ``file_count`` and a 1-based ``doc_no`` in byte order."""
    return number_rows(
        files.groupBy("doc").agg(F.count("*").alias("file_count")), ["doc"], "doc_no"
    )


def posting_blocks(
    files: DataFrame, doc_numbers: DataFrame, block_size: int = 128
) -> DataFrame:
    """Delta-encode each term's :func:`document_numbers` in blocks of up to ``block_size`` postings."""
    numbered_files = skew_aware_lookup(
        files.select("file_path", "doc", "file_text"),
        doc_numbers,
        ["doc"],
        weight="file_count",
    )
    texts = materialize(numbered_files.select("doc_no", "file_text"))
    postings = materialize(build_postings(texts, "doc_no"))
    release(texts)
    ranked = with_prefix_sums_by_position(
        postings, ["term"], "doc_no", {"docs_before": F.lit(1)}, slice_positions=2**18
    )
    blocks = ranked.groupBy(
        "term", (floor_div(F.col("docs_before"), block_size) + 1).alias("block_no")
    ).agg(
        F.sort_array(F.collect_list(F.struct("doc_no", "occurrences"))).alias("entries")
    )
    entries = F.col("entries")
    gaps = F.transform(
        entries,
        lambda entry, i: entry["doc_no"]
        - entries[F.greatest(i - 1, F.lit(0))]["doc_no"],
    )
    return blocks.select(
        "term",
        "block_no",
        entries[0]["doc_no"].alias("first_doc_no"),
        F.element_at(entries, -1)["doc_no"].alias("last_doc_no"),
        gaps.alias("gaps"),
        entries["occurrences"].alias("counts"),
    )
