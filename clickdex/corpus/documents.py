"""Document tokenization, token and line positions, and per-document statistics.

A document is identified by base name and covers all files with that name, regardless of directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.functions import text
from clickdex.sources.scratch import materialize


def visible_files(files: DataFrame) -> DataFrame:
    """Drop hidden files, replace null text with an empty string, and add the ``doc`` column."""
    with_doc = files.withColumns(
        {
            "doc": text.base_name("file_path"),
            "file_text": F.coalesce("file_text", F.lit("")),
        }
    )
    return with_doc.filter(~text.is_hidden(F.col("doc")))


def find_duplicate_keys(files: DataFrame, *key_cols: str) -> DataFrame:
    """Return the values of ``key_cols`` (default: ``doc``) shared by multiple files, without reading any text.

    The result is materialized so Spark can broadcast it when small, or otherwise split skewed keys in a join.
    """
    key_cols = key_cols or ("doc",)
    return materialize(
        files.groupBy(*key_cols).count().filter(F.col("count") > 1).select(*key_cols)
    )


def tokenize(texts: DataFrame, *keep_cols: str, column: str = "file_text") -> DataFrame:
    """Explode a text column into one row per token, with ``keep_cols`` and ``term``."""
    return texts.select(*keep_cols, F.explode(text.tokens(column)).alias("term"))


def term_counts(
    texts: DataFrame, *keep_cols: str, column: str = "file_text"
) -> DataFrame:
    """Count each ``term``'s ``occurrences`` within each row, retaining ``keep_cols``. Requires no shuffle."""
    sorted_tokens = texts.select(
        *keep_cols, F.sort_array(text.tokens(column)).alias("words")
    )
    counts = _explode_runs(
        lambda start, length: length.cast("long").alias("occurrences")
    )
    return _with_run_ends(sorted_tokens).select(*keep_cols, counts)


def term_positions(files: DataFrame) -> DataFrame:
    """Return ``file_path`` and ascending ``positions`` for each distinct ``term`` in each row. Requires no shuffle."""
    indexed_tokens = F.transform(
        text.tokens("file_text"),
        lambda token, i: F.struct(
            token.alias("word"), (i.cast("long") + 1).alias("place")
        ),
    )
    sorted_tokens = files.select(
        "file_path", F.sort_array(indexed_tokens).alias("placed")
    )
    # Use transform: Spark treats plain field access as cheap and would re-evaluate it over the whole array per token.
    token_arrays = sorted_tokens.select(
        "file_path",
        F.transform("placed", lambda entry: entry["word"]).alias("words"),
        F.transform("placed", lambda entry: entry["place"]).alias("places"),
    )
    positions = _explode_runs(
        lambda start, length: F.slice("places", start + 1, length).alias("positions")
    )
    return (
        _with_run_ends(token_arrays)
        .select("file_path", positions)
        .select("term", "file_path", "positions")
    )


def _with_run_ends(df: DataFrame) -> DataFrame:
    """Add ``ends``, the exclusive end index of each run of equal values in ``words``."""
    run_ends = F.transform(
        "words",
        lambda token, i: F.when(~token.eqNullSafe(F.get("words", i + 1)), i + 1),
    )
    return df.withColumn("ends", F.array_compact(run_ends))


def _explode_runs(value_fn: Callable[[Column, Column], Column]) -> Column:
    """Emit ``term`` and ``value_fn(start, length)`` for each run from :func:`_with_run_ends`. ``start`` is 0-based."""

    def build_entry(end: Column, i: Column) -> Column:
        start = F.coalesce(F.get("ends", i - 1), F.lit(0))
        return F.struct(
            F.get("words", start).alias("term"), value_fn(start, end - start)
        )

    return F.inline(F.transform("ends", build_entry))


def token_positions(files: DataFrame, *token_cols: str) -> DataFrame:
    """Return each token's ``file_path``, 1-based ``token_pos``, and the n-gram starting there as ``token_cols``.

    Tokens past the end of the file are null.
    """
    tokenized = files.select("file_path", text.tokens("file_text").alias("words"))
    ngrams = tokenized.select(
        "file_path",
        F.posexplode(text.ngrams("words", *token_cols)).alias("index", "gram"),
    )
    return ngrams.select(
        "file_path", (F.col("index").cast("long") + 1).alias("token_pos"), "gram.*"
    )


def document_lengths(files: DataFrame) -> DataFrame:
    """Return each document's ``length`` in tokens, excluding documents with no tokens."""
    lengths = files.groupBy("doc").agg(
        F.sum(text.token_count("file_text")).alias("length")
    )
    return lengths.filter(F.col("length") > 0)


def located_tokens(files: DataFrame) -> DataFrame:
    """Return every token with its position, line number and byte offset within its file.

    Files are repartitioned before the explode, so the running sums do not shuffle tokens and
    each window partition covers at most one input row.
    """
    running_window = (
        Window.partitionBy("file_path")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    padded_tokens = files.repartition("file_path").select(
        "file_path",
        F.posexplode(text.padded_tokens("file_text")).alias("index", "piece"),
    )
    with_offsets = padded_tokens.select(
        "file_path",
        "index",
        text.strip_separators("piece").alias("term"),
        F.sum(text.line_end_count("piece")).over(running_window).alias("line_ends"),
        F.sum(F.octet_length("piece")).over(running_window).alias("end_offset"),
    )
    return with_offsets.select(
        "file_path",
        (F.col("index").cast("long") + 1).alias("token_pos"),
        text.base_name("file_path").alias("doc"),
        "term",
        (F.col("line_ends") + 1).alias("line_no"),
        (F.col("end_offset") - F.octet_length("term")).alias("byte_offset"),
    )


def document_stats(files: DataFrame) -> DataFrame:
    """Compute file, byte, line, token and distinct term counts and the maximum line length per document.

    Terms are shuffled only for multi-file documents.
    """
    line_bytes = F.transform(
        "lines", lambda line: F.octet_length(text.strip_terminator(line))
    )
    doc_stats = (
        files.withColumns(
            {
                "lines": text.terminated_lines("file_text"),
                "words": text.tokens("file_text"),
            }
        )
        .groupBy("doc")
        .agg(
            F.count("*").alias("file_count"),
            F.sum(F.octet_length("file_text")).alias("byte_count"),
            F.sum(F.array_size("lines")).alias("line_count"),
            F.sum(F.array_size("words")).alias("token_count"),
            F.max(F.array_size(F.array_distinct("words"))).alias("term_count"),
            F.coalesce(F.max(F.array_max(line_bytes)), F.lit(0))
            .cast("long")
            .alias("longest_line"),
        )
    )
    multi_file_term_counts = (
        tokenize(files.join(find_duplicate_keys(files), "doc", "left_semi"), "doc")
        .groupBy("doc")
        .agg(F.count_distinct("term").alias("pooled"))
    )
    return (
        doc_stats.join(multi_file_term_counts, "doc", "left")
        .withColumn("term_count", F.coalesce("pooled", "term_count"))
        .drop("pooled")
    )
