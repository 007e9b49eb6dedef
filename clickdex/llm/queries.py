"""Run each operator on its full input table with production parameters. Large outputs are returned as digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    line_dedup,
    near_dedup,
    ranked_search,
    source_divergence,
    suffix_dedup,
)
from clickdex.llm.documents import text_or_empty
from clickdex.llm.tables import load_multilingual_vocabulary, read_input
from clickdex.sources.scratch import release
from clickdex.sources.tables import ensure_min_partitions


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    docs = ensure_min_partitions(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return bpe.round_trip(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and summarize the result per document."""
    docs = read_input(spark, data_dir, "documents")
    cleaned = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_documents=10, keep_first=False)
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return exact_dedup.mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, allowing edits to up to 10% of an item's words."""
    docs, items = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id", "item_id", "item_words", "edit_distance"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and summarize the result per document."""
    docs = read_input(spark, data_dir, "documents")
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return suffix_dedup.remove_spans(
        docs, suffix_dedup.find_repeated_spans(docs, min_bytes=200)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components at 85% similarity and mark the smallest id in each as kept."""
    marked = near_dedup.mark_near_duplicates(
        read_input(spark, data_dir, "documents"), near_dedup.SimilarityConfig(0.85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_input(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.fit_languages(docs.filter(~F.col("held_out")))
    predictions = language_id.predict_languages(
        ensure_min_partitions(docs.select("doc_id", "held_out", "text")), model
    )
    return predictions.drop("text")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its 50 most overrepresented terms, per language."""
    return source_divergence.audit_sources(
        read_input(spark, data_dir, "documents"), min_documents=30, top=50
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = ranked_search.build_index(read_input(spark, data_dir, "documents"))
    top_hits = ranked_search.search(
        index, read_input(spark, data_dir, "benchmark"), top=10
    )
    release(index)
    return top_hits


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on data derived from the same pages."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url", "html")
    model = html_extraction.fit_extractor(html_extraction.build_training_pages(pages))
    extracted = html_extraction.extract_main_text(ensure_min_partitions(pages), model)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
