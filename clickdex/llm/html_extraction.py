"""Extract the main text of web pages with a recurrent network that classifies each block using full-page context.

The network is trained on a bounded sample of labelled pages, which can be supplied directly or generated from an
unlabelled crawl by :func:`build_training_pages`. Extraction scores every block of every page and requires no shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.llm.arrays import (
    bounded_slices,
    byte_view,
    serialize_batch,
    deserialize_batch,
)
from clickdex.llm.block_network import BlockNetwork
from clickdex.llm.block_vectors import block_vectors
from clickdex.llm.html_blocks import Page
from clickdex.llm.page_layouts import SyntheticPage

_LABELLED_SCHEMA = "html string, text string"
_SLICE_BYTES = 512 * 1024
_SAMPLE_WORDS = 50_000
_MAX_WORD_LENGTH = 40


def build_training_pages(
    pages: DataFrame,
    max_pages: int = 300,
    layouts: int = 4000,
    page_bytes: int = 1 << 18,
) -> DataFrame:
    """Build ``html`` and main ``text`` training pairs for :func:`fit_extractor` from a crawl with only ``html``.

    Samples at most ``max_pages`` distinct pages of up to ``page_bytes`` by hash. Pages whose markup identifies every
    block are used directly. Words from all sampled pages are used to generate ``layouts`` synthetic pages.
    """
    spark = pages.sparkSession
    sample_df = _sample_pages(
        pages.select(_html_or_empty().alias("html")), max_pages, page_bytes
    )
    labelled_pages, words = [], []
    for html in sorted(sample_df.toArrow()["html"].to_pylist()):
        page = Page.of(html)
        if article := page.marked_article():
            labelled_pages.append(
                {"html": html, "text": "\n".join(block.text for block in article)}
            )
        page_words = (
            word
            for block in page.blocks
            for word in block.text.split()
            if len(word) <= _MAX_WORD_LENGTH
        )
        words += itertools.islice(page_words, _SAMPLE_WORDS // max_pages + 1)
    labelled_pages = pa.Table.from_pylist(
        labelled_pages, pa.schema({"html": pa.string(), "text": pa.string()})
    )
    synthetic_df = spark.range(layouts).mapInArrow(
        partial(_generate_layouts, words or ["word"]), _LABELLED_SCHEMA
    )
    return synthetic_df.union(spark.createDataFrame(labelled_pages))


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = 5000,
    page_bytes: int = 1 << 18,
    steps: int = 700,
    **network_kwargs,
) -> BlockNetwork:
    """Train on the ``html`` and main ``text`` of at most ``max_pages`` distinct pages of up to ``page_bytes``.

    Pages are sampled by hash. A block is labelled as main text if it matches a line of ``text`` after whitespace
    normalization. Pages with no blocks or a null ``text`` are skipped; if none remain, the network keeps every block.
    ``network_kwargs`` is passed to :class:`BlockNetwork`.
    """
    valid_df = labelled_df.select(
        _html_or_empty().alias("html"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    num_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    features_df = (
        _sample_pages(valid_df, max_pages, page_bytes)
        .repartition(num_partitions)
        .mapInArrow(_featurize_batches, "blocks binary")
    )
    pages = [
        deserialize_batch(payload)
        for payload in sorted(features_df.toArrow()["blocks"].to_pylist())
    ]
    network = BlockNetwork(block_vectors([]).shape[1], **network_kwargs)
    if pages:
        vectors = [
            page["vector"].flatten().to_numpy().reshape(len(page), -1) for page in pages
        ]
        network.fit(vectors, [page["label"].to_numpy() for page in pages], steps)
    else:
        network.weights["output"][:] = 0
    return network


def extract_main_text(
    pages: DataFrame, network: BlockNetwork, min_score: float = 0.5
) -> DataFrame:
    """Add a ``text`` column containing the ``html`` blocks that score at least ``min_score``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null pages, empty pages and pages
    with no main text produce an empty string. Rows are processed independently and never truncated, so duplicates get
    identical text. An existing ``text`` column is replaced; other columns pass through. Empty input gives empty output.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            main_blocks = (
                (text for text, score in page if score >= min_score)
                for page in _score_blocks(network, batch)
            )
            yield pa.array(["\n".join(texts) for texts in main_blocks], pa.string())

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each downstream filter.
    return pages.withColumn(
        "text", extract_text_udf.asNondeterministic()(_html_or_empty())
    )


def label_blocks(pages: DataFrame, network: BlockNetwork) -> DataFrame:
    """Add a ``blocks`` column with the ``text`` and main-text ``score`` of every block, in page order."""
    arrow_type = pa.list_(pa.struct({"text": pa.string(), "score": pa.float64()}))

    @F.arrow_udf("array<struct<text: string, score: double>>")
    def score_blocks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(list(_score_blocks(network, batch)), arrow_type)
            for batch in batches
        )

    return pages.withColumn(
        "blocks", score_blocks_udf.asNondeterministic()(_html_or_empty())
    )


def _html_or_empty() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit("")))


def _sample_pages(pages: DataFrame, max_pages: int, page_bytes: int) -> DataFrame:
    """Return the distinct rows with the ``max_pages`` lowest hashes. Only hashes are shuffled to find the cutoff."""
    row_hash = F.xxhash64(*pages.columns)
    eligible_df = pages.filter(F.octet_length("html").between(1, page_bytes))
    max_hash = (
        eligible_df.select(row_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
        .agg(F.max("lot"))
        .first()[0]
    )
    return eligible_df.filter(row_hash <= F.lit(max_hash)).distinct()


def _generate_layouts(
    words: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [SyntheticPage(words, seed) for seed in batch["id"].to_pylist()]
        yield pa.record_batch(
            {
                "html": [page.html for page in pages],
                "text": [page.text for page in pages],
            }
        )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each page's block vectors and labels into one binary value, skipping pages with no blocks."""
    for batch in batches:
        texts = iter(batch["text"].to_pylist())
        serialized_pages = []
        for pages, vectors in _parse_pages(batch["html"]):
            rows = pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1])
            for page, text in zip(pages, texts):
                lines = {" ".join(line.split()) for line in text.split("\n")}
                if labels := [block.text in lines for block in page.blocks]:
                    serialized_pages.append(
                        serialize_batch(
                            pa.record_batch(
                                {
                                    "vector": rows[: len(labels)],
                                    "label": np.uint8(labels),
                                }
                            )
                        )
                    )
                    rows = rows[len(labels) :]
        yield pa.record_batch({"blocks": pa.array(serialized_pages, pa.binary())})


def _parse_pages(html: pa.Array) -> Iterator[tuple[list[Page], np.ndarray]]:
    for chunk in bounded_slices(byte_view(html)[1], _SLICE_BYTES):
        pages = [Page.of(markup) for markup in html[chunk].to_pylist()]
        yield pages, block_vectors(pages)


def _score_blocks(
    network: BlockNetwork, html: pa.Array
) -> Iterator[list[tuple[str, float]]]:
    """Yield one list per page with the text and score of each block."""
    for pages, vectors in _parse_pages(html):
        scores = iter(
            network.probabilities(
                vectors, np.array([len(page.blocks) for page in pages])
            ).tolist()
        )
        yield from (
            [(block.text, next(scores)) for block in page.blocks] for page in pages
        )
