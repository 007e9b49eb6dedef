"""Find documents that contain a benchmark item, either verbatim or with a few edits.

A window starts at every word of every document. :mod:`item_index` generates candidate windows, which are verified
by exact edit distance. Documents are scanned without a shuffle, once per block of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.llm.arrays import split_batches
from clickdex.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    item_blocks,
    join_on_doc_key,
    select_key_and_text,
    with_join_hint,
)
from clickdex.llm.item_index import ItemIndex
from clickdex.llm.words import tokenize_on_word_boundaries
from clickdex.sources.scratch import materialize

_SLICE_BYTES = 1024 * 1024
_MATCH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, item_id bigint, item_words bigint, edit_distance bigint"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = 0.1,
    target_recall: float = 0.99,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Return the document key, ``item_id``, ``item_words`` and ``edit_distance`` for each item found in each row of ``docs``.

    Texts are compared as lowercase words without punctuation, and an edit inserts, deletes or substitutes one
    word. In scripts without spaces, such as Chinese, Japanese and Thai, each character is a word. Every item with at
    least one word is searched for. There are no false positives, and no exact copy is missed. Null and empty texts
    match nothing, duplicate items count once, and other columns of both tables are ignored.

    Args:
        items: the benchmark, with an integer ``item_id`` and a ``text``.
        max_edit_share: an item of n words may match with up to ``n * max_edit_share`` edits.
        target_recall: the target recall for copies with that many edits at random positions.
        block_bytes: how many bytes of benchmark text a task holds at once.
    """
    if not (0 <= max_edit_share <= 0.3 and 0 < target_recall < 1):
        raise ValueError(
            "max_edit_share must be 0 to 0.3, and target_recall between 0 and 1"
        )
    texts = select_key_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    matches = []
    for block in item_blocks(items, block_bytes):
        words, bounds = tokenize_on_word_boundaries(block["text"])
        nonempty_items = np.flatnonzero(np.diff(bounds))
        index = ItemIndex(
            [words[bounds[item] : bounds[item + 1]] for item in nonempty_items],
            max_edit_share,
            target_recall,
        )
        item_metadata = pa.record_batch(
            {"item_id": block["item_id"], "item_words": np.diff(bounds)}
        ).take(nonempty_items)
        matches.append(
            materialize(
                texts.mapInArrow(partial(_scan, index, item_metadata), _MATCH_SCHEMA)
            )
        )
    return reduce(DataFrame.union, matches)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, min_item_words: int = 1, **options
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` matches with ``options``, leaving the rest unchanged.

    Raise ``min_item_words`` if the benchmark has items short enough to appear in ordinary prose by chance.
    """
    matches = find_contamination(docs, items, **options).filter(
        F.col("item_words") >= min_item_words
    )
    return join_on_doc_key(
        docs,
        with_join_hint(materialize(matches.select(*DOC_KEY).distinct())),
        "left_anti",
    )


def _scan(
    index: ItemIndex, names: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        if matches := list(index.search(*tokenize_on_word_boundaries(batch["text"]))):
            row_idx, item_idx, distances = np.array(matches).T
            columns = [
                *batch.select(list(DOC_KEY)).take(row_idx).columns,
                *names.take(item_idx).columns,
                pa.array(distances),
            ]
            yield pa.record_batch(
                columns, names=[*DOC_KEY, *names.column_names, "edit_distance"]
            )
