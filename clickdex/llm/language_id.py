"""Identify the language of texts with a byte-level convolutional network.

The network is trained on a bounded sample. Inference covers every byte of every text in fixed-size
windows and averages the window scores, weighted by length. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickdex.llm.arrays import byte_view, expand
from clickdex.llm.byte_network import PADDING, ByteNetwork, softmax
from clickdex.llm.documents import temp_column_name, text_or_empty

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its output classes."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per language."""
        data, bounds = byte_view(texts)
        text_ids, window_ids = expand(-(-np.diff(bounds) // WINDOW_BYTES))
        logit_sums = np.zeros((len(texts), len(self.languages)))
        for offset in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            batch_text_ids, batch_window_ids = (
                ids[offset : offset + _WINDOWS_PER_BATCH]
                for ids in (text_ids, window_ids)
            )
            starts = bounds[batch_text_ids] + batch_window_ids * WINDOW_BYTES
            lengths = np.minimum(bounds[batch_text_ids + 1] - starts, WINDOW_BYTES)
            np.add.at(
                logit_sums,
                batch_text_ids,
                self.network.logits(_extract_windows(data, starts, lengths))
                * lengths[:, None],
            )
        return softmax(logit_sums / np.maximum(np.diff(bounds), 1)[:, None])


def fit_languages(
    labelled_df: DataFrame, max_rows: int = 40_000, steps: int = 1200, **network_kwargs
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_rows`` rows, with an equal quota per language.

    Rows are sampled by text hash, and each contributes one window at a hash-derived offset. Rows with
    no language or no letters are skipped, and duplicates count once. With no training rows, the model
    always predicts ``und``. ``network_kwargs`` is passed to :class:`ByteNetwork`.
    """
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna(subset="lang")
    counts = dict(
        valid_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_rows)
        .collect()
    )
    sample_fractions = {
        "lang": list(counts),
        "share": [max_rows / len(counts) / count for count in counts.values()],
    }
    sample_fractions = valid_df.sparkSession.createDataFrame(
        pa.table(sample_fractions), "lang string, share double"
    )

    text_hash = F.pmod(F.xxhash64("text"), F.lit(2**52))
    start = 1 + F.pmod(
        F.col("lot"), F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1))
    )
    window = F.substring(F.col("text").cast("binary"), start.cast("int"), WINDOW_BYTES)
    sample = (
        valid_df.withColumn("lot", text_hash)
        .join(F.broadcast(sample_fractions), "lang")
        .filter((F.col("lot") < F.col("share") * 2**52) & F.col("text").rlike(_LETTER))
        .select("lot", "lang", window.alias("window"))
        .distinct()
        .orderBy("lot", "lang", "window")
        .limit(max_rows)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel((UNDETERMINED,), ByteNetwork(1, **network_kwargs))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, bounds = byte_view(sample["window"].combine_chunks())
    network = ByteNetwork(len(languages), **network_kwargs)
    network.fit(_extract_windows(data, bounds[:-1], np.diff(bounds)), labels, steps)
    return LanguageModel(tuple(languages), network)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only ``text``.

    Null texts and texts with no letters get ``und`` and a score of 0. Ties are broken alphabetically.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for probabilities in map(model.probabilities, batches):
            languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
            yield pa.StructArray.from_arrays(
                [languages, probabilities.max(axis=1)], ["lang", "score"]
            )

    temp_col = temp_column_name()
    prediction = F.col(temp_col)
    is_identified = text_or_empty().rlike(_LETTER) & (
        prediction["lang"] != UNDETERMINED
    )
    output_columns = {
        "lang_pred": F.when(is_identified, prediction["lang"]).otherwise(UNDETERMINED),
        "score": F.when(is_identified, prediction["score"]).otherwise(0.0),
    }
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each downstream filter.
    return (
        docs.withColumn(temp_col, predict_udf.asNondeterministic()(text_or_empty()))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always dropped.
    A model fitted without training data drops only those texts.
    """
    if model.languages == (UNDETERMINED,):
        return docs.filter(text_or_empty().rlike(_LETTER))
    row_col = temp_column_name()
    predictions_df = predict_languages(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    allowed_langs = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return predictions_df.filter(
        F.col("lang_pred").isin(allowed_langs) & (F.col("score") >= min_score)
    ).select(f"`{row_col}`.*")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    offsets = np.arange(WINDOW_BYTES)
    return np.where(
        offsets < lengths[:, None],
        data.take(starts[:, None] + offsets, mode="clip"),
        np.int16(PADDING),
    )
