"""Test language ID on two synthetic languages and by held-out accuracy on the sample data."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickdex.llm import queries
from clickdex.llm.byte_network import PADDING, ByteNetwork, softmax
from clickdex.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    fit_languages,
    filter_by_language,
    predict_languages,
)
from tests.llm.support import collect_multiset, documents, with_clashing_columns
from tests.support.tables import make_df

# The languages differ only in letter order, so only filters wider than one byte can distinguish them.
SYLLABLES = {"north": ["abc ", "déf "], "south": ["cba ", "féd "]}


def generate_text(language, count, seed=0):
    return "".join(random.Random(seed).choices(SYLLABLES[language], k=count))


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "lang string, text string"), "share", "lot"
    )


@pytest.fixture(scope="module")
def lessons():
    rows = [
        (language, generate_text(language, 40, seed))
        for language in SYLLABLES
        for seed in range(150)
    ]
    return [*rows, rows[0], (None, "abc"), ("silent", None), ("silent", "123")]


@pytest.fixture(scope="module")
def model(spark, lessons):
    return fit_languages(make_labelled_df(spark, lessons), max_rows=90, steps=80)


def test_prediction_handles_edge_cases_and_uses_full_text(spark, model):
    long_text = generate_text("north", 2_000) + generate_text("south", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, generate_text("north", 3)),
        (4, long_text),
        (4, long_text),
    ]
    predictions = predict_languages(documents(spark, rows, "score", "lang_pred"), model)
    actual = collect_multiset(predictions, "doc_id", "lang_pred", "score")
    assert Counter(
        (doc_id, language, round(score))
        for doc_id, language, score in actual.elements()
    ) == Counter(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "north", 1),
            (4, "south", 1),
            (4, "south", 1),
        ]
    )


def test_filter_preserves_schema_and_row_values(spark, model):
    docs = documents(
        spark,
        [(1, generate_text("north", 9)), (2, generate_text("south", 9)), (3, None)],
        "score",
        "lang_pred",
    )
    assert filter_by_language(docs, model).dtypes == docs.dtypes
    assert collect_multiset(filter_by_language(docs, model), "doc_id", "score") == {
        (1, "mine"): 1,
        (2, "mine"): 1,
    }
    assert collect_multiset(filter_by_language(docs, model, ["south"]), "doc_id") == {
        (2,): 1
    }


def test_model_is_independent_of_row_order(spark, lessons, model):
    retrained_model = fit_languages(
        make_labelled_df(spark, lessons[::-1]).repartition(3), max_rows=90, steps=80
    )
    assert retrained_model.languages == model.languages == ("north", "south")
    assert np.allclose(
        retrained_model.network.weights["filters"], model.network.weights["filters"]
    )


def test_empty_tables(spark, model):
    assert not collect_multiset(
        predict_languages(documents(spark, []), model), "lang_pred"
    )
    untrained_model = fit_languages(make_labelled_df(spark, []))
    assert collect_multiset(
        predict_languages(documents(spark, [(1, "abc")]), untrained_model),
        "lang_pred",
        "score",
    ) == {("und", 0.0): 1}
    assert collect_multiset(
        filter_by_language(documents(spark, [(1, "abc"), (2, "1")]), untrained_model),
        "doc_id",
    ) == {(1,): 1}


def test_windowing_padding_and_pooling_match_reference(model):
    weights = model.network.weights
    widths = np.repeat([2, 3, 4], 16)

    def reference_logits(window):
        symbols = [*window, *[PADDING] * (WINDOW_BYTES + 3)]
        pooled = []
        for filter_index, width in enumerate(widths):
            patches = (
                weights["embedding"][symbols[offset : offset + width]].ravel()
                for offset in range(WINDOW_BYTES)
            )
            pooled.append(
                max(
                    patch @ weights["filters"][: len(patch), filter_index]
                    for patch in patches
                )
            )
        return (
            np.maximum(pooled + weights["filter_bias"], 0) @ weights["output"]
            + weights["output_bias"]
        )

    texts = [
        "a",
        "b" * WINDOW_BYTES,
        generate_text("north", 30) + generate_text("south", 31),
        "é" * 65,
    ]
    for text, actual in zip(texts, model.probabilities(pa.array(texts))):
        windows = [
            text.encode()[offset : offset + WINDOW_BYTES]
            for offset in range(0, len(text.encode()), WINDOW_BYTES)
        ]
        exp_logits = np.exp(
            np.average(
                [reference_logits(window) for window in windows],
                axis=0,
                weights=[len(window) for window in windows],
            )
        )
        assert actual == pytest.approx(exp_logits / exp_logits.sum(), rel=1e-3)


def test_tie_resolves_to_first_language_and_passes_filter(spark):
    uniform_model = LanguageModel(("north", "south"), ByteNetwork(2))
    docs = documents(spark, [(1, "abc")])
    uniform_model.network.weights["output"][:] = 0
    assert collect_multiset(
        predict_languages(docs, uniform_model), "lang_pred", "score"
    ) == {("north", 0.5): 1}
    assert collect_multiset(filter_by_language(docs, uniform_model), "doc_id") == {
        (1,): 1
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(3, filters=2, dimensions=3)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(257, size=(5, 12))
    labels = rng.integers(3, size=5)

    def compute_loss(name, values):
        network.weights[name] = values
        return -np.log(softmax(network.logits(windows))[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        values, step = network.weights[name], 1e-3 * gradient / np.linalg.norm(gradient)
        central_difference = (
            compute_loss(name, values + step) - compute_loss(name, values - step)
        ) / 2
        network.weights[name] = values
        assert central_difference == pytest.approx((gradient * step).sum(), rel=0.02)


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
