"""Tests for main-text extraction on synthetic pages with layouts held out from training."""

import html
import re
import time
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickdex.llm import queries
from clickdex.llm.block_network import BlockNetwork
from clickdex.llm.block_vectors import block_vectors
from clickdex.llm.html_blocks import Page
from clickdex.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_blocks,
    build_training_pages,
)
from clickdex.llm.page_layouts import SyntheticPage
from tests.llm.page_templates import LINKS, TEMPLATES
from tests.llm.support import (
    collect_multiset,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_df


def render_template(template, seed):
    article_blocks = []

    def fill_placeholder(match):
        text = random_text(
            (seed, match.start()),
            {"H": 6, "w": 1}.get(match[1], 12 + (seed * match.start()) % 50),
        )
        text += "." * (match[1] in "Ps")
        article_blocks.extend([text] * match[1].isupper())
        return text

    return re.sub(r"\{(.)\}", fill_placeholder, template), "\n".join(article_blocks)


def make_pages_df(spark, html_pages):
    return with_clashing_columns(
        make_df(spark, enumerate(html_pages), "page_id bigint, html string"),
        "text",
        "lot",
    )


def extract_block_texts(page):
    return [block.text for block in Page.of(page).blocks]


@pytest.fixture(scope="module")
def network(spark):
    return fit_extractor(
        build_training_pages(
            make_pages_df(spark, [random_text(seed, 200) for seed in range(30)])
        )
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;amp; &#x1F600;<p>1 < 2 &c",
            ["a bc d &amp; 😀", "1 < 2 &c"],
        ),
        (
            "<div>a<br>b<br> <br/>c<hr>d<my-box>e</my-box>f</div>",
            ["a b", "c", "d", "e", "f"],
        ),
        (
            '\ufeff<!DOCTYPE html><title>no</title><script>x="</p><!--"</script><p id="a>b">yes<!-- <p>no -->',
            ["yes"],
        ),
        (
            "<p hidden>no<p style='display: none'>no<p>a<svg><g>no</g></svg><button><div>no</div></button>b",
            ["ab"],
        ),
        (
            "</div></b><ul><li>a<li><b>b</ul>c<![if x]><?php no ?><p class='cut",
            ["a", "b", "c"],
        ),
        (f"&#{'0' * 9000}65; &#{'9' * 9000};", ["A \ufffd"]),
    ],
)
def test_extracts_blocks_from_malformed_html(page, expected):
    assert extract_block_texts(page) == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<", "<a b=", "<!--", "<b>x", "</i>", "<p x='", "&#1", "<script "],
)
def test_adversarial_html_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    block_vectors([Page.of(piece * 50_000)])
    assert time.process_time() - start_time < 5


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <li> <td> <a\thref> </a> <h1> <nav> <br> < > x &".split(" ")
            )
        )
    )
)
def test_block_vectors_are_independent_of_batching(markup):
    parsed_pages = [Page.of("".join(page)) for page in markup]
    assert np.array_equal(
        block_vectors(parsed_pages),
        np.vstack([block_vectors([]), *(block_vectors([p]) for p in parsed_pages)]),
    )


def make_small_network_inputs():
    rng = np.random.default_rng(1)
    network = BlockNetwork(5, width=4, hidden=3)
    network.weights = {
        name: rng.normal(size=values.shape) for name, values in network.weights.items()
    }
    return (
        network,
        rng.integers(256, size=(12, 5), dtype=np.uint8),
        np.array([3, 0, 5, 1, 3]),
    )


def test_network_matches_reference_lstm():
    network, vectors, lengths = make_small_network_inputs()
    weights, expected = network.weights, []

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def run_lstm(inputs, direction):
        cell_state = hidden_state = np.zeros(3)
        for row in inputs:
            preactivations = (
                row @ weights["input"][direction]
                + hidden_state @ weights["recurrent"][direction]
                + weights["gate_bias"][direction, 0]
            )
            input_gate, forget_gate, output_gate, candidate = np.split(
                preactivations, 4
            )
            cell_state = sigmoid(forget_gate) * cell_state + sigmoid(
                input_gate
            ) * np.tanh(candidate)
            yield (hidden_state := sigmoid(output_gate) * np.tanh(cell_state))

    for sequence in np.split(vectors, np.cumsum(lengths)[:-1]):
        dense = np.maximum(sequence / 255 @ weights["dense"] + weights["dense_bias"], 0)
        for features in zip(
            dense, run_lstm(dense, 0), list(run_lstm(dense[::-1], 1))[::-1]
        ):
            expected += [
                *sigmoid(
                    np.concatenate(features) @ weights["output"]
                    + weights["output_bias"]
                )
            ]
    assert network.probabilities(vectors, lengths) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    (network, vectors, lengths), labels = (
        make_small_network_inputs(),
        np.arange(12) % 3 == 0,
    )

    def compute_loss():
        probabilities = network.probabilities(vectors, lengths)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(vectors, lengths, labels).items():
        for idx in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            network.weights[name][idx] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            ), name
            network.weights[name][idx] -= 1e-7


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_articles_from_handwritten_templates(spark, network, name):
    html_pages, articles = zip(
        *(render_template(TEMPLATES[name], seed) for seed in range(40))
    )
    actual = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, html_pages), network).select(
            "page_id", "text"
        )
    )
    assert sum(text == articles[page_id] for page_id, text in actual) >= 36


def test_classifies_blocks_in_held_out_layouts(spark, network):
    vocabulary = words("held out", 3000)
    layouts = [SyntheticPage(vocabulary, seed) for seed in range(10**6, 10**6 + 300)]
    confusion_matrix = Counter(
        (block.score >= 0.5, block.text in layouts[row.page_id].text.split("\n"))
        for row in label_blocks(
            make_pages_df(spark, [layout.html for layout in layouts]), network
        ).collect()
        for block in row.blocks
    )
    assert (
        max(confusion_matrix[True, False], confusion_matrix[False, True])
        < 0.02 * confusion_matrix[True, True]
    )


def test_handles_edge_case_rows(spark, network):
    paragraphs = [f"{random_text(seed, 20)}." for seed in range(20_000)]
    long_page = f"<nav>{LINKS}</nav><article><h1>Long one</h1><p>{'<p>'.join(paragraphs)}</article><footer>End.</footer>"
    duplicate_page, article = render_template(TEMPLATES["news"], 1)
    pages_df = make_pages_df(
        spark,
        [
            None,
            "",
            "<script>only()</script>",
            f"<nav>{LINKS}</nav>",
            long_page,
            duplicate_page,
            duplicate_page,
        ],
    )
    expected = Counter({"": 4, "\n".join(["Long one", *paragraphs]): 1, article: 2})
    assert collect_multiset(extract_main_text(pages_df, network), "text") == {
        (text,): count for text, count in expected.items()
    }


def test_handles_empty_input_and_score_at_threshold(spark):
    untrained_network = fit_extractor(
        make_df(spark, [(None, "a"), ("<p>a", None)], "html string, text string")
    )
    assert extract_main_text(make_pages_df(spark, []), untrained_network).isEmpty()
    assert build_training_pages(make_pages_df(spark, []), layouts=3).count() == 3
    assert (
        extract_main_text(make_pages_df(spark, ["<nav>a</nav><p>b"]), untrained_network)
        .first()
        .text
        == "a\nb"
    )


def test_auto_labeling_requires_unambiguous_markup_for_every_block():
    page = (
        '<nav>a</nav><article><h1>b</h1><p>c</p><div class="ad">d</div>{}</article>{}'
    )
    assert [block.text for block in Page.of(page.format("", "")).marked_article()] == [
        "b",
        "c",
    ]
    for ambiguous_markup in (
        ("<div>e</div>", ""),
        ("", "<p>e"),
        ("", "<article><p>e</article>"),
    ):
        assert Page.of(page.format(*ambiguous_markup)).marked_article() is None


def test_sample_pages_match_reference_extraction(spark, sample_dir):
    def extract_article(page):
        fragments = re.split(
            "<(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
                    for fragment in fragments
                ),
            )
        )

    expected = [
        (*row[:2], extract_article(row[2]))
        for row in collect_sorted_rows(pq.read_table(f"{sample_dir}/pages.parquet"))
    ]
    assert collect_sorted_rows(queries.main_texts(spark, sample_dir)) == [
        (*row, len(row[2])) for row in expected
    ]
