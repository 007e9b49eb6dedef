"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickdex.llm import bpe, queries
from clickdex.llm.bpe_vocabulary import PrefixEncoder, Vocabulary
from tests.llm.support import collect_multiset, documents, random_text
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_df

FRAGMENTS = [
    *"ab  \n\t\r'.-=07é中😀\x00\x1c\x85\xa0 ́²",
    "'s",
    "'ll",
    " the",
    "aaaa",
    "<|endoftext|>",
    "ing",
]
BYTES = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(
        lambda parts: "".join(parts).encode()
    )
    | st.binary()
)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ids,
        special_tokens={},
    )


def random_fragment_text(rng, fragment_limit=25):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


@settings(deadline=None, derandomize=True, database=None)
@given(first=BYTES, more=BYTES, other=BYTES)
def test_every_prefix_matches_tiktoken_after_appends_and_rewrites(
    vocabulary, library, first, more, other
):
    encoder = PrefixEncoder(vocabulary)
    encoder.append(first)
    encoder.append(more)
    for data in (first + more, first + other, other):
        encoder.rewrite(data)
        for length in range(1, len(data) + 1):
            assert encoder.token_ids(length) == library._encode_single_piece(
                data[:length]
            )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "a" * 5000,
        " " * 3000,
        random_text(1, 40_000),
        *(random_fragment_text(rng) for _ in range(2000)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    round_trip_df = bpe.round_trip(
        documents(spark, rows, "token_ids", "decoded"), vocabulary
    )
    actual = collect_multiset(
        round_trip_df.withColumn("token_ids", F.col("token_ids").cast("string")),
        "doc_id",
        "token_ids",
        "decoded",
    )
    assert sorted(actual.elements(), key=repr) == sorted(
        (
            (doc_id, str(library.encode_ordinary(text or "")), (text or "").encode())
            for doc_id, text in rows
        ),
        key=repr,
    )


def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_digits(
    spark, vocabulary, library
):
    # A contraction forms its own pre-token after a letter or digit, but is split after any other character.
    words = [
        f"{character}'s"
        for character in regex.findall(
            r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000)))
        )
    ]
    texts = [
        " ".join(words[start : start + 2000]) for start in range(0, len(words), 2000)
    ]
    encoded_rows = (
        bpe.encode(documents(spark, enumerate(texts)), vocabulary)
        .select("doc_id", "token_ids")
        .collect()
    )
    assert len(encoded_rows) == len(texts)
    assert [
        doc_id
        for doc_id, ids in encoded_rows
        if ids != library.encode_ordinary(texts[doc_id])
    ] == []


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, vocabulary, rows):
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert collect_sorted_rows(decoded_df.select("token_ids", "decoded")) == [
        ([], b"")
    ] * len(rows)


def test_null_token_ids_decode_to_empty_bytes(spark, vocabulary):
    tokens_df = spark.createDataFrame(
        [(None,), ([None, vocabulary.ids[b"a"]],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(tokens_df, vocabulary).select("decoded")) == [
        (b"",),
        (b"a",),
    ]


def test_incremental_edits_and_appends_match_full_encoding(spark, vocabulary, library):
    rng = random.Random(2)
    rows = [(-1, None, None, None, None)]
    expected = [(-1, library.encode_ordinary("ing"))]
    for i in range(600):
        prefix, old, new, suffix = (random_fragment_text(rng, 8) for _ in range(4))
        rows.append(
            (
                i,
                prefix + old + suffix,
                len(prefix.encode()),
                len((prefix + old).encode()),
                new,
            )
        )
        expected.append((i, library.encode_ordinary(prefix + new + suffix + "ing")))
    edits_df = make_df(
        spark, rows, "doc_id bigint, text string, start bigint, end bigint, new string"
    )
    edited_df = bpe.apply_edit(
        bpe.encode(edits_df, vocabulary),
        vocabulary,
        F.col("start"),
        F.col("end"),
        F.col("new"),
    )
    decoded_df = bpe.decode(
        bpe.append_text(edited_df, vocabulary, F.lit("ing")), vocabulary
    )
    actual = collect_sorted_rows(decoded_df.select("doc_id", "token_ids", "decoded"))
    assert actual == [
        (doc_id, ids, library.decode_bytes(ids)) for doc_id, ids in expected
    ]


def test_vocabulary_rejects_missing_bytes_and_unreachable_tokens():
    single_bytes = [bytes([byte]) for byte in range(256)]
    for tokens in (single_bytes[1:], [*single_bytes, b"abc"]):
        with pytest.raises(ValueError):
            Vocabulary(tokens)


def test_sample_documents_match_tiktoken(spark, sample_dir, library):
    def expected_digests(doc_id, text):
        ids = library.encode_ordinary(text)
        serialized_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (serialized_ids, text)
            ),
        )

    docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == sorted(
        expected_digests(**doc) for doc in docs
    )
