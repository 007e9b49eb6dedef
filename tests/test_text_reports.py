"""End-to-end tests for the index and offset jobs."""

import bz2
import gzip
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickdex.cli import main
from clickdex.corpus import index, reports
from clickdex.corpus.documents import located_tokens
from clickdex.corpus.offsets import file_lines
from clickdex.plans.catalog import discover_queries
from clickdex.sources import fileranges
from clickdex.sources.longlines import write_long_lines
from clickdex.sources.textfiles import read_lines
from tests.support.compare import collect_sorted_rows
from tests.support.files import read_report_text, write_files
from tests.support.tables import make_corpus_df, make_df

TEXTS = st.lists(
    st.text("ab é😀\t\n\r\f\x0b\x85\xa0 \x00", max_size=30), min_size=12, max_size=12
)


def reference_split_lines(text):
    lines = text.encode().splitlines(keepends=True)
    offsets = itertools.accumulate(map(len, lines), initial=0)
    return [
        (offset, line.rstrip(b"\r\n").decode()) for offset, line in zip(offsets, lines)
    ]


def test_index_report_matches_expected_output(spark, many_tasks, tmp_path):
    source = write_files(
        tmp_path / "in",
        {
            "a.txt": "the cat the\n\nCat,\tcafé\n",
            "b.txt": "  the\fdog\r\n",
            "c.txt": "",
            "_no": "x",
            ".no": "x",
        },
    )
    assert main(["index", source, str(tmp_path / "out")]) == 0
    assert read_report_text(tmp_path / "out") == (
        "Cat,\ta.txt \ncafé\ta.txt \ncat\ta.txt \ndog\tb.txt \nthe\ta.txt a.txt b.txt \n"
    )


def test_file_names_are_indexed_verbatim_and_merged_across_directories(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {
            "x/a b+c%20é.txt": "a\x0bb\xa0c",
            "x/a.txt": "😀 ｆ",
            "y/a.txt": "😀",
            "z/a.md": "no",
        },
    )
    reports.write_index_report(
        spark, str(tmp_path / "in/*/*.txt"), str(tmp_path / "out")
    )
    assert (
        read_report_text(tmp_path / "out")
        == "a\x0bb\xa0c\ta b+c%20é.txt \nｆ\ta.txt \n😀\ta.txt a.txt \n"
    )
    assert collect_sorted_rows(reports.read_index_report(spark, str(tmp_path / "out")))[
        -1
    ] == ("😀", "a.txt a.txt ")


@pytest.mark.parametrize("fragment_bytes", [6, 256 * 1024 * 1024])
def test_writes_one_line_per_term_regardless_of_fragment_size(
    spark, many_tasks, tmp_path, fragment_bytes
):
    files = {f"{i:03}.txt": f"the {i % 40} the z{i % 7}" for i in range(300)}
    files |= {"a": "the " * 700, "a b": "the", "a-very-long-name": "the the cat"}
    reports.write_index_report(
        spark,
        write_files(tmp_path / "in", files),
        str(tmp_path / "out"),
        fragment_bytes,
    )
    postings = sorted(
        (term, name) for name, text in files.items() for term in text.split()
    )
    postings_by_term = itertools.groupby(postings, key=lambda posting: posting[0])
    expected = [
        (term, "".join(f"{name} " for _, name in group))
        for term, group in postings_by_term
    ]
    assert read_report_text(tmp_path / "out") == "".join(
        f"{term}\t{names}\n" for term, names in expected
    )
    assert (
        collect_sorted_rows(reports.read_index_report(spark, str(tmp_path / "out")))
        == expected
    )


def test_long_lines_span_batches_within_a_task(spark, tmp_path):
    df = spark.range(70_000).selectExpr(
        "string(int(sqrt(id) / 30))", "string(id + 100000)", "1"
    )
    write_long_lines(df.toDF("key", "item", "count"), str(tmp_path / "out"))
    id_ranges = (
        range(900 * key**2, min(900 * (key + 1) ** 2, 70_000)) for key in range(9)
    )
    expected_lines = (
        f"{key}\t{''.join(f'{row_id + 100_000} ' for row_id in row_ids)}\n"
        for key, row_ids in enumerate(id_ranges)
    )
    assert read_report_text(tmp_path / "out") == "".join(expected_lines)


def test_hot_term_is_split_into_bounded_chunks_across_partitions(spark, many_tasks):
    texts = {"a": "the " * 7 + "cat", "a-very-long-name": "the the", "z": "the zoo"}
    postings_df = index.build_postings(make_corpus_df(spark, texts))
    expected_chunks = [
        "a a a ",
        "a a a ",
        "a a-very-long-name ",
        "a-very-long-name ",
        "z ",
    ]
    report_rows = (
        index.index_report(postings_df, 6)
        .select("term", "postings_text", F.spark_partition_id())
        .collect()
    )
    assert [row[:2] for row in report_rows] == [
        ("cat", "a "),
        *(("the", chunk) for chunk in expected_chunks),
        ("zoo", "z "),
    ]
    assert (
        len({partition_id for term, _, partition_id in report_rows if term == "the"})
        > 2
    )
    index_rows = collect_sorted_rows(
        index.inverted_index(postings_df, part_bytes=6).filter("term = 'the'")
    )
    assert [row[2] for row in index_rows] == [
        chunk.split() for chunk in expected_chunks
    ]


def test_posting_list_is_assembled_from_chunks_sorted_across_partitions(
    spark, many_tasks
):
    rows = [("the", doc_id, 2) for doc_id in [None, *range(-50, 50)]]
    postings_df = make_df(
        spark, rows[::-1], "term string, doc_id bigint, occurrences bigint"
    )
    assert (
        index.posting_chunks(postings_df, 8)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )
    assert collect_sorted_rows(index.posting_lists(postings_df, 8)) == [
        ("the", [row[1] for row in rows for _ in range(2)], 202)
    ]


def test_index_and_offset_jobs_skip_files_by_basename_only(spark, tmp_path):
    files = {
        "_dir/a.txt": "a",
        ".git/10:30.txt": "b",
        "d._COPYING_": "c",
        "e.bz2": bz2.compress(b"d"),
        "x/_f": "no",
    }
    source = write_files(tmp_path / "in 100% [{a,b}]", files)
    for command in ("index", "offsets"):
        assert main([command, source, str(tmp_path / command)]) == 0
    assert (
        read_report_text(tmp_path / "index")
        == "a\ta.txt \nb\t10:30.txt \nc\td._COPYING_ \nd\te.bz2 \n"
    )
    assert sorted(read_report_text(tmp_path / "offsets").splitlines()) == [
        "0\ta",
        "0\tb",
        "0\tc",
        "0\td",
    ]
    matched_df = fileranges.read_lines_with_file_names(
        spark, f"{tmp_path}/in?1*/{{_dir,x,[d].*}}"
    )
    assert collect_sorted_rows(matched_df) == [("a.txt", "a"), ("d._COPYING_", "c")]


def test_lines_spanning_blocks_and_splits_are_read_intact(spark, tmp_path):
    text = "a" * (2**20 - 1) + "\r\n" + "b" * 3_000_000 + "\r" + "short\n" * 200_000
    source = write_files(
        tmp_path, {"plain": text, "packed.gz": gzip.compress(text.encode())}
    )
    lines_df = fileranges.read_lines_with_offsets(spark, source, 2**20).drop("file_no")
    assert collect_sorted_rows(lines_df) == sorted(reference_split_lines(text) * 2)


def test_offset_report_interleaves_files_in_numeric_order(spark, many_tasks, tmp_path):
    files = {
        "a.txt": "alpha\n\ncafé\nlast",
        "sub/b.gz": gzip.compress(b"beta\r\nx\ty\r\n"),
        "_no": "x",
        "empty": "",
    }
    assert (
        main(
            [
                "offsets",
                write_files(tmp_path / "in, here", files),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    lines = read_report_text(tmp_path / "out").splitlines()
    assert [int(line.split("\t")[0]) for line in lines] == [0, 0, 6, 6, 7, 13]
    expected = [
        (0, "alpha"),
        (0, "beta"),
        (6, ""),
        (6, "x\ty"),
        (7, "café"),
        (13, "last"),
    ]
    assert sorted(lines) == sorted(f"{offset}\t{text}" for offset, text in expected)
    assert (
        collect_sorted_rows(reports.read_offset_report(spark, str(tmp_path / "out")))
        == expected
    )


@pytest.mark.parametrize("command", ["index", "offsets"])
def test_fails_on_existing_output_or_missing_input(spark, tmp_path, command):
    source = write_files(tmp_path / "in", {"a.txt": "a"})
    assert main([command, source, source]) == 1
    assert main([command, str(tmp_path / "missing"), str(tmp_path / "out")]) == 1
    assert not (tmp_path / "out").exists()


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS, split_bytes=st.integers(5, 40))
def test_offsets_are_independent_of_split_size(
    spark, tmp_path_factory, texts, split_bytes
):
    files = {
        f"{i}.txt": text for i, text in enumerate([*texts, "a\r\n" * 9, "b\r" * 20])
    }
    source = write_files(tmp_path_factory.mktemp("texts"), files)
    expected = sorted(
        line for text in files.values() for line in reference_split_lines(text)
    )
    assert (
        collect_sorted_rows(
            fileranges.read_lines_with_offsets(spark, source, split_bytes).drop(
                "file_no"
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            file_lines(make_corpus_df(spark, files)).select("byte_offset", "line_text")
        )
        == expected
    )
    assert collect_sorted_rows(read_lines(spark, source).select("line_text")) == sorted(
        (line,) for _, line in expected
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS)
def test_token_positions_and_offsets_match_reference(spark, texts):
    files = {f"{i:02}": text for i, text in enumerate(texts)}
    expected = [
        (
            name,
            position,
            name,
            token.group().decode(),
            len(text.encode()[: token.end()].splitlines()),
            token.start(),
        )
        for name, text in files.items()
        for position, token in enumerate(
            re.finditer(rb"[^ \t\n\r\f]+", text.encode()), 1
        )
    ]
    assert collect_sorted_rows(located_tokens(make_corpus_df(spark, files))) == expected


def test_query_command_writes_parquet_and_persists_store(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "out")
    store_path = str(tmp_path / "store")
    assert (
        main(["query", "click_rate", awkward_dir, output_path, "--store", store_path])
        == 1
    )
    assert (
        main(
            [
                "query",
                "attribute_clicks",
                awkward_dir,
                output_path,
                "--store",
                store_path,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output_path).count()
        == spark.read.parquet(f"{store_path}/attribution").count()
        > 0
    )


@pytest.mark.parametrize("name", ["rate_report", "index_report", "offset_listing"])
def test_report_queries_return_sorted_rows(spark, many_tasks, awkward_dir, name):
    rows = discover_queries()[name](spark, awkward_dir).collect()
    assert rows == sorted(rows)
