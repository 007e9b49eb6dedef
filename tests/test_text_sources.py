"""Tests for reading and archiving text files across compression codecs and file systems."""

import bz2
import gzip
import itertools
import os
import random
import re
import uuid
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickdex.cli import main
from clickdex.corpus import reports
from clickdex.corpus.archive import TextArchive
from clickdex.operators.ordering import sort_stored_table
from clickdex.session import default_setting
from clickdex.sources import direct, fileranges, inputfiles, longlines
from clickdex.sources.scratch import materialize
from tests.support.compare import collect_sorted_rows
from tests.support.files import read_report_text, write_files
from tests.support.stops import stopping_after_commit, stopping_before_commit

SUFFIXES = {
    "none": ".txt",
    "gzip": ".gz",
    "bzip2": ".bz2",
    "deflate": ".deflate",
    "snappy": ".snappy",
    "lz4": ".lz4",
}

# The long line makes Hadoop write one block as several chunks, and the short lines fill several blocks.
TEXT = (
    "é one\r\n\rtwo\t\n"
    + "ab" * 400_000
    + "\n"
    + "".join(f"w{number % 7}{' ' * 90}\n" for number in range(4000))
)


@pytest.fixture(scope="module")
def written_by_spark(spark, tmp_path_factory):
    """Write ``TEXT`` with each codec using Spark's text sink and return the file contents keyed by suffix."""
    output_dir = tmp_path_factory.mktemp("formats")
    lines = pa.table({"value": TEXT.split("\n")[:-1]})
    for codec in SUFFIXES:
        spark.createDataFrame(lines).coalesce(1).write.text(
            str(output_dir / codec), compression=codec
        )
    return {
        suffix: next((output_dir / codec).glob("part-*")).read_bytes()
        for codec, suffix in SUFFIXES.items()
    }


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a ViewFS URI for ``tmp_path``, using a mount table defined only in the session config."""
    mount_table = f"t{uuid.uuid4().hex}"
    spark.conf.set(
        config_key := f"fs.viewfs.mounttable.{mount_table}.link./data",
        tmp_path.as_uri(),
    )
    yield f"viewfs://{mount_table}/data"
    spark.conf.unset(config_key)


@pytest.fixture(params=["reached directly", "reached by Hadoop alone"])
def any_storage(request, monkeypatch):
    if request.param != "reached directly":
        for module in (inputfiles, longlines):
            monkeypatch.setattr(module, "direct_folder", lambda *_: None)


def expected_line_rows(name, text):
    lines = text.encode().splitlines(keepends=True)
    for line_number, (line, offset) in enumerate(
        zip(lines, itertools.accumulate(map(len, lines), initial=0)), 1
    ):
        body = line.rstrip(b"\r\n")
        yield name, line_number, os.path.splitext(name)[1], offset, body.decode(), line[
            len(body) :
        ].decode() or None


def collect_with_basenames(df):
    return collect_sorted_rows(
        df.withColumn("file_path", F.substring_index("file_path", "/", -1))
    )


def bytes_read_from_local_files(spark):
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def test_index_and_offset_reports_read_all_codecs_on_viewfs(
    spark, tmp_path, written_by_spark, mounted, any_storage
):
    files = {f"f{suffix}": data for suffix, data in written_by_spark.items()}
    files |= {"f.ZST": pa.compress(TEXT.encode(), "zstd", asbytes=True)}
    write_files(tmp_path / "in", files | {"_no.snappy": b"x"})
    for command in ("index", "offsets"):
        assert main([command, f"{mounted}/i[n]", f"{mounted}/{command}"]) == 0

    terms = sorted(set(TEXT.split()), key=str.encode)
    postings = (
        "".join(f"{name} " * TEXT.split().count(term) for name in sorted(files))
        for term in terms
    )
    assert read_report_text(tmp_path / "index") == "".join(
        f"{term}\t{names}\n" for term, names in zip(terms, postings)
    )
    expected = "".join(
        f"{line[3]}\t{line[4]}\n" * len(files) for line in expected_line_rows("", TEXT)
    )
    assert read_report_text(tmp_path / "offsets") == expected


def test_regular_files_are_read_without_python_and_unusual_paths_are_read_once(
    spark, tmp_path
):
    source = write_files(
        tmp_path, {"a.txt": "a", "_day=1/b.txt": "b", "x:y/c.txt": "c"}
    )
    lines_df = fileranges.read_lines_with_file_names(spark, source)
    assert not re.search(
        "Python|MapIn", lines_df._jdf.queryExecution().executedPlan().toString()
    )

    write_files(
        tmp_path, {"1/2/3/4/.deep/d.gz": gzip.compress(b"d"), "_day=1/e:f": "e"}
    )
    for path, expected in (
        (source, "abcde"),
        (f"{source}/*", "abcde"),
        (f"{source}/_day=1/e:f", "e"),
    ):
        assert collect_sorted_rows(
            fileranges.read_lines_with_file_names(spark, path).select("line_text")
        ) == list(zip(expected))


def test_offset_report_reads_each_file_once(spark, tmp_path):
    # Empty gzip members increase the file size without adding lines, making all other reads negligible.
    data = gzip.compress(b"a\nb\n") + gzip.compress(b"") * 50_000
    source = write_files(tmp_path / "in", {f"{index}.gz": data for index in range(4)})
    fileranges.read_lines_with_offsets(spark, source)
    bytes_before = bytes_read_from_local_files(spark)
    reports.write_offset_report(spark, source, str(tmp_path / "out"))
    assert (bytes_read_from_local_files(spark) - bytes_before) / (
        4 * len(data)
    ) == pytest.approx(1, abs=0.1)


def test_archive_avoids_whole_file_reads_of_large_or_already_loaded_files(
    spark, tmp_path, any_storage
):
    archive = TextArchive(spark, str(tmp_path / "archive"))
    with default_setting(spark, "spark.sql.sources.binaryFile.maxLength", 1000):
        archive.load(
            write_files(tmp_path / "in", {"large": "line\n" * 600, "small": "a"}),
            split_bytes=1000,
        )
        archive.load(write_files(tmp_path / "in", {"new": "b"}))
    assert archive.lines().count() == 602


def test_sort_stored_table_splits_hot_key_across_partitions(spark, many_tasks):
    skewed_df = materialize(
        spark.range(30_000).selectExpr(
            "if(id % 2 = 0, 7, id % 999) AS key", "id AS file"
        )
    )
    sorted_rows = (
        sort_stored_table(skewed_df, "key", "file")
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert [key for key, _ in sorted_rows] == [
        key for key, _ in collect_sorted_rows(skewed_df)
    ]
    assert len({partition_id for key, partition_id in sorted_rows if key == 7}) > 2


@pytest.mark.parametrize("split_bytes", [1000, fileranges.SPLIT_BYTES])
def test_archive_round_trips_all_valid_files(
    spark, tmp_path, written_by_spark, mounted, any_storage, split_bytes
):
    rng = random.Random(1)
    texts = {f"f{suffix}": TEXT for suffix in written_by_spark if suffix != ".txt"}
    for index, (bom, ending) in enumerate(
        itertools.product(["", "\ufeff"], ["x", "\n", "\r", "\r\n"])
    ):
        texts[f"{index}.txt"] = bom + "".join(rng.choices("é \n\n\r", k=5000)) + ending
    files = texts | {
        f"f{suffix}": data
        for suffix, data in written_by_spark.items()
        if suffix != ".txt"
    }
    # These files are deliberately corrupt; the truncated ones fail only after many valid lines.
    corrupt_files = {
        f"cut{suffix}": data[:-5]
        for suffix, data in written_by_spark.items()
        if suffix != ".txt"
    }
    corrupt_files |= {
        f"junk{suffix}": b"\0\0\0\x09\0\0\0\x04junk"
        for suffix in written_by_spark
        if suffix != ".txt"
    }
    write_files(
        tmp_path / "in",
        files
        | corrupt_files
        | {".hidden": "x", "empty": "", "nothing.bz2": bz2.compress(b"")},
    )

    archive = TextArchive(spark, f"{mounted}/archive")
    archive.load(f"{mounted}/in", split_bytes)
    assert collect_with_basenames(archive.lines()) == sorted(
        line for name, text in texts.items() for line in expected_line_rows(name, text)
    )
    assert [
        name for name, reason in collect_with_basenames(archive.quarantine()) if reason
    ] == sorted(corrupt_files)


def test_interrupted_repeated_and_incremental_loads_do_not_duplicate_files(
    spark, tmp_path, capsys
):
    source = write_files(
        tmp_path / "in", {"x/a.txt": "a\n", "_y/a.txt": "b", "mended.gz": b"junk"}
    )
    archive = TextArchive(spark, archive_path := str(tmp_path / "archive"))
    with stopping_before_commit():
        archive.load(source)
    assert archive.lines().isEmpty() and archive.quarantine().isEmpty()
    with stopping_after_commit():
        archive.load(source)
    assert (
        main(["archive", source, archive_path]) == 0
        and "quarantine: 1" in capsys.readouterr().err
    )
    assert len(archive.store.commits()) == 1

    changes = {
        "x/a.txt": "c\nd",
        "mended.gz": gzip.compress(b"e"),
        "f.deflate": zlib.compress(b"f"),
    }
    archive.load(write_files(tmp_path / "in", changes))
    assert (
        collect_sorted_rows(archive.lines().select("line_text")) == list(zip("bcdef"))
        and archive.quarantine().isEmpty()
    )


def test_missing_and_corrupt_input_is_reported(spark, tmp_path, capsys):
    assert (
        main(["archive", str(tmp_path / "missing" / "*"), str(tmp_path / "archive")])
        == 1
    )
    assert (
        main(
            [
                "offsets",
                write_files(tmp_path / "in", {"bad.lz4": b"junk!"}),
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert (
        "bad.lz4: Truncated" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_s3_filesystem_uses_session_config_with_bucket_overrides(spark):
    # These are dummy credentials.
    settings = {
        "access.key": "all",
        "bucket.b.access.key": "own",
        "secret.key": "s",
        "endpoint.region": "eu-west-1",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    filesystem, location = direct._open_filesystem(session, "s3a", "b", "/texts")
    assert (
        location,
        filesystem.region,
        filesystem.__reduce__()[1][0]["access_key"],
    ) == ("b/texts", "eu-west-1", "own")
