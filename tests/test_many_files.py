"""Tests for text jobs on inputs with many small files and directories."""

import gzip

import pytest

from clickdex.corpus.archive import TextArchive
from clickdex.sources import codecs, fileranges, inputfiles
from tests.support.compare import collect_sorted_rows
from tests.support.costs import costs
from tests.support.files import write_files


def test_file_listing_avoids_one_task_per_directory(spark, tmp_path):
    source = write_files(tmp_path, {f"{i}/a.txt": str(i) for i in range(100)})
    with costs(spark) as metrics:
        lines_df = fileranges.read_lines_with_file_names(spark, source)
    assert metrics["tasks"] <= 16
    assert collect_sorted_rows(lines_df) == sorted(
        ("a.txt", str(i)) for i in range(100)
    )


def test_many_small_files_are_loaded_in_few_tasks(spark, tmp_path):
    names = [f"{i % 3}/{i}.txt" for i in range(10_500)]
    source = write_files(tmp_path / "in", {name: f"{name}\n" for name in names})
    archive = TextArchive(spark, str(tmp_path / "archive"))
    with costs(spark) as metrics:
        archive.load(source)
    assert metrics["tasks"] <= 8
    assert collect_sorted_rows(archive.lines()) == sorted(
        (f"file:{source}/{name}", 1, ".txt", 0, name, "\n") for name in names
    )


@pytest.mark.parametrize("pattern", ["", "/{a,_b}*"])
def test_archive_is_independent_of_file_listing_strategy(
    spark, tmp_path, monkeypatch, pattern
):
    files = {
        "a/é +%20.txt": "\ufeffone\r\n\rtwo",
        "a/1/2/3/x.gz": gzip.compress(b"three\n"),
        "_b/c:d": "four",
    }
    # a/bad.gz is intentionally corrupt.
    files_without_lines = {
        "a/bad.gz": b"junk",
        "a/.hidden": "x",
        "a/_metadata": "x",
        "a/empty": "",
    }
    source = (
        write_files(tmp_path / "in", files | files_without_lines | {"other/e": "five"})
        + pattern
    )
    spark_archive, task_archive = (
        TextArchive(spark, str(tmp_path / name)) for name in ("spark", "tasks")
    )
    spark_archive.load(source)

    monkeypatch.setattr(inputfiles, "_FEW_FILES", 1)
    monkeypatch.setattr(
        inputfiles, "scan_files", lambda *_: pytest.fail("Spark listed the files")
    )
    task_archive.load(source)
    assert (lines := collect_sorted_rows(task_archive.lines())) == collect_sorted_rows(
        spark_archive.lines()
    ) and len(lines) == (5 if pattern else 6)
    assert (
        quarantined := collect_sorted_rows(task_archive.quarantine())
    ) == collect_sorted_rows(spark_archive.quarantine()) and len(quarantined) == 1

    spark_archive.load(source)
    assert len(spark_archive.store.commits()) == 1


def test_file_suffix_uses_last_path_component(spark):
    suffixes = {
        "x/a.txt.GZ": ".GZ",
        "x.y/a": "",
        "a": "",
        "x/a.": ".",
        "x/.a": ".a",
        "x/a.é\n": ".é\n",
        "x.y/": "",
    }
    paths_df = spark.createDataFrame(list(zip(suffixes)), "path string")
    assert (
        dict(paths_df.select("path", codecs.file_suffix("path")).collect()) == suffixes
    )
