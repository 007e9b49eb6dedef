"""Tests for the table store and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickdex.sources import filesystem, scratch
from clickdex.sources.store import Table, TableStore, newest, summed
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopping_before_commit
from tests.support.tables import make_df

SCHEMA = "key string, value bigint"
APPENDED = Table("appended", SCHEMA)
REPLACED = Table("replaced", SCHEMA, replaced=True)
UPSERTED = Table("upserted", SCHEMA, ("key",), newest, live="value > 0")
COUNTED = Table("counted", SCHEMA, ("key",), summed, live="value > 0")
TABLES = (APPENDED, REPLACED, UPSERTED, COUNTED)


def write(store, label, rows):
    with store.commit(label) as commit:
        for table in TABLES:
            commit.write(table, make_df(store.spark, rows, SCHEMA))


def read_all_tables(store):
    return {table.name: collect_sorted_rows(store.read(table)) for table in TABLES}


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    write(store, "first", [(None, 1), ("gone", 2), ("kept", 3)])
    write(store, "compaction", [(None, 4), ("gone", -2)])
    return store


def test_each_table_type_merges_its_commits(spark, store):
    assert read_all_tables(store) == {
        "appended": [(None, 1), (None, 4), ("gone", -2), ("gone", 2), ("kept", 3)],
        "replaced": [(None, 4), ("gone", -2)],
        "upserted": [(None, 4), ("kept", 3)],
        "counted": [(None, 5), ("kept", 3)],
    }
    assert collect_sorted_rows(
        store.read(COUNTED, matching=make_df(spark, [(None,), (None,)], "key string"))
    ) == [(None, 5)]


def test_interrupted_commit_leaves_tables_unchanged(store):
    rows_before = read_all_tables(store)
    with stopping_before_commit():
        write(store, "third", [("kept", 100)])
    assert store.labels() == ["first", "compaction"] and store.note_of("third") is None
    assert read_all_tables(store) == rows_before


def test_compaction_preserves_rows_and_history(store):
    rows_before = read_all_tables(store)
    history_before = collect_sorted_rows(store.history(UPSERTED))
    store.compact(*TABLES, beyond=2)
    assert store.superseded(UPSERTED) == []
    store.compact(*TABLES, beyond=1)
    assert len(store.superseded(UPSERTED)) == 2
    assert (read_all_tables(store), collect_sorted_rows(store.history(UPSERTED))) == (
        rows_before,
        history_before,
    )

    write(store, "third", [("kept", 1)])
    assert collect_sorted_rows(store.read(UPSERTED)) == [(None, 4), ("kept", 1)]
    assert collect_sorted_rows(store.read(COUNTED)) == [(None, 5), ("kept", 4)]


def test_second_compaction_preserves_deletes(store):
    store.compact(*TABLES, beyond=1)
    for label, rows in (
        ("third", [("kept", -3)]),
        ("fourth", [("new", 1)]),
        ("fifth", [("new", 1)]),
    ):
        write(store, label, rows)
    rows_before = read_all_tables(store)
    store.compact(*TABLES, beyond=2)
    assert len(store.current(UPSERTED)) == 1
    assert read_all_tables(store) == rows_before and rows_before["counted"] == [
        (None, 5),
        ("new", 2),
    ]


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    large_df = (
        spark.range(1, 400_001, numPartitions=2)
        .select(F.md5(F.col("id").cast("string")), "id")
        .toDF("key", "value")
    )
    with store.commit("large") as commit:
        commit.write(UPSERTED, large_df)
    matched_df = store.read(
        UPSERTED, matching=large_df.filter("value <= 4").select("key")
    )
    assert sorted(row.value for row in matched_df.collect()) == [1, 2, 3, 4]
    scan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 20_000
    )


def test_reopened_store_recovers_notes_and_next_commit_number_from_long_history(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    for i in range(60):
        with store.commit(f"load-{i}", note=f"{i}: a+b/c"):
            pass

    reopened = TableStore(spark, str(tmp_path))
    assert (
        reopened.current(APPENDED),
        reopened.note_of("load-7"),
        reopened.note_of("load-60"),
    ) == ([], "7: a+b/c", None)
    with reopened.commit("last") as commit:
        assert commit.name.startswith("0000000061.")


def test_new_store_is_empty_and_rejects_invalid_labels(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read(UPSERTED).dtypes == [("key", "string"), ("value", "bigint")]
    assert store.read(UPSERTED).isEmpty()
    with pytest.raises(ValueError, match="label"):
        write(store, "../up", [])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_intermediate_results_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    external_df = spark.read.parquet(str(tmp_path / "mine"))
    scratch_df = scratch.materialize(spark.range(3))
    scratch.release(external_df, scratch_df, scratch_df)
    assert [
        filesystem.exists(spark, df.inputFiles()[0]) for df in (external_df, scratch_df)
    ] == [True, False]


def test_cluster_never_falls_back_to_local_scratch_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)
