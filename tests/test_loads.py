"""Tests for table loads: reruns, crash recovery and late-arriving data. The malformed lines are synthetic."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickdex.ads import ingest
from clickdex.ads.attribution import resolve_impressions
from clickdex.ads.ledger import RateLedger
from clickdex.ads.sketches import ReachSummaries
from clickdex.cli import main
from clickdex.corpus import stored
from clickdex.corpus.index import build_postings, term_totals
from clickdex.corpus.maintenance import IncrementalIndex
from clickdex.plans import indexing, searching, visitors
from tests.support.compare import assert_same_result, collect_sorted_rows, select
from tests.support.stops import stopping_after_commit, stopping_before_commit
from tests.support.tables import (
    DAY,
    START_MS,
    make_click_line,
    make_corpus_df,
    make_df,
    impression,
    make_log_df,
    make_log_rows,
    millis_to_datetime,
    write_tables,
)

MONDAY = datetime.date(2025, 3, 3)
TUESDAY = datetime.date(2025, 3, 4)


def test_reload_overwrites_affected_days_in_all_tables(spark, tmp_path):
    warehouse = ingest.LogWarehouse(spark, str(tmp_path))
    warehouse.load(
        make_log_df(
            spark,
            [
                (START_MS, impression("1")),
                (START_MS + DAY, "junk"),
                (START_MS + DAY, make_click_line("2")),
            ],
        )
    )
    quarantined_df = warehouse.read(ingest.QUARANTINE).select(
        "log_file", "line_no", "raw_line", "outcome"
    )
    assert collect_sorted_rows(quarantined_df) == [("test.log", 2, "junk", "not_json")]

    repaired_df = make_log_df(spark, [(START_MS + DAY, make_click_line("1"))] * 2)
    for _ in range(2):
        warehouse.load(repaired_df, strict=True)
        assert collect_sorted_rows(warehouse.summary()) == [
            (MONDAY, "impression", 1, 1),
            (TUESDAY, "click", 2, 1),
        ]
    assert collect_sorted_rows(
        resolve_impressions(warehouse.records(), through="ad_id")
    ) == [("1", "r", "a", 2)]
    assert [
        len(warehouse.superseded(table))
        for table in (ingest.IMPRESSIONS, ingest.CLICKS)
    ] == [0, 2]


def test_rejected_or_interrupted_load_commits_nothing(spark, awkward_dir, tmp_path):
    assert main(["ingest", awkward_dir, str(tmp_path), "--strict"]) == 1
    warehouse = ingest.LogWarehouse(spark, str(tmp_path))
    with pytest.raises(ingest.MalformedLogError, match="test.log, line 2: no_id"):
        warehouse.load(make_log_df(spark, [make_click_line("1"), "{}"]), strict=True)
    with stopping_before_commit():
        warehouse.load(make_log_df(spark, [make_click_line("1")]))
    assert warehouse.summary().isEmpty()


def test_weekly_merge_resumes_and_reattributes_clicks_to_late_impression(
    spark, tmp_path
):
    log_df = make_log_df(
        spark,
        [
            (START_MS - 1, make_click_line("1")),
            (START_MS, impression("1")),
            (START_MS + 7 * DAY, impression("1", "q")),
        ],
    )
    ledger = RateLedger(spark, str(tmp_path))
    with stopping_after_commit():
        ledger.merge_weeks(log_df)
    with stopping_before_commit():
        ledger.merge_weeks(log_df)
    assert collect_sorted_rows(ledger.rates()) == [("", "", 1, 0, 1.0)]

    for _ in range(2):
        ledger.merge_weeks(log_df)
        assert ledger.store.labels() == ["2025-02-24", "2025-03-03", "2025-03-10"]
    assert collect_sorted_rows(ledger.rates()) == [("r", "a", 1, 0, 1.0)]
    assert collect_sorted_rows(ledger.impressions()) == [("1", "r", "a", 1, True)]
    assert collect_sorted_rows(ledger.rate_changes()) == [
        ("", "", 0, 0, 0.0, "2025-03-03"),
        ("", "", 1, 0, 1.0, "2025-02-24"),
        ("r", "a", 1, 0, 1.0, "2025-03-03"),
    ]


def test_weekly_merge_accepts_appended_lines_and_rejects_modified_week(spark, tmp_path):
    ledger = RateLedger(spark, str(tmp_path))
    initial_lines = [(START_MS + 1, impression("1")), (START_MS + 1, impression("2"))]
    extended_lines = [*initial_lines, (START_MS + DAY, make_click_line("1"))]
    for lines in (initial_lines, extended_lines, extended_lines):
        ledger.merge_weeks(make_log_df(spark, lines))
    with pytest.raises(ValueError, match="2025-03-03"):
        ledger.merge_weeks(
            make_log_df(spark, [*extended_lines, (START_MS, make_click_line("2"))])
        )
    assert collect_sorted_rows(ledger.rate_changes()) == [
        ("r", "a", 1, 1, 0.5, "2025-03-03")
    ]
    assert len(ledger.store.commits()) == 2


def test_reach_merges_new_data_and_rejects_conflicting_batch(spark, tmp_path):
    lines = [impression(user_id, ts=START_MS, userId=user_id) for user_id in "abc"]
    for count in (1, 3):
        data_dir = write_tables(
            tmp_path / str(count), impression_log=make_log_rows(lines[:count])
        )
        assert collect_sorted_rows(
            visitors.approx_ad_reach(spark, data_dir, str(tmp_path))
        ) == [("a", MONDAY, count, count)]

    def make_impression_df(user_id):
        return make_df(
            spark,
            [("x", "a", START_MS, user_id)],
            "impression_id string, ad_id string, ts bigint, user_id string",
        )

    summaries = ReachSummaries(spark, str(tmp_path))
    summaries.add(make_impression_df("d"), "today")
    summaries.add(make_impression_df("d"), "today")
    with pytest.raises(ValueError, match="today"):
        summaries.add(make_impression_df("e"), "today")
    assert collect_sorted_rows(summaries.week_reach()) == [("a", MONDAY, 4, 4)]


def test_term_lookup_reads_one_bucket_of_latest_committed_build(spark, tmp_path):
    index_store = stored.IndexStore(spark, str(tmp_path))
    postings_df = build_postings(
        make_corpus_df(
            spark, {"a": "cat cat " + " ".join(map(str, range(50))), "b": "cat"}
        )
    )
    index_store.write_by_term(stored.POSTINGS, postings_df)
    index_store.write_by_term(stored.POSTINGS, postings_df)
    with stopping_before_commit():
        index_store.write_by_term(stored.POSTINGS, postings_df.limit(1))

    assert collect_sorted_rows(
        index_store.read(stored.POSTINGS)
    ) == collect_sorted_rows(postings_df)
    assert collect_sorted_rows(index_store.fetch("cat")) == [
        ("cat", "a", 2),
        ("cat", "b", 1),
    ]
    plan = index_store.fetch("cat")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(term_bucket" in plan
    assert "EqualTo(term,cat)" in plan


def test_searches_return_same_results_from_stored_index(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        searching.boolean_search(spark, awkward_dir, str(tmp_path))
    for build_index in (indexing.term_document_index, indexing.positional_index):
        build_index(spark, awkward_dir, str(tmp_path))
    for search in (
        searching.boolean_search,
        searching.proximity_search,
        searching.ranked_search,
    ):
        assert_same_result(
            search(spark, awkward_dir, str(tmp_path)), search(spark, awkward_dir)
        )


def test_incremental_index_matches_full_rebuild(spark, tmp_path):
    def make_changes_df(*rows):
        return make_df(
            spark,
            [(*row, millis_to_datetime(START_MS)) for row in rows],
            "corpus_changes",
        )

    index = IncrementalIndex(spark, str(tmp_path))
    index.build(
        make_corpus_df(spark, {"x/n": "cat dog", "y/n": "cat", "old": "bye"}),
        with_dictionary=True,
    )
    changes_df = make_changes_df(
        (5, "old", "delete", None),
        (3, "x/n", "put", "cat cat"),
        (4, "new", "put", "dog"),
    )
    with stopping_before_commit():
        index.apply(changes_df)
    changed_postings = collect_sorted_rows(index.apply(changes_df))
    assert changed_postings == [
        ("bye", "old", 1, 0),
        ("cat", "n", 2, 3),
        ("dog", "n", 1, 0),
        ("dog", "new", 0, 1),
    ]
    assert index.apply(
        changes_df.union(make_changes_df((2, "old", "put", "stale")))
    ).isEmpty()

    rebuilt_df = build_postings(
        make_corpus_df(spark, {"x/n": "cat cat", "y/n": "cat", "new": "dog"})
    )
    assert collect_sorted_rows(index.postings()) == collect_sorted_rows(rebuilt_df)
    assert collect_sorted_rows(index.dictionary()) == collect_sorted_rows(
        term_totals(rebuilt_df)
    )


def test_shards_are_balanced_sorted_and_complete(spark, many_tasks, data_dir, tmp_path):
    routing = collect_sorted_rows(
        indexing.balanced_index_shards(spark, data_dir, str(tmp_path))
    )
    postings = select(data_dir, "SELECT * FROM postings")
    weights = dict(select(data_dir, "SELECT term, docs FROM vocabulary"))
    assert [row[0] for row in routing] == list(range(1, len(routing) + 1))
    assert 1 < len(routing) <= 16

    written_rows = []
    for shard_no, first_term, last_term, term_count, weight in routing:
        part_files = sorted(Path(tmp_path).glob(f"shards/*/shard_no={shard_no}/part-*"))
        rows = [
            tuple(row.values())
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        terms = {row[0] for row in rows}
        assert (min(terms), max(terms), len(terms), len(rows)) == (
            first_term,
            last_term,
            term_count,
            weight,
        )
        assert weight == sum(weights[term] for term in terms)
        assert weight <= len(postings) / 16 + max(weights[term] for term in terms)
        written_rows += rows
    assert written_rows == postings
