"""Tests for streaming jobs across crashes and restarts. All users, IP addresses and malformed lines are synthetic."""

import datetime
import functools
import itertools
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clickdex.cli import main
from clickdex.sources.store import TableStore
from clickdex.sources.tables import stream_table
from clickdex.streaming import clicks, rates, texts, traffic
from tests.support.compare import collect_sorted_rows
from tests.support.stops import stopping_after_commit, stopping_before_commit
from tests.support.tables import (
    DAY,
    HOUR,
    MINUTE,
    START_MS,
    make_arrow_table,
    make_click_line,
    make_corpus_df,
    impression,
    make_log_rows,
    millis_to_datetime,
)

pytestmark = pytest.mark.usefixtures("two_state_partitions")

WATERMARK_FLUSH_LINES = [(START_MS + 50 * DAY, ""), (START_MS + 51 * DAY, "")]


class LandingDir:
    """A landing directory that serves as the streaming source for one table."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = stream_table(spark, str(folder), table)

    def deliver(self, rows):
        rows = make_log_rows(rows) if self.table.endswith("_log") else rows
        pq.write_table(
            make_arrow_table(rows, self.table),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table="impression_log": LandingDir(spark, tmp_path / table, table)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture(autouse=True)
def eager_compaction(monkeypatch):
    monkeypatch.setattr(
        TableStore, "compact", functools.partialmethod(TableStore.compact, beyond=1)
    )


def run_job(job, *sources):
    query = job.start(*(source.stream for source in sources))
    query.awaitTermination()
    return query


def feed_batches_with_crashes(
    job, source, first_batch, second_batch, *remaining_batches
):
    """Process batches one at a time, simulating crashes before and after the second batch commits."""
    source.deliver(first_batch)
    run_job(job, source)
    source.deliver(second_batch)
    for simulate_crash in (stopping_before_commit, stopping_after_commit):
        with simulate_crash():
            run_job(job, source)
    query = run_job(job, source)
    for batch in remaining_batches:
        source.deliver(batch)
        query = run_job(job, source)
    return query


def count_state_rows(query):
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_late_impressions_update_click_rates(spark, inbox, path):
    job = rates.LiveRates(spark, path)
    feed_batches_with_crashes(
        job,
        inbox(),
        [make_click_line("1"), impression("2")],
        [impression("1", "q"), make_click_line("1")],
        [impression("1"), make_click_line("1")],
    )
    assert collect_sorted_rows(job.result()) == [("r", "a", 3, 1, 0.75)]


def test_click_rates_match_reference_after_each_batch(spark, inbox, path):
    """Cover all four-batch histories in which each batch has a click (None), impressions, both or neither for an ID."""
    event_options = [(), (None,), ("p",), ("q", "q"), ("p", "r", None), ("s",)]
    histories = {
        str(i): history
        for i, history in enumerate(itertools.product(event_options, repeat=4))
    }
    job = rates.LiveRates(spark, path)
    source = inbox()
    for batch_id in range(4):
        batch_events = (
            (impression_id, referrer)
            for impression_id, history in histories.items()
            for referrer in history[batch_id]
        )
        source.deliver(
            [
                (
                    impression(impression_id, referrer + impression_id)
                    if referrer
                    else make_click_line(impression_id)
                )
                for impression_id, referrer in batch_events
            ]
        )
        if batch_id == 2:
            with stopping_before_commit():
                run_job(job, source)
        run_job(job, source)
        click_counts, unclicked_counts = Counter(), Counter()
        for impression_id, history in histories.items():
            if seen_events := sum(history[: batch_id + 1], ()):
                key = max(
                    (
                        (referrer + impression_id, "a")
                        for referrer in seen_events
                        if referrer
                    ),
                    default=("", ""),
                )
                click_counts[key] += seen_events.count(None)
                unclicked_counts[key] += None not in seen_events
        expected = [
            (*key, click_counts[key], unclicked_counts[key]) for key in click_counts
        ]
        assert sorted(collect_sorted_rows(job.result().drop("rate"))) == sorted(
            expected
        )


def test_click_rates_update_state_only_for_ids_in_batch(
    spark, inbox, path, monkeypatch
):
    job = rates.LiveRates(spark, path)
    source = inbox()
    source.deliver([impression(str(i)) for i in range(5000)])
    run_job(job, source)

    tables_read = set()
    original_parts = job.store.parts
    monkeypatch.setattr(job.store, "compact", lambda *tables: None)
    monkeypatch.setattr(
        job.store,
        "parts",
        lambda table, keys: tables_read.add(table.name) or original_parts(table, keys),
    )
    source.deliver(
        [
            *(make_click_line(str(i)) for i in range(300)),
            *[make_click_line("0")] * 700,
            impression("1", "s"),
        ]
    )
    state_metrics = run_job(job, source).lastProgress["stateOperators"][0]

    assert (state_metrics["numRowsUpdated"], state_metrics["numRowsTotal"]) == (
        300,
        5000,
    )
    assert any(name.startswith("rocksdb") for name in state_metrics["customMetrics"])
    assert tables_read == {"rates"}
    assert collect_sorted_rows(job.result().drop("rate")) == [
        ("r", "a", 999, 4700),
        ("s", "a", 1, 0),
    ]


def test_deduplicates_redelivery_after_two_hours_then_evicts_state(spark, inbox, path):
    job = traffic.EventDeduplicator(spark, path)
    future_event = (START_MS + HOUR, make_click_line("ahead", ts=START_MS + 2 * HOUR))
    delayed_events = [
        (START_MS + HOUR, "9\t" + make_click_line("1", ts=START_MS, ip="x")),
        (START_MS + HOUR, make_click_line("2", ts=START_MS)),
    ]
    too_late_event = (START_MS + HOUR + 1, make_click_line("3", ts=START_MS))
    query = feed_batches_with_crashes(
        job,
        inbox(),
        [(START_MS - HOUR, make_click_line("1", ts=START_MS)), future_event],
        [*delayed_events, too_late_event],
        WATERMARK_FLUSH_LINES,
    )
    assert collect_sorted_rows(job.result().select("impression_id")) == [
        ("1",),
        ("2",),
        ("ahead",),
    ]
    assert count_state_rows(query) == 0


def test_events_from_lagging_source_are_not_dropped_as_late(spark, inbox, path):
    job = traffic.EventDeduplicator(spark, path)
    fast_source = inbox()
    slow_source = inbox("click_log")
    fast_source.deliver([(START_MS + 9 * DAY, impression("1", ts=START_MS + 9 * DAY))])
    for minute in range(2):
        slow_source.deliver(
            [
                (
                    START_MS + minute * MINUTE,
                    make_click_line("1", ts=START_MS + minute * MINUTE),
                )
            ]
        )
        run_job(job, fast_source, slow_source)
    assert job.result().count() == 3


def test_every_line_is_counted_or_quarantined(spark, inbox, path):
    job = traffic.HourlyTraffic(spark, path)
    invalid_lines = [
        "junk",
        make_click_line("1"),
        make_click_line("1", ts=0),
        make_click_line("1", ts=START_MS + DAY),
    ]
    first_batch = [impression("1", ts=START_MS), make_click_line("1", ts=START_MS - 1)]
    feed_batches_with_crashes(
        job,
        inbox(),
        first_batch,
        [make_click_line("1", adId="a", ts=START_MS + 1), *invalid_lines],
    )
    midnight = datetime.datetime(2025, 3, 3)
    assert collect_sorted_rows(job.result()) == [
        (midnight - datetime.timedelta(hours=1), None, 0, 1),
        (midnight, "a", 1, 1),
    ]
    reasons = ["malformed", "untimed", "late", "future"]
    assert collect_sorted_rows(job.set_aside().select("raw_line", "reason")) == sorted(
        zip(invalid_lines, reasons)
    )


def test_frequency_cap_violations_use_event_time(spark, inbox, path):
    def make_impressions(*exposures):
        return [
            impression(impression_id, ts=START_MS + offset_ms, userId="u")
            for impression_id, offset_ms in exposures
        ]

    job = traffic.FrequencyCaps(spark, path)
    feed_batches_with_crashes(
        job,
        inbox(),
        make_impressions(("a", 10), ("b", 20), ("b", 21), ("c", 50), ("yesterday", -1)),
        make_impressions(("d", 40)),
        make_impressions(("e", 20)),
        make_impressions(("c", 5)),
    )
    assert collect_sorted_rows(job.result()) == [
        ("u", "a", datetime.date(2025, 3, 3), 5, START_MS + 20)
    ]


def test_detects_cap_violation_after_compaction_with_nine_day_source_lag(
    spark, inbox, path
):
    job = traffic.FrequencyCaps(spark, path)
    fast_source = inbox()
    slow_source = inbox("click_log")
    slow_source.deliver(
        [impression(impression_id, ts=START_MS, userId="u") for impression_id in "abc"]
    )
    run_job(job, fast_source, slow_source)
    fast_source.deliver(
        [(START_MS + 9 * DAY, impression("x", ts=START_MS + 9 * DAY, userId="v"))]
    )
    run_job(job, fast_source, slow_source)
    assert job.store.superseded(job.EXPOSURES)
    slow_source.deliver([impression("d", ts=START_MS + 1, userId="u")])
    run_job(job, fast_source, slow_source)
    assert collect_sorted_rows(job.result()) == [
        ("u", "a", datetime.date(2025, 3, 3), 4, START_MS + 1)
    ]


def test_stream_command_final_run_flushes_open_impressions(spark, inbox, path):
    source = inbox()
    source.deliver(
        [
            impression("1", ts=START_MS),
            *(make_click_line("1", ts=START_MS + offset_ms) for offset_ms in range(6)),
        ]
    )
    command = ["stream", "attribution", path, str(source.folder)]
    assert [
        main([*command, "--final"]),
        main([*command, "--final"]),
        main(command),
    ] == [0, 0, 1]
    source.deliver([impression("2", ts=START_MS)])
    assert main([*command, "--final"]) == 1
    assert collect_sorted_rows(clicks.LiveAttribution(spark, path).result()) == [
        ("1", START_MS, "r", "a", 6, START_MS)
    ]


def test_finish_flushes_open_session_exactly_once_despite_crashes(spark, inbox, path):
    job = clicks.ClickFloodDetector(spark, path)
    source = inbox()
    idle_source = inbox("click_log")
    source.deliver(
        [
            make_click_line("1", ts=START_MS + offset_ms, ip="x")
            for offset_ms in range(6)
        ]
    )
    run_job(job, source, idle_source)
    for simulate_crash in (
        stopping_after_commit,
        stopping_after_commit,
        stopping_before_commit,
        stopping_after_commit,
    ):
        with simulate_crash():
            job.finish(source.stream, idle_source.stream)
    job.finish(source.stream, idle_source.stream)
    assert collect_sorted_rows(job.result()) == [("x", START_MS, START_MS + 5, 6, 0)]


def test_attributes_clicks_within_thirty_minutes_of_impression(spark, inbox, path):
    impression_ts = START_MS + 29 * MINUTE
    window_end = impression_ts + 30 * MINUTE
    job = clicks.LiveAttribution(spark, path)
    query = feed_batches_with_crashes(
        job,
        inbox(),
        [
            (impression_ts, make_click_line("1", ts=impression_ts - 1)),
            (impression_ts, make_click_line("1", ts=impression_ts + 2 * MINUTE)),
        ],
        [
            (impression_ts + HOUR, impression(impression_id, ts=impression_ts))
            for impression_id in "112"
        ]
        + [(window_end + HOUR, make_click_line("x", ts=window_end + 2 * HOUR))],
        [
            (window_end + HOUR, make_click_line("1", ts=ts))
            for ts in (window_end, window_end, window_end + 1)
        ]
        + WATERMARK_FLUSH_LINES,
    )
    assert collect_sorted_rows(job.result()) == [
        ("1", impression_ts, "r", "a", 3, impression_ts + 2 * MINUTE),
        ("2", impression_ts, "r", "a", 0, None),
    ]
    assert count_state_rows(query) <= 2


def test_closed_impressions_are_appended_exactly_once_despite_crashes(
    spark, inbox, path
):
    job = clicks.LiveAttribution(spark, path)
    source = inbox()
    source.deliver([impression("1", ts=START_MS), *WATERMARK_FLUSH_LINES])
    with stopping_after_commit():
        run_job(job, source)
    for simulate_crash in (stopping_before_commit, stopping_after_commit):
        with simulate_crash():
            run_job(job, source)
    run_job(job, source)
    assert collect_sorted_rows(job.result()) == [("1", START_MS, "r", "a", 0, None)]


def test_late_click_merges_sessions_and_long_session_stays_open(spark, inbox, path):
    def make_clicks(ip, minutes, lag=0):
        timestamps = [START_MS + minute * MINUTE for minute in minutes]
        return [
            (
                ts + lag,
                make_click_line(
                    "1", ts=ts, ip=ip, userId=["u", "v", None][ts // MINUTE % 3]
                ),
            )
            for ts in timestamps
        ]

    job = clicks.ClickFloodDetector(spark, path)
    source = inbox()
    feed_batches_with_crashes(
        job,
        source,
        make_clicks("joined", [0, 1, 3, 4]) + make_clicks("short", [0, 1, 2, 3, 5]),
        make_clicks("joined", [2], lag=HOUR) + make_clicks("long", range(10, 400)),
    )
    assert collect_sorted_rows(job.result()) == [
        ("joined", START_MS, START_MS + 4 * MINUTE, 5, 2)
    ]
    source.deliver(make_clicks("long", [400, 400]) + WATERMARK_FLUSH_LINES)
    run_job(job, source)
    assert collect_sorted_rows(job.result())[1:] == [
        ("long", START_MS + 10 * MINUTE, START_MS + 400 * MINUTE, 392, 2)
    ]


def test_files_with_same_basename_are_merged_across_batches(spark, inbox, path):
    job = texts.GrowingIndex(spark, path)
    feed_batches_with_crashes(
        job,
        inbox("corpus_files"),
        [("x/n", "cat cat"), ("x/_n", "cat")],
        [("y/n", "cat dog")],
        [("z/n", None)],
    )
    assert collect_sorted_rows(job.result()) == [("cat", "n", 3, 2), ("dog", "n", 1, 1)]


def test_stream_command_processes_all_available_files(spark, inbox, path):
    source = inbox("corpus_files")
    source.deliver([("a", "cat")])
    source.deliver([("b", "cat")])
    assert (
        main(["stream", "index", path, str(source.folder), "--files-per-batch", "1"])
        == 0
    )
    job = texts.GrowingIndex(spark, path)
    assert {"batch-0", "batch-1"} <= set(job.store.labels())
    assert collect_sorted_rows(job.result()) == [("cat", "a", 1, 1), ("cat", "b", 1, 1)]


def test_restart_fails_when_tables_exist_without_checkpoint(spark, inbox, path):
    job = texts.GrowingIndex(spark, path)
    job.process(make_corpus_df(spark, {"a": "cat"}), "batch-0")
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        run_job(job, inbox("corpus_files"))


def test_stale_update_does_not_restore_deleted_file(spark, inbox, path):
    def make_changes(*rows):
        return [(*row, millis_to_datetime(START_MS)) for row in rows]

    job = texts.LiveDictionary(spark, path)
    job.seed(make_corpus_df(spark, {"a": "cat gone", "b": "cat"}))
    feed_batches_with_crashes(
        job,
        inbox("corpus_changes"),
        make_changes((9, "a", "delete", None)),
        make_changes((4, "a", "put", "stale"), (5, "b", "put", "cat cat")),
        make_changes((5, "b", "put", "cat cat"), (6, "x/b", "put", "cat new")),
    )
    assert collect_sorted_rows(job.result()) == [("cat", 3, 1), ("new", 1, 1)]


def test_out_of_order_lines_are_buffered_until_missing_lines_arrive(spark, inbox, path):
    job = texts.LineSequencer(spark, path)
    first_line = ("f", 1, "é", "\r\n")
    third_line = ("f", 3, "", None)
    feed_batches_with_crashes(
        job,
        inbox("text_lines"),
        [
            ("f", 0, "ignored", "\n"),
            third_line,
            ("f", 6, "stuck", "\n"),
            ("g", 2, "stuck", "\n"),
        ],
        [first_line, first_line, third_line],
        [first_line, ("f", 2, "b", "\n")],
        [third_line, ("f", 4, "d", "\n")],
    )
    assert collect_sorted_rows(job.result()) == [
        ("f", 1, 0, "é"),
        ("f", 2, 4, "b"),
        ("f", 3, 6, ""),
        ("f", 4, 6, "d"),
    ]
    assert collect_sorted_rows(job.waiting().select("file_path", "line_no")) == [
        ("f", 6),
        ("g", 2),
    ]
