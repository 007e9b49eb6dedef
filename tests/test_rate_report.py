"""End-to-end tests for the click-rate job. The malformed lines are synthetic."""

import gzip

import pytest

from clickdex.ads import report
from clickdex.ads.attribution import (
    union_as_records,
    attribute_clicks,
    load_attribution,
    save_attribution,
)
from clickdex.ads.records import parse_lines
from clickdex.cli import main
from clickdex.sources import textfiles
from clickdex.sources.store import TableStore
from tests.support.compare import collect_sorted_rows
from tests.support.files import read_report_text, write_files
from tests.support.stops import SimulatedCrash, stopping_before_commit
from tests.support.tables import make_click_line, make_df, impression, make_log_df

IMPRESSIONS = [
    impression("i1", "a.example", "ad1"),
    impression("i2", "a.example", "ad1"),
    "17\t" + impression("i3", "a.example", "ad10", ip="192.0.2.1"),
    impression("i4", "b.example", "ad1"),
    impression("i5", "b.example", "ad1"),
    impression("i5", "b.example", "ad1"),
]
CLICKS = [
    make_click_line("i1"),
    make_click_line("i4"),
    make_click_line("i4"),
    "18\t" + make_click_line("i4", adId="other"),
    make_click_line("i9"),
]
REPORT = (
    "[, ]\t1.0\n[a.example, ad10]\t0.0\n[a.example, ad1]\t0.5\n[b.example, ad1]\t0.75\n"
)


@pytest.fixture
def logs(tmp_path):
    impression_files = {
        "a.log": "\r\n".join(IMPRESSIONS[:3]),
        "day=2/b.log": "\n".join(IMPRESSIONS[3:]) + "\n",
    }
    hidden_files = {
        "_SUCCESS": "referrer",
        ".a.log.swp": "referrer",
        "_x=1": "referrer",
        "_metadata": "referrer",
    }
    click_files = {"c.log.gz": gzip.compress("\n".join(CLICKS).encode())}
    return write_files(
        tmp_path / "shown", impression_files | hidden_files
    ), write_files(tmp_path / "clicked", click_files)


def test_report_is_exact_regardless_of_input_order(spark, many_tasks, logs, tmp_path):
    assert main(["click-rate", *logs, str(tmp_path / "one")]) == 0
    assert main(["click-rate", *reversed(logs), str(tmp_path / "two")]) == 0
    assert (
        read_report_text(tmp_path / "one")
        == read_report_text(tmp_path / "two")
        == REPORT
    )


def test_failures_are_reported_and_leave_output_unchanged(
    spark, logs, tmp_path, capsys
):
    existing_dir = write_files(tmp_path / "taken", {"part-0": "mine"})
    assert main(["click-rate", *logs, existing_dir]) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_report_text(tmp_path / "taken") == "mine"

    assert (
        main(["click-rate", logs[0], str(tmp_path / "missing"), str(tmp_path / "out")])
        == 1
    )
    malformed_dir = write_files(tmp_path / "junk", {"a.log": "junk"})
    assert (
        main(
            [
                "click-rate",
                logs[0],
                malformed_dir,
                str(tmp_path / "out"),
                "--on-malformed",
                "fail",
            ]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_report_resumes_only_from_committed_attribution_of_same_logs(
    spark, logs, tmp_path, monkeypatch
):
    attribution_dir = str(tmp_path / "saved")

    def run_report(output_name):
        report.write_rate_report(
            spark, *logs, str(tmp_path / output_name), attribution_dir
        )

    def simulate_crash(*args):
        raise SimulatedCrash

    with stopping_before_commit():
        run_report("out")
    with pytest.raises(FileNotFoundError):
        load_attribution(spark, attribution_dir)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(textfiles.filesystem, "publish", simulate_crash)
        run_report("out")
    run_report("out")
    assert read_report_text(tmp_path / "out") == REPORT
    assert len(TableStore(spark, attribution_dir).commits()) == 1

    write_files(tmp_path / "clicked", {"more.log": make_click_line("i2")})
    run_report("later")
    assert "[a.example, ad1]\t1.0\n" in read_report_text(tmp_path / "later")


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (
            [impression("1"), impression("2"), *[make_click_line("1")] * 3],
            {"[r, a]": "0.75"},
        ),
        (
            [
                make_click_line("1"),
                make_click_line("2"),
                "junk",
                "",
                '{"adId":"a"}',
                "123",
            ],
            {"[, ]": "1.0"},
        ),
        (['{"impressionId":"1","referrer":"r'], {"[, ]": "0.0"}),
        ([make_click_line("1", adId="a", note="no referrer")], {"[null, a]": "0.0"}),
        ([impression("1"), "referrer " + make_click_line("1")], {"[r, a]": "1.0"}),
        (
            [
                impression("1", ad_id=None),
                impression("2", ad_id="null"),
                make_click_line("1"),
            ],
            {"[r, null]": "0.5"},
        ),
        (
            [
                impression("1"),
                impression("1", "s"),
                impression("1", None),
                make_click_line("1"),
            ],
            {"[s, a]": "1.0"},
        ),
        ([impression("7", "r}~7^"), make_click_line(7)], {"[r}~7^, a]": "1.0"}),
        (
            [
                impression("1", "a, b", "c"),
                impression("2", "a", "b, c"),
                make_click_line("1"),
            ],
            {"[a, b, c]": "0.5"},
        ),
        (
            [impression("1"), make_click_line("1") + " tail"],
            {"[, ]": "1.0", "[r, a]": "0.0"},
        ),
        ([*map(impression, range(2000)), make_click_line(0)], {"[r, a]": "5.0E-4"}),
        ([*map(impression, range(1000)), make_click_line(0)], {"[r, a]": "0.001"}),
        ([], {}),
    ],
)
def test_rates_and_labels_of_edge_cases(spark, lines, expected):
    assert (
        dict(
            collect_sorted_rows(
                report.rate_report(
                    attribute_clicks(parse_lines(make_log_df(spark, lines)))
                )
            )
        )
        == expected
    )


def test_label_with_tab_round_trips(spark, tmp_path):
    impressions_dir = write_files(tmp_path / "a", {"a.log": impression("1", "x\ty")})
    clicks_dir = write_files(tmp_path / "b", {"empty.log": ""})
    report.write_rate_report(spark, impressions_dir, clicks_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(
        report.read_rate_report(spark, str(tmp_path / "out"))
    ) == [("[x\ty, a]", "0.0")]


def test_label_with_newline_is_written_verbatim_and_read_as_one_row(spark, tmp_path):
    impressions_dir = write_files(
        tmp_path / "a",
        {"a.log": impression("1", "r, a]\t0.0\n[x") + "\n" + impression("2")},
    )
    report.write_rate_report(
        spark,
        impressions_dir,
        write_files(tmp_path / "b", {"b.log": ""}),
        str(tmp_path / "out"),
    )
    assert (
        read_report_text(tmp_path / "out") == "[r, a]\t0.0\n[r, a]\t0.0\n[x, a]\t0.0\n"
    )
    rows = collect_sorted_rows(report.read_rate_report(spark, str(tmp_path / "out")))
    assert rows == [("[r, a]", "0.0"), ("[r, a]\t0.0\n[x, a]", "0.0")]


def test_format_rate_uses_shortest_representation(spark):
    expected = [
        "5.960464477539063E-8",
        "4.656612873077393E-10",
        "1.4285714285714287E-4",
        "0.30000000000000004",
        "0.0",
    ]
    rates_df = make_df(spark, [(float(text),) for text in expected], "rate double")
    assert [
        row[0] for row in rates_df.select(report.format_rate(rates_df.rate)).collect()
    ] == expected


def test_attribution_round_trip_preserves_nulls_and_empty_strings(spark, tmp_path):
    rows = [("1", None, ""), ("2", '~^}"\n', None)]
    impressions_df = make_df(
        spark, rows, "impression_id string, referrer string, ad_id string"
    )
    clicks_df = make_df(spark, [("2",), ("2",), ("3",)], "impression_id string")
    save_attribution(
        attribute_clicks(union_as_records(impressions_df, clicks_df)), str(tmp_path)
    )
    assert collect_sorted_rows(load_attribution(spark, str(tmp_path))) == [
        ("1", None, "", 0, True),
        ("2", '~^}"\n', None, 2, True),
        ("3", "", "", 1, False),
    ]
