"""Tests for log line parsing. The malformed lines are synthetic."""

import json
import random

import pytest
from pyspark.errors import SparkRuntimeException

from clickdex.ads.quality import field_profile
from clickdex.ads.records import FIELDS, parse_lines, timeliness
from tests.support.awkward import MALFORMED_LINES, EDGE_CASE_LINES
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    HOUR,
    START_MS,
    make_click_line,
    impression,
    make_log_df,
)


def reference_parse(line):
    def reject_constant(constant):
        raise ValueError(constant)

    payload = line[max(line.find("{"), 0) :]
    try:
        record = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict) or record.get("impressionId") is None:
        return ("referrer" in payload, True, "", "", "", None, None, None, None, None)

    def read_field(key, data_type):
        value = record.get(key)
        if data_type == "bigint":
            return value if type(value) is int and 0 <= value < 10**13 else None
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    return (
        "referrer" in payload,
        False,
        *(read_field(*field) for field in FIELDS.values()),
    )


def generate_corrupted_lines(count):
    """Yield valid lines mutated by randomly inserting, deleting or repeating a few characters."""
    rng = random.Random(5)
    seed_lines = [
        impression("i1", "é}", 7, ts=12, slot=1, old={"ts": [3]}),
        make_click_line("i2", ts=5, ip="x\n"),
        *EDGE_CASE_LINES,
    ]
    for _ in range(count):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(line))
            inserted = rng.choice(
                [
                    *'{}[]",:\\ 0-\t',
                    "",
                    "null",
                    ',"ts":"9"',
                    line[rng.randint(0, offset) : offset],
                ]
            )
            line = line[:offset] + inserted + line[offset + rng.choice([0, 0, 1, 5]) :]
        yield line


def test_parser_matches_strict_json_reference(spark):
    lines = [*MALFORMED_LINES, *EDGE_CASE_LINES, *generate_corrupted_lines(20_000)]
    parsed = collect_sorted_rows(
        parse_lines(make_log_df(spark, lines)).select(
            "raw_line", "is_impression", "malformed", *FIELDS
        )
    )
    assert len(parsed) == len(lines)
    assert [row for row in parsed if row[1:] != reference_parse(row[0])] == []
    assert 0.1 < sum(row[2] for row in parsed) / len(parsed) < 0.9


def test_malformed_flag_is_independent_of_selected_fields(spark):
    log_df = make_log_df(spark, generate_corrupted_lines(5000))
    no_fields_df, all_fields_df = (
        parse_lines(log_df, fields).select("line_no", "malformed")
        for fields in ([], FIELDS)
    )
    assert collect_sorted_rows(no_fields_df) == collect_sorted_rows(all_fields_df)


def test_on_malformed_keeps_drops_or_fails(spark):
    log_df = make_log_df(spark, [make_click_line("i1"), "junk"])
    assert collect_sorted_rows(parse_lines(log_df).select("impression_id")) == [
        ("",),
        ("i1",),
    ]
    assert collect_sorted_rows(
        parse_lines(log_df, on_malformed="drop").select("impression_id")
    ) == [("i1",)]
    assert (
        parse_lines(
            make_log_df(spark, [make_click_line("i1")]), on_malformed="fail"
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="malformed log line: junk"):
        parse_lines(log_df, on_malformed="fail").count()
    with pytest.raises(ValueError, match="on_malformed"):
        parse_lines(log_df, on_malformed="ignore")


def test_events_within_one_hour_tolerance_are_on_time(spark):
    timestamps = [
        START_MS - HOUR - 1,
        START_MS - HOUR,
        START_MS + HOUR,
        START_MS + HOUR + 1,
        None,
    ]
    records_df = parse_lines(
        make_log_df(
            spark, [*(make_click_line("i", ts=ts) for ts in timestamps), "junk"]
        )
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(records_df.select("line_no", timeliness()))
    ]
    assert statuses == ["late", "on_time", "on_time", "future", "untimed", "malformed"]


def test_field_profile_uses_last_duplicate_key_and_skips_nested_keys(spark):
    line = r'{"impressionId":"7","a":1,"b":"true","a":null,"c":{"d":1,"d":2},"e\"":[1],"f":false,"g":-1e3,"h":"{"}'
    profile_df = field_profile(parse_lines(make_log_df(spark, [line])))
    assert dict(collect_sorted_rows(profile_df.select("json_key", "json_type"))) == {
        "impressionId": "string",
        "a": "null",
        "b": "string",
        "c": "object",
        'e"': "array",
        "f": "boolean",
        "g": "number",
        "h": "string",
    }


def test_numbers_in_string_fields_keep_original_formatting(spark):
    values = [
        "1.50",
        "1e3",
        "-0",
        "1E+400",
        "12345678901234567890.5",
        '[1.50,"2.50 \\" 3.0",{"a":-1e-2}]',
        "7",
    ]
    lines = [
        f'{{"x":"\\\\","impressionId":2.0,"ts":5,"impressionId":{value},"ip":"1.5"}}'
        for value in values
    ]
    parsed_df = parse_lines(make_log_df(spark, lines)).select(
        "line_no", "impression_id", "ts", "ip"
    )
    assert collect_sorted_rows(parsed_df) == [
        (line_no, value, 5, "1.5") for line_no, value in enumerate(values, 1)
    ]
