"""Test WARC revisit resolution on synthetic crawl records."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickdex.llm.warc import canonical_url, parse_records, resolve_revisits
from tests.llm.support import with_clashing_columns
from tests.support.compare import collect_sorted_rows
from tests.support.tables import START_MS, make_df, millis_to_datetime

URL = "http://a.example/"


def make_warc_record(
    record_id,
    offset_seconds,
    headers,
    payload=None,
    url=URL,
    status=None,
    profile="server-not-modified",
):
    warc_type = (
        "response"
        if payload is not None
        else f"revisit\r\nWARC-Profile: http://example.org/revisit/{profile}"
    )
    block = "\r\n".join(
        [f"HTTP/1.1 {status or (304 if payload is None else 200)} X", *headers, "\r\n"]
    ).encode()
    block += payload or b""
    date = (
        "never"
        if offset_seconds is None
        else millis_to_datetime(START_MS + 1000 * offset_seconds).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
    )
    warc_header = f"WARC/1.1\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: <{url}>\r\nWARC-Date: {date}"
    return (
        f"{warc_header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_and_resolve_revisits(spark, records):
    parsed_df = parse_records(
        with_clashing_columns(
            spark.createDataFrame([(record,) for record in records], "record binary")
        )
    )
    return resolve_revisits(
        with_clashing_columns(
            parsed_df, "original", "version", "slice", "canonical_url"
        )
    )


def test_resolves_by_http_validators_and_merges_only_allowed_headers(spark):
    body = b"\xff\x00\r\n\r\n" * 200_000
    original_headers = [
        'ETag: "1"',
        "Last-Modified: Mon",
        "Content-Type: a/b",
        "Vary: x",
        "vary: y,",
        " z",
        "Expires: 1",
    ]
    records = [
        *[make_warc_record("full", 10, original_headers, body)] * 2,
        make_warc_record("error", 11, ['ETag: "1"'], b"gone", status=404),
        *[
            make_warc_record(
                "weak",
                20,
                ['etag: W/"1"', "Expires: 2", "Content-Type: c/d"],
                url="HTTP://A.example:80#top",
            )
        ]
        * 2,
        make_warc_record("by-date", 20, ["Last-Modified: Mon"]),
        make_warc_record("changed", 20, ['ETag: "2"', "Last-Modified: Mon"]),
        make_warc_record("bare", 20, []),
        make_warc_record("same-moment", 10, ['ETag: "1"']),
        make_warc_record("elsewhere", 20, ['ETag: "1"'], url=f"{URL}b"),
        make_warc_record("undated", None, ['ETag: "1"']),
        make_warc_record("undated-full", None, ['ETag: "1"'], b"", url=f"{URL}b"),
        make_warc_record("nowhere", 20, ['ETag: "1"'], url=""),
        make_warc_record("nowhere-full", 10, ['ETag: "1"'], b"", url=""),
        make_warc_record(
            "other-profile", 20, ['ETag: "1"'], profile="identical-payload-digest"
        ),
        *[None, b"", b"junk"],
    ]
    rows = parse_and_resolve_revisits(spark, records).collect()
    assert sorted(
        (row.record_id, row.resolution, row.original_id, row.payload == body)
        for row in rows
    ) == [
        ("bare", "no_validator", "full", False),
        ("by-date", "resolved", "full", True),
        ("changed", "validator_mismatch", "full", False),
        *(
            (record_id, "no_original", None, False)
            for record_id in ("elsewhere", "nowhere", "same-moment", "undated")
        ),
        *[("weak", "resolved", "full", True)] * 2,
    ]
    expected_headers = {
        "etag": 'W/"1"',
        "last-modified": "Mon",
        "content-type": "a/b",
        "vary": "x, y, z",
        "expires": "2",
    }
    assert (
        next(row.headers for row in rows if row.record_id == "weak") == expected_headers
    )


def test_revisits_resolve_to_latest_prior_response_with_skewed_urls(spark, many_tasks):
    rng = random.Random(9)
    urls = (f"{URL}{rng.choice([5, 5, rng.randrange(9)])}" for _ in range(1200))
    events = [
        (url, rng.randrange(60), f"{i:04}", rng.random() < 0.02)
        for i, url in enumerate(urls)
    ]
    records = [
        make_warc_record(
            record_id,
            ts,
            ['ETag: "1"'],
            record_id.encode() if is_response else None,
            url,
        )
        for url, ts, record_id, is_response in events
    ]

    def find_latest_response_before(url, revisit_ts):
        prior_responses = [
            (ts, record_id)
            for event_url, ts, record_id, is_response in events
            if is_response and event_url == url and ts < revisit_ts
        ]
        return (
            (max(prior_responses)[1], max(prior_responses)[1].encode())
            if prior_responses
            else (None, None)
        )

    expected = [
        (record_id, *find_latest_response_before(url, ts))
        for url, ts, record_id, is_response in events
        if not is_response
    ]
    assert (
        collect_sorted_rows(
            parse_and_resolve_revisits(spark, records).select(
                "record_id", "original_id", "payload"
            )
        )
        == expected
    )


def test_handles_record_format_variations_from_other_crawlers(spark):
    etag_headers = ['ETag: "1"']
    crlf_header = b'X\r\nETag: "1"\r\n\r\n'
    lf_header = b'Fine\nETag: "1"\n\n'
    records = [
        make_warc_record(
            "accent-full", 1, etag_headers, b"accent", url=f"{URL}caf%c3%a9"
        ),
        make_warc_record("accent", 2, etag_headers, url=f"{URL}x/../café"),
        make_warc_record("lf-full", 1, etag_headers, b"l\n\nf", url=f"{URL}lf").replace(
            crlf_header, lf_header
        ),
        make_warc_record("lf", 2, etag_headers, url=f"{URL}lf"),
        make_warc_record(
            "unmeasured-full", 1, etag_headers, b"body", url=f"{URL}u"
        ).replace(b"Content-Length", b"Other"),
        make_warc_record("unmeasured", 2, etag_headers, url=f"{URL}u"),
        make_warc_record("cut-full", 1, etag_headers, b"a long body", url=f"{URL}c")[
            :-9
        ],
        make_warc_record("cut", 2, etag_headers, url=f"{URL}c"),
        make_warc_record("empty-full", 1, etag_headers, b"", url=f"{URL}e"),
        make_warc_record("empty", 2, etag_headers, url=f"{URL}e"),
    ]
    assert collect_sorted_rows(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "url", "resolution", "payload"
        )
    ) == [
        ("accent", "http://a.example/x/../café", "resolved", b"accent"),
        ("cut", "http://a.example/c", "no_payload", None),
        ("empty", "http://a.example/e", "resolved", b""),
        ("lf", "http://a.example/lf", "resolved", b"l\n\nf"),
        ("unmeasured", "http://a.example/u", "no_payload", None),
    ]


def test_revisits_of_one_url_are_spread_across_partitions(spark):
    body = random.Random(1).randbytes(20_000)
    records = [
        make_warc_record("full", 0, ['ETag: "1"'], body),
        *(make_warc_record(i, i, ['ETag: "1"']) for i in range(1, 8001)),
    ]
    rows = (
        parse_and_resolve_revisits(spark, records)
        .select(F.spark_partition_id().alias("task"), F.col("payload") == body)
        .collect()
    )
    assert len(rows) == 8000 and all(payload_matches for _, payload_matches in rows)
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 5000


def test_canonical_urls(spark):
    cases = {
        "http://a.example/a%2fb%7E%41?q=%e2%82%ac": "http://a.example/a%2Fb~A?q=%E2%82%AC",
        "http://%41.example:/café 100%/😀": "http://a.example/caf%C3%A9%20100%25/%F0%9F%98%80",
        "http://a.example/a/b/../%2E%2e/../c/./.d//e/..": "http://a.example/c/.d//",
        " HTTPS://me@A.Example:443?utm_source=x&b=2&a=1&#top": "https://a.example/?a=1&b=2",
        "https://a.example:80/Path/?gclid=1": "https://a.example:80/Path/",
        "http://a.example:8080/a@b": "http://a.example:8080/a@b",
        "#top": None,
        None: None,
    }
    urls = make_df(spark, [(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_empty_table(spark):
    assert parse_and_resolve_revisits(spark, []).isEmpty()
