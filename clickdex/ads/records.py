"""Parse raw ad-server log lines into typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickdex.functions import payloads
from clickdex.functions.clock import HOUR_MS

# Maps each record field to its JSON key and Spark SQL type.
FIELDS = {
    "impression_id": ("impressionId", "string"),
    "referrer": ("referrer", "string"),
    "ad_id": ("adId", "string"),
    "ts": ("ts", "bigint"),
    "user_id": ("userId", "string"),
    "device": ("device", "string"),
    "slot": ("slot", "bigint"),
    "ip": ("ip", "string"),
}

# Fields required for click rates. They are set to empty strings in malformed records.
RATE_FIELDS = ("impression_id", "referrer", "ad_id")

# A payload containing this substring anywhere is an impression; otherwise it is a click.
IMPRESSION_MARKER = "referrer"

NUMBER_LIMIT = 10**13
ON_TIME_MS = HOUR_MS
MALFORMED_POLICIES = ("keep", "drop", "fail")


def parse_lines(
    lines: DataFrame, fields: Sequence[str] = tuple(FIELDS), on_malformed: str = "keep"
) -> DataFrame:
    """Parse the ``raw_line`` column of a batch or streaming DataFrame, preserving its other columns.

    Adds ``payload``, ``is_impression``, ``is_object``, ``malformed`` and the columns in ``fields``. A line is
    malformed unless its payload is exactly one JSON object with an impression id. ``on_malformed``
    controls whether such lines are kept with empty fields, are dropped, or fail the job.
    """
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(
            f"on_malformed must be one of {MALFORMED_POLICIES}, not {on_malformed!r}"
        )
    payload = F.col("payload")
    parsed = F.col("_parsed")
    malformed = F.col("malformed")
    key_types = dict(FIELDS[name] for name in ("impression_id", *fields))
    typed = (
        lines.withColumn(
            "payload", payloads.extract_payload(F.coalesce("raw_line", F.lit("")))
        )
        .withColumn("is_impression", payload.contains(IMPRESSION_MARKER))
        .withColumn("_parsed", payloads.parse_json_object(payload, key_types))
        .withColumn("is_object", payloads.is_single_object(payload, parsed))
        .withColumn("malformed", ~F.col("is_object") | parsed["impressionId"].isNull())
        .withColumns(
            {name: _extract_field(name, payload, parsed, malformed) for name in fields}
        )
    )
    # The generator blocks predicate pushdown, which would duplicate the parsing in every filter on these columns.
    results = F.inline_outer(F.array(F.struct("is_object", "malformed", *fields)))
    records = typed.select(*lines.columns, "payload", "is_impression", results)
    if on_malformed == "drop":
        return valid_records(records)
    if on_malformed == "fail":
        return records.filter(
            F.assert_true(
                ~malformed, F.concat(F.lit("malformed log line: "), payload)
            ).isNull()
        )
    return records


def _extract_field(
    name: str, payload: Column, parsed: Column, malformed: Column
) -> Column:
    key, data_type = FIELDS[name]
    if data_type == "bigint":
        value = F.when(
            parsed[key].between(0, NUMBER_LIMIT - 1),
            payloads.get_integer_field(payload, parsed, key),
        )
    else:
        value = payloads.get_text_field("payload", "_parsed", key)
    return F.when(malformed, "" if name in RATE_FIELDS else None).otherwise(value)


def valid_records(records: DataFrame) -> DataFrame:
    """Filter out malformed records."""
    return records.filter(~F.col("malformed"))


def valid_impressions(records: DataFrame) -> DataFrame:
    """Return valid impression records. Click lines are filtered out before parsing."""
    return valid_records(records).filter(F.col("is_impression"))


def valid_clicks(records: DataFrame) -> DataFrame:
    """Return valid click records. Impression lines are filtered out before parsing."""
    return valid_records(records).filter(~F.col("is_impression"))


def record_kind() -> Column:
    """Classify a record as ``impression`` or ``click``."""
    return F.when(F.col("is_impression"), "impression").otherwise("click")


def timeliness() -> Column:
    """Classify a record's timeliness as ``on_time``, ``malformed``, ``untimed``, ``late`` or ``future``."""
    lag_micros = F.unix_micros("received_at") - F.col("ts") * 1000
    return (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("ts").isNull(), "untimed")
        .when(lag_micros > ON_TIME_MS * 1000, "late")
        .when(lag_micros < -ON_TIME_MS * 1000, "future")
        .otherwise("on_time")
    )
