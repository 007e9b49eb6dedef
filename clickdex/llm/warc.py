"""Resolve the "not modified" revisit records of a web archive to their original content.

Such a record (WARC 1.1, section 6.7.3) holds only the server's 304 response. Its payload comes from the latest
earlier full response for the same URL, provided that their validators match. Its headers come from that
response too, updated as a cache would update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickdex.llm.documents import with_join_hint
from clickdex.sources.scratch import materialize, release

# Headers that a 304 response may update. All others describe the stored payload or are connection-specific.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_AFTER_BLANK_LINE = r"(?<=\n)(?<=\n\r?\n)"
_URL = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"^(?:$|utm_|(?:fbclid|gclid)=)"
_VALIDATORS = ("etag", "last-modified")

# Characters that never need percent-encoding, and all characters allowed in a path or query (RFC 3986, section 2).
_UNRESERVED = r"A-Za-z0-9._~\-"
_ALLOWED = rf"{_UNRESERVED}!$&'()*+,;=:@/?"

_ROW_BYTES = 1024


def parse_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse raw WARC records (binary or text, one per row) into the input schema of :func:`resolve_revisits`.

    The WARC header is decoded as UTF-8, and lines of either header may end in CRLF or LF. HTTP header names are
    lowercased, folded lines are unfolded, and the values of a repeated header are joined by commas. Missing or
    malformed fields are null, as is the payload of a record that is truncated or does not declare its length.
    """
    # ISO-8859-1 maps each byte to one character, so lengths are in bytes and any payload round-trips unchanged.
    parts = F.split(
        F.decode(F.col(record_col).cast("binary"), "ISO-8859-1"), _AFTER_BLANK_LINE, 3
    )
    warc, http, rest = (F.get("parts", i) for i in range(3))
    warc = F.make_valid_utf8(F.encode(warc, "ISO-8859-1").cast("string"))
    blocks = F.struct(warc.alias("warc"), http.alias("http"), rest.alias("rest"))
    # The generator blocks predicate pushdown, which would otherwise repeat the split in every filter on these fields.
    split_records = df.select(parts.alias("parts")).select(
        F.inline_outer(F.array(blocks))
    )

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.btrim(
                F.regexp_extract("warc", rf"(?i)\n{name}:([^\r\n]*)", 1), F.lit(" \t")
            ),
            F.lit(""),
        )

    payload_size = extract_field("Content-Length").try_cast("int") - F.length("http")
    return split_records.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("warc_type"),
        extract_field("WARC-Profile").alias("profile"),
        F.btrim(extract_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(F.col("http")).alias("headers"),
        F.when(
            payload_size <= F.length("rest"),
            F.encode(F.left("rest", payload_size), "ISO-8859-1"),
        ).alias("payload"),
    )


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL (RFC 3986, section 6.2), sort its query, and drop userinfo, tracking parameters and fragment.

    The result has a lowercase scheme and host, no default port and no dot segments. Percent-encoding is uppercase
    and is applied to every character that needs it, but never to an ASCII letter or digit.
    """
    parts = F.array(
        *(F.regexp_extract(F.trim(url), _URL, group) for group in range(1, 5))
    )
    # Wrap the parts in a single-element array so that the URL is parsed once rather than in every branch.
    return F.transform(F.array(parts), _build_normalized_url)[0]


def resolve_revisits(
    records: DataFrame, bytes_per_salt: int = 16 * 1024 * 1024
) -> DataFrame:
    """Resolve each not-modified revisit in ``records`` to its original response, returning one row per revisit.

    ``records`` has ``record_id``, ``warc_type``, ``profile``, ``url``, ``fetched_at``, ``status``, a map of
    ``headers`` with lowercase names, and ``payload``; other columns are ignored. The result has the
    revisit's ``record_id``, ``url``, ``canonical_url`` and ``fetched_at``, the ``original_id`` and
    ``original_at`` of the latest strictly earlier response with status 200, and a ``resolution``:

    - ``resolved``: the ETags match or, if either record lacks one, the Last-Modified dates do. Only these rows
      have merged ``headers`` and a ``payload``.
    - ``no_payload``: the validators match, but the response's payload is null.
    - ``validator_mismatch``: the validators differ, so the revisit refers to a different version.
    - ``no_validator``: the two records have no validator in common.
    - ``no_original``: there is no such response, or the revisit lacks a URL or timestamp.

    Timestamp ties go to the response with the greatest id. Duplicate revisits produce duplicate rows, and empty input
    produces no rows. Any payload that fits in a row is returned in full. To avoid skew on hot URLs, the revisits of
    one response are salted into groups that each produce about ``bytes_per_salt`` of output.
    """
    is_full = (F.lower("warc_type") == "response") & (F.col("status") == 200)
    is_revisit = (F.lower("warc_type") == "revisit") & F.coalesce(
        F.col("profile").endswith("/server-not-modified"), F.col("status") == 304
    )
    relevant_records = records.filter(is_full | is_revisit).select(
        *("record_id", "url", "fetched_at", "headers", "payload"),
        canonical_url("url").alias("canonical_url"),
        F.coalesce(is_full, F.lit(False)).alias("is_full"),
        F.xxhash64(F.map_entries("headers"), "payload").alias("version"),
        F.length("payload").alias("size"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    # Materialize to make row numbers stable. Payloads skip the as-of join and are joined back by row number.
    events = materialize(relevant_records, compression="zstd")
    revisits = _with_latest_original(events.drop("payload"))

    revisit_headers = F.col("headers")
    original_headers = F.col("original.headers")
    validators_match = F.coalesce(
        *(
            _weak_validator(revisit_headers, name)
            == _weak_validator(original_headers, name)
            for name in _VALIDATORS
        )
    )
    resolution = (
        F.when(F.col("original").isNull(), "no_original")
        .when(validators_match.isNull(), "no_validator")
        .when(~validators_match, "validator_mismatch")
        .when(F.col("original.size").isNull(), "no_payload")
        .otherwise("resolved")
    )
    updates = F.map_filter(
        revisit_headers,
        lambda name, value: name.isin(*PERMITTED_HEADERS) & value.isNotNull(),
    )
    merged_headers = F.map_zip_with(
        original_headers, updates, lambda _, old, new: F.coalesce(new, old)
    )

    is_resolved = F.col("resolution") == "resolved"
    salt_idx = F.expr(
        f"place DIV greatest({bytes_per_salt} DIV (original.size + {_ROW_BYTES}L), 1)"
    )
    # Unresolved revisits join on their own row number, which matches no body. Null keys would all land in one partition.
    join_keys = {
        "body_no": F.when(is_resolved, F.col("original.row_no")).otherwise(
            F.col("row_no")
        ),
        "lane": F.when(
            is_resolved & (F.col("is_carried") | (salt_idx > 0)),
            F.xxhash64("slice", salt_idx),
        ).otherwise(0),
    }
    bodies = events.filter("is_full").select(
        F.col("row_no").alias("body_no"), "payload"
    )
    return _with_payloads(
        revisits.withColumn("resolution", resolution).withColumns(join_keys), bodies
    ).select(
        "record_id",
        "url",
        "canonical_url",
        "fetched_at",
        "resolution",
        F.col("original.record_id").alias("original_id"),
        F.col("original.fetched_at").alias("original_at"),
        F.when(is_resolved, merged_headers).alias("headers"),
        "payload",
    )


def _with_payloads(revisits: DataFrame, bodies: DataFrame) -> DataFrame:
    """Join payloads on ``body_no`` and the salt ``lane``. Each body has salt 0 and is replicated for its other salts."""
    extra_salts = materialize(
        revisits.filter("lane <> 0")
        .groupBy("body_no")
        .agg(F.collect_set("lane").alias("lanes"))
    )
    salts = F.explode(
        F.array_append(F.coalesce("lanes", F.array()), F.lit(0).cast("long"))
    ).alias("lane")
    salted_bodies = bodies.join(with_join_hint(extra_salts), "body_no", "left").select(
        "body_no", salts, "payload"
    )
    # Rows only grow in the join, so without an explicit partition count AQE would coalesce the salted partitions.
    num_partitions = int(revisits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["body_no", "lane"]
    return revisits.repartition(num_partitions, *join_keys).join(
        salted_bodies.repartition(num_partitions, *join_keys).hint("merge"),
        join_keys,
        "left",
    )


def _with_latest_original(events: DataFrame) -> DataFrame:
    """As-of join each revisit to its ``original``, the latest earlier full response for the same URL.

    Events are range-partitioned evenly, so that a hot URL is spread over many tasks. A revisit with no response
    in its own partition falls back to the last one from earlier partitions and is flagged ``is_carried``.
    ``slice`` is the partition id, and ``place`` is the row number within the URL and partition.
    """
    is_candidate = (
        F.col("is_full")
        & F.col("canonical_url").isNotNull()
        & F.col("fetched_at").isNotNull()
    )
    sort_cols = (
        "canonical_url",
        "fetched_at",
        "is_full",
        "record_id",
        "version",
        "row_no",
    )
    partitioned = materialize(
        events.repartitionByRange(*sort_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    response = F.when(is_candidate, F.struct(*sort_cols, "headers", "size"))

    # One row per shuffle partition, which keeps both the unpartitioned window and the broadcast small.
    last_responses = partitioned.groupBy("slice").agg(
        F.max_by(response, F.when(is_candidate, F.struct(*sort_cols))).alias("last")
    )
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    fallbacks = last_responses.select(
        "slice",
        F.last("last", ignorenulls=True).over(preceding_window).alias("carried"),
    )

    running_window = (
        Window.partitionBy("canonical_url", "slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_cols = {
        "near": F.last(response, ignorenulls=True).over(running_window),
        "place": F.row_number().over(running_window),
    }
    joined = (
        partitioned.withColumns(window_cols)
        .filter(~F.col("is_full"))
        .join(F.broadcast(fallbacks), "slice")
    )
    original = F.coalesce(
        "near",
        F.when(
            F.col("carried.canonical_url") == F.col("canonical_url"), F.col("carried")
        ),
    )
    match_cols = original.alias("original"), F.col("near").isNull().alias("is_carried")
    revisits = materialize(
        joined.select(*events.columns, "slice", "place", *match_cols)
    )
    release(partitioned)
    return revisits


def _build_normalized_url(parts: Column) -> Column:
    scheme, host, path, query = (parts[i] for i in range(4))
    origin = F.lower(
        F.concat(scheme, F.lit("://"), _normalize_percent_encoding(F.lower(host)))
    )
    origin = F.regexp_replace(
        origin, r"^(http://.*):80$|^(https://.*):443$|^(.*):$", "$1$2$3"
    )
    parameters = F.filter(
        F.split(_normalize_percent_encoding(query), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    base_url = F.concat(
        origin,
        F.when(path == "", "/").otherwise(
            _remove_dot_segments(_normalize_percent_encoding(path))
        ),
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", base_url, sorted_query))


def _normalize_percent_encoding(component: Column) -> Column:
    def normalize_token(token: Column) -> Column:
        character = F.decode(F.unhex(F.substr(token, F.lit(2))), "ISO-8859-1")
        normalized_escape = F.when(
            character.rlike(f"[{_UNRESERVED}]"), character
        ).otherwise(F.upper(token))
        escaped = F.when(token.rlike("^%.."), normalized_escape).otherwise(
            F.regexp_replace(F.hex(token), "..", "%$0")
        )
        return F.when(token.rlike(f"^[{_ALLOWED}]"), token).otherwise(escaped)

    tokens = F.regexp_extract_all(
        component, F.lit(rf"%(?:\p{{XDigit}}{{2}})?|[{_ALLOWED}]+|[^%{_ALLOWED}]+"), 0
    )
    return F.when(
        component.rlike(f"[^{_ALLOWED}]"),
        F.array_join(F.transform(tokens, normalize_token), ""),
    ).otherwise(component)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        appended = F.when(segment == ".", acc).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )
        return F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", "")).otherwise(
            appended
        )

    # A path that ends in a dot segment refers to a directory, so it gets a trailing slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit(2)), "/"
    )
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def _weak_validator(headers: Column, name: str) -> Column:
    """Normalize a validator header for weak comparison, as used by conditional GET requests."""
    return F.nullif(F.regexp_replace(F.trim(headers[name]), "^W/", ""), F.lit(""))


def _parse_headers(header_block: Column) -> Column:
    unfolded = F.regexp_replace(header_block, r"\r?\n[ \t]+", " ")
    names, values = (
        F.regexp_extract_all(unfolded, F.lit(r"\n([^:\n]+):([^\r\n]*)"), group)
        for group in (1, 2)
    )

    def add_header(headers: Column, line: Column) -> Column:
        entry = F.create_map(
            F.lower(F.trim(line["name"])), F.btrim(line["value"], F.lit(" \t"))
        )
        return F.map_zip_with(
            headers,
            entry,
            lambda _, existing, value: F.concat_ws(", ", existing, value),
        )

    lines = F.arrays_zip(names.alias("name"), values.alias("value"))
    return F.aggregate(lines, F.create_map().cast("map<string, string>"), add_header)
