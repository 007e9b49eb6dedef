"""Strict parsing of JSON payloads in log lines, using Spark's built-in JSON functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_FIELD = "_unreadable_payload"

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps a value's first character to its JSON type; any other character indicates a number.
_TYPE_BY_INITIAL = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_MAYBE_REFORMATTED_PATTERN = r'^(?:[\[{]|(?:0|-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\z)'


def extract_payload(line: Column) -> Column:
    """Return the line from its first ``{`` onward, or the whole line if there is none."""
    from_brace = F.substr(line, F.greatest(F.instr(line, "{"), F.lit(1)))
    return F.when(line.startswith("{"), line).otherwise(from_brace)


def extract_prefix(line: Column) -> Column:
    """Return the prefix that :func:`extract_payload` strips from the line."""
    return F.left(line, F.instr(line, "{") - 1)


def parse_json_object(payload: Column, key_types: Mapping[str, str]) -> Column:
    """Parse the given top-level keys into a struct.

    The struct's ``ERROR_FIELD`` is set if the JSON is malformed or a value has the wrong type.
    On a type mismatch, the other keys are still parsed.
    """
    schema = ", ".join(
        f"`{key}` {data_type}"
        for key, data_type in {**key_types, ERROR_FIELD: "string"}.items()
    )
    return F.from_json(
        payload, schema, {**_STANDARD_JSON, "columnNameOfCorruptRecord": ERROR_FIELD}
    )


def is_single_object(payload: Column, parsed: Column) -> Column:
    """Check whether a payload is exactly one JSON object, given its :func:`parse_json_object` struct.

    ``from_json`` ignores anything after the first value, so it would accept concatenated lines. Most lines
    take the fast path: a payload that parsed and ends at its first closing brace has no trailing content.
    The rest are reparsed inside an array with the payload's hash appended as a sentinel. The sentinel is
    the second and last element only if the payload was exactly one value.
    """
    all_but_last_byte = F.substr(
        payload.cast("binary"), F.lit(1), F.octet_length(payload) - 1
    ).cast("string")
    is_flat = parsed[ERROR_FIELD].isNull() & ~all_but_last_byte.contains("}")
    sentinel = F.xxhash64(payload).cast("string")
    elements = F.from_json(
        F.format_string("[%s,%s]", payload, sentinel), "array<string>", _STANDARD_JSON
    )
    return payload.startswith("{") & (
        is_flat | F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))
    )


def get_text_field(payload: str, parsed: str, key: str) -> Column:
    """Return the last value of a top-level key as a string, preserving the original number formatting.

    ``from_json`` reformats ``1.50`` as ``1.5``. Values that may be affected are reparsed with every number
    quoted and delimited by the payload's hash. ``payload`` and ``parsed`` are column names.
    """
    value, marker = f"{parsed}.`{key}`", f"'#' || hex(xxhash64({payload})) || '#'"
    marked = f"regexp_replace({payload}, r'{_NEXT_NUMBER_PATTERN}', '$1\"' || {marker} || '$2' || {marker} || '\"')"
    reparsed = f"from_json({marked}, '`{key}` string').`{key}`"
    raw_value = f"regexp_replace({reparsed}, '\"?' || {marker} || '([^#]*)' || {marker} || '\"?', '$1')"
    return F.expr(
        f"coalesce(IF({value} RLIKE r'{_MAYBE_REFORMATTED_PATTERN}', {raw_value}, NULL), {value})"
    )


def get_integer_field(payload: Column, parsed: Column, key: str) -> Column:
    """Return the last value of a top-level key if it is a JSON integer, otherwise null.

    After a type error, ``parsed`` may contain an earlier value of a duplicate key, so the key is reparsed.
    """
    value = F.from_json(payload, f"`{key}` variant", _STANDARD_JSON)[key]
    return F.when(
        parsed[ERROR_FIELD].isNull() | (F.schema_of_variant(value) == "BIGINT"),
        parsed[key],
    )


def key_initials(payload: Column) -> Column:
    """Return an object's top-level keys in order, including duplicates, as ``(key, initial)`` structs.

    ``initial`` is a single character that :func:`json_type_from_initial` maps to the value's type.
    Parsing values as strings drops their quotes, so every JSON string is first prefixed with ``s``.
    """
    marked = F.regexp_replace(payload, r'"((?:[^"\\]++|\\.)*+")', '"s$1')
    entries = F.map_entries(F.from_json(marked, "map<string,string>", _STANDARD_JSON))
    return F.transform(
        entries,
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"),
            F.coalesce(F.substring(entry["value"], 1, 1), F.lit("n")).alias("initial"),
        ),
    )


def json_type_from_initial(initial: Column) -> Column:
    """Return the JSON type name for an initial from :func:`key_initials`."""
    type_names = F.create_map(
        *(F.lit(text) for entry in _TYPE_BY_INITIAL.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(type_names, initial), F.lit("number"))
