"""Lenient parsing of LLM-generated JSON with Spark's JSON reader. Payloads are never evaluated as code.

In addition to standard JSON, a payload may use single quotes, trailing commas and ``None``. Spark's reader returns
every value as a string, so ``5`` and ``"5"`` would be indistinguishable. Each string is therefore prefixed with a tag
before parsing, so that a value's first character distinguishes strings, arrays, objects and other types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    size,
    substr,
    try_element_at,
    when,
)

_TAG = "$"
_DOUBLE_QUOTED = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SINGLE_QUOTED = r"[^'\\]*+(?:\\.[^'\\]*+)*+'"
_STRING = f"\"{_DOUBLE_QUOTED}|'{_SINGLE_QUOTED}"

# Each pattern consumes whole string literals, so their contents (such as names) are never rewritten.
_JSON_REWRITES = (
    (rf"\G((?:{_STRING}|[^\"'N]++)*+)None", "$1null"),
    (rf"({_STRING}|[\[{{]\s*+,)|,(?=\s*+[\]}}])", "$1"),
    (f"(\")({_DOUBLE_QUOTED})|(')({_SINGLE_QUOTED})", rf"$1$3\{_TAG}$2$4"),
)
_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_payload(payload: Column) -> Column:
    """Parse a payload into a struct for ``get_payload_entries``. Keep the result in its own column."""
    for pattern, replacement in _JSON_REWRITES:
        payload = regexp_replace(payload, f"(?s){pattern}", replacement)
    # The reader ignores anything after the first value, so append a sentinel with an untagged key to verify the end.
    wrapped_json = concat(lit('{"items": ['), payload, lit(', {"end": null}]}'))
    return from_json(
        wrapped_json, "items array<map<string, string>>, corrupt string", _JSON_OPTIONS
    )


def get_payload_entries(parsed: Column) -> Column:
    """Return the ``(key, value)`` entries of a payload, or null unless it is exactly one well-formed object."""
    items = parsed["items"]
    is_valid = (
        parsed["corrupt"].isNull()
        & (size(items) == 2)
        & map_contains_key(get(items, 1), "end")
    )
    return when(is_valid, map_entries(get(items, 0)))


def members(value: Column) -> Column:
    """Return the entries of a JSON object, or null for any other value."""
    return when(
        value.startswith("{"),
        map_entries(from_json(value, "map<string, string>", _JSON_OPTIONS)),
    )


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return when(value.startswith("["), from_json(value, "array<string>", _JSON_OPTIONS))


def get_entry_value(entries: Column, key: Column | str) -> Column:
    """Return the last value for ``key``, given as a plain string or as a column of tagged keys from ``entries``."""
    tagged_key = lit(_TAG + key) if isinstance(key, str) else key
    return try_element_at(
        F.filter(entries, lambda entry: entry["key"] == tagged_key), lit(-1)
    )["value"]


def is_string_or_null(value: Column) -> Column:
    """Return whether a value is a JSON string or null."""
    return value.isNull() | value.startswith(_TAG)


def text(value: Column) -> Column:
    """Strip the tag from a string value or key."""
    return substr(value, lit(len(_TAG) + 1))
