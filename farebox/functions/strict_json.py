"""Strict JSON parsing.

``from_json`` alone is too permissive to validate a message: it ignores trailing content after the first
value, and can't distinguish ``7`` from ``"7"`` once a field is read as a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    octet_length,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.basics import bind_once, matches_fully

CORRUPT_RECORD_FIELD = "_error"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def is_blank(text: Column) -> Column:
    return text.isNull() | matches_fully(text, r"[ \t\r\n]*+")


def ends_at_first_brace(text: Column) -> Column:
    """Return true if the only closing brace is the last byte, which rules out content after a parsed object."""
    return octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1


def extract_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the named top-level JSON fields into a struct: strings unquoted, other values as JSON text."""
    return from_json(
        text,
        StructType([StructField(name, StringType()) for name in field_names]),
        STRICT_JSON_OPTIONS,
    )


def extract_tagged_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Like ``extract_fields``, but prefix strings with a marker to distinguish them from numbers and booleans."""
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return extract_fields(
        _tag_strings(text), [_STRING_MARKER + name for name in field_names]
    ).cast(schema)


def top_level_field_types(text: Column) -> Column:
    """Return the ``(field, json_type)`` pairs of a JSON object, keeping the last occurrence of a duplicate key.

    The result is null unless the text is exactly one strict JSON object.

    Every string in the text is first prefixed with a marker to distinguish it from other value types. The
    text is then parsed as the first of two array elements. The second is a sentinel with an unmarked key,
    which the input cannot forge, and is found at index 1 only if the object has no trailing content.
    """
    parsed = from_json(
        concat(lit('{"objects":['), _tag_strings(text), lit(',{"end":null}]}')),
        f"objects array<map<string, string>>, {CORRUPT_RECORD_FIELD} string",
        STRICT_JSON_OPTIONS,
    )

    def extract_field_types(wrapper: Column) -> Column:
        objects = wrapper["objects"]
        is_single_object = wrapper[CORRUPT_RECORD_FIELD].isNull() & map_contains_key(
            get(objects, 1), "end"
        )
        entries = bind_once(map_entries(get(objects, 0)), _deduplicate_keys)
        return when(is_single_object, transform(entries, _describe_field))

    return bind_once(parsed, extract_field_types)


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_STRING_MARKER}$1')


def _deduplicate_keys(entries: Column) -> Column:
    num_entries = size(entries)
    deduplicated = bind_once(
        reverse(entries["key"]),
        lambda reversed_keys: F.filter(
            entries,
            lambda entry, index: array_position(reversed_keys, entry["key"])
            == num_entries - index,
        ),
    )
    return when(size(array_distinct(entries["key"])) == num_entries, entries).otherwise(
        deduplicated
    )


def _describe_field(entry: Column) -> Column:
    value = entry["value"]
    json_type = when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(first_char), type_name)
    return struct(
        substr(entry["key"], lit(len(_STRING_MARKER) + 1)).alias("field"),
        json_type.otherwise("number").alias("json_type"),
    )
