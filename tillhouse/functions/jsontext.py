"""Strict JSON parsing and lossless JSON serialization.

Spark's built-in parsers are too permissive for quarantine checks: they ignore text after the first value and coerce
numbers to strings for string fields. Here the input must be exactly one JSON value. Its fields are declared as
``variant`` and read through typed accessors, so a type mismatch in one field does not affect the others.
"""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# The field name is random so that crafted input cannot forge the sentinel and close the envelope early.
_SENTINEL_FIELD = f"s{token_hex(8)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_FIELD}":true}}'
# Enough optional decimal places to represent the smallest double.
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340

# Prefix for strings converted from numbers. U+FFFF is a Unicode noncharacter reserved for internal use.
_NUMBER_MARKER = "\uffff"
_UP_TO_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_VALUE = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*:)"


def parse_object(text: Column | str, schema_ddl: str) -> Column:
    """Parse text into a ``schema_ddl`` struct, or return null unless it is exactly one well-formed JSON object."""
    values = _parse_with_sentinel(
        text,
        _schema_with_sentinel(schema_ddl),
        _SENTINEL_JSON,
        lambda value, sentinel: value.isNotNull() & sentinel[_SENTINEL_FIELD],
    )
    return get(transform(values, _drop_sentinel), 0)


def parse_objects(text: Column | str, schema_ddl: str) -> Column:
    """Parse text into an array of structs, or return null unless it is exactly one JSON array of only objects."""

    def validate(value: Column, sentinel: Column) -> Column:
        return forall(value, isnotnull) & get(sentinel, 0)[_SENTINEL_FIELD]

    return transform(
        get(
            _parse_with_sentinel(
                text,
                ArrayType(_schema_with_sentinel(schema_ddl)),
                f"[{_SENTINEL_JSON}]",
                validate,
            ),
            0,
        ),
        _drop_sentinel,
    )


def _parse_with_sentinel(
    text: Column | str,
    data_type: DataType,
    sentinel_json: str,
    validate: Callable[[Column, Column], Column],
) -> Column:
    """Return a single-element array with the parsed value, or an empty array if the text is invalid.

    The text is wrapped in a JSON array, followed by ``sentinel_json``. The sentinel is parsed as the second element
    only if the text is exactly one value.
    """

    def is_valid(parsed: Column) -> Column:
        pair = parsed[_SENTINEL_FIELD]
        return (
            parsed["broken"].isNull()
            & (size(pair) == 2)
            & validate(get(pair, 0), get(pair, 1))
        )

    schema = (
        StructType().add(_SENTINEL_FIELD, ArrayType(data_type)).add("broken", "string")
    )
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f",{sentinel_json}]}}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    # Filter a single-element array to parse only once; a CASE expression would repeat the parse in every condition.
    return transform(
        F.filter(array(envelope), is_valid),
        lambda parsed: get(parsed[_SENTINEL_FIELD], 0),
    )


def _schema_with_sentinel(schema_ddl: str) -> StructType:
    return StructType.fromDDL(schema_ddl).add(_SENTINEL_FIELD, "boolean")


def _drop_sentinel(value: Column) -> Column:
    return value.dropFields(_SENTINEL_FIELD)


def member(value: Column, field_name: str) -> Column:
    """Return a field of a nested object, or null if the field is missing or the value is not an object."""
    return try_variant_get(value, f"$.{field_name}", "variant")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string (the only JSON type castable to binary), otherwise null."""
    return value.try_cast("binary").cast("string")


def as_integer(value: Column, data_type: str = "bigint") -> Column:
    """Return the value if it is a JSON integer that fits ``data_type``, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def as_text(value: Column) -> Column:
    """Format a value as text: strings unquoted, numbers without exponents, JSON null as null, others as JSON."""
    text = value.cast("string")
    needs_formatting = (text.contains("E") | text.endswith(".0")) & (
        schema_of_variant(value) == "DOUBLE"
    )
    formatted = call_function(
        "format_number", value.try_cast("double"), lit(_PLAIN_NUMBER_FORMAT)
    )
    return when(needs_formatting, formatted).otherwise(text)


def as_text_map(value: Column) -> Column:
    """Cast a JSON object to a map of field names to strings, or return null if the value is not an object."""
    return value.try_cast("map<string,string>")


def as_json(value: Column) -> Column:
    """Serialize the value to equivalent JSON text, or return null for JSON null."""
    return when(~is_variant_null(value), to_json(value))


def mark_numbers(text: Column | str) -> Column:
    """Replace each number in JSON text with a marker-prefixed string so that parsing preserves its exact digits."""
    return regexp_replace(
        text, _UP_TO_NEXT_NUMBER + _NUMBER_VALUE, f'$1"{_NUMBER_MARKER}$2"'
    )


def is_marked_number(text: Column) -> Column:
    """Check whether a value parsed from ``mark_numbers`` output was originally a number."""
    return text.startswith(_NUMBER_MARKER)


def unmark_numbers(text: Column | str) -> Column:
    """Reverse ``mark_numbers`` on a parsed value, including any numbers in nested JSON."""
    return regexp_replace(text, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1")


def row_to_json(*columns: Column | str) -> Column:
    """Serialize the columns to a JSON object with explicit nulls and microsecond-precision UTC timestamps."""
    return to_json(struct(*columns), TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"})
