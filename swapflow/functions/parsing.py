"""Strict parsers for JSON documents and numbers. Malformed input yields null, never an error.

Spark returns array elements as text, so the string "1" is indistinguishable from the number 1. To
preserve types, every string in a document is first prefixed with a marker. In this module, a
*value* is that encoded text: JSON for an array, object or number, the marker followed by the
content for a string, and null for null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
)

from swapflow.functions.columns import ColumnOrName

# Spark's casts also accept NaN, Infinity, hexadecimal and suffixes such as "1d".
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "~"
_END_MARKER = "end of document"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_integer(text: Column) -> Column:
    """Parse `text` as a bigint, returning null if it is invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_finite(text: Column) -> Column:
    """Parse `text` in decimal notation as a finite double, returning null if it is invalid."""
    number = text.try_cast("double")
    return when((F.abs(number) < float("inf")) & text.rlike(_DECIMAL_PATTERN), number)


def parse_strict_json(text: ColumnOrName) -> Column:
    """Parse `text`, returning null unless it is exactly one complete JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array whose second and last must be an end marker.
    """
    marked = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    wrapped = items(concat(lit("["), marked, lit(f',"{_END_MARKER}"]')))
    validated = F.filter(
        array(wrapped), lambda elements: get(elements, 1) == _END_MARKER
    )
    return get(validated, 0)[0]


def items(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return when(
        value.startswith("["), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def is_object(value: Column) -> Column:
    """Return true if `value` is a JSON object."""
    return value.startswith("{")


def get_field(value: Column, name: str) -> Column:
    """Return the field `name` of a JSON object, using the last occurrence of a duplicate key."""
    key = _STRING_MARKER + name
    return when(
        is_object(value), from_json(value, f"`{key}` string", _STRICT_JSON_OPTIONS)[key]
    )


def scalar_text(value: Column) -> Column:
    """Return a JSON scalar as text without the string marker, or null for an array or object."""
    is_nested = value.startswith("[") | is_object(value)
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2))).when(
        ~is_nested, value
    )
