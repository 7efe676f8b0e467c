"""Strict parsers for JSON string columns, built on ``from_json``.

Spark's parser is lenient: it accepts single quotes and NaN, and ignores trailing content after the first
value. These parsers return null for anything that is not exactly one well-formed JSON value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from molkin.functions.evaluation import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "molkin_end_of_text"
_WHITESPACE = r"[ \t\r\n]*+"

# Unicode reserves these noncharacters for internal use, which makes them suitable as markers.
_MARKER_PREFIX = chr(0xFDD0)
_STRING_MARKER = _MARKER_PREFIX + chr(0xFDD1)
_NUMBER_MARKER = _MARKER_PREFIX + chr(0xFDD2)
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?!-0)-?\d++(?![.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_OTHER_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++|{_PLAIN_INTEGER})*+)({_NUMBER})(?={_WHITESPACE}[,\]}}])'
_QUOTE_BEFORE_BRACKET = r'"(?=[{\[]|\\u00[57][bB])'


def parse_object_fields(
    text: Column, names: Iterable[str], data_type: DataType = StringType()
) -> Column:
    """Parse the named fields of a JSON object into a struct. Return null unless the text is a well-formed object.

    With the default string type, JSON strings are returned unchanged and other values as compact JSON.
    """
    schema = StructType(
        [
            *(StructField(name, data_type) for name in names),
            StructField(_END_SENTINEL, StringType()),
        ]
    )
    # The text is a single complete value if and only if the sentinel is parsed as the second of two elements.
    parsed = _parse_with_sentinel(text, f'{{"{_END_SENTINEL}":""}}', schema)
    return let(
        parsed,
        lambda pair: F.when(
            (F.size(pair) == 2) & F.get(pair, 1)[_END_SENTINEL].isNotNull(),
            F.get(pair, 0),
        ),
    )


def is_well_formed(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. The result is never null."""
    parsed = _parse_with_sentinel(text, f'"{_END_SENTINEL}"', StringType())
    return F.slice(parsed, 2, 2).eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def has_members(text: Column) -> Column:
    """Check whether a well-formed JSON object has at least one key."""
    return text.rlike(rf'\A{_WHITESPACE}\{{{_WHITESPACE}"')


def is_null_or_empty(text: Column) -> Column:
    """Check whether the text is SQL null, an empty string or JSON null."""
    return text.isNull() | text.rlike(rf"\A(?:{_WHITESPACE}null{_WHITESPACE})?\z")


def parse_array_objects(text: Column) -> Column:
    """Extract the objects in a JSON array as JSON strings. Return null unless the text is a well-formed array.

    Strings inside the returned objects may contain markers, so pass them through `restore_literals`.
    """
    is_array = text.rlike(rf"\A{_WHITESPACE}\[") & is_well_formed(text)
    elements = F.from_json(
        _mark_strings(text), ArrayType(StringType()), _STRICT_JSON_OPTIONS
    )
    return F.when(is_array, F.filter(elements, lambda element: element.startswith("{")))


def get_array_member(text: Column, name: Column) -> Column:
    """Extract the array field named by the ``name`` column as an array of strings.

    Return null if the object is malformed or has no such array.
    """

    def extract_member(pair: Column) -> Column:
        is_complete = (F.size(pair) == 2) & F.map_contains_key(
            F.get(pair, 1), _END_SENTINEL
        )
        return F.when(is_complete, F.try_element_at(F.get(pair, 0), name))

    parsed = _parse_with_sentinel(
        _mark_strings(text),
        f'{{"{_END_SENTINEL}":""}}',
        MapType(StringType(), StringType()),
    )
    return F.from_json(let(parsed, extract_member), ArrayType(StringType()))


def get_string_value(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return let(
        variant,
        lambda value: F.when(F.to_json(value).startswith('"'), value.cast("string")),
    )


def get_string_member(text: Column, name: str) -> Column:
    """Return the string field ``name`` of a well-formed JSON object, or null if there is no such string."""
    return get_string_value(parse_object_fields(text, [name], VariantType())[name])


def protect_literals(text: Column) -> Column:
    """Add markers to literals that would lose information when parsed as strings.

    Spark would render the number ``2.50`` as ``2.5``, and the string ``"{}"`` the same as the object
    ``{}``. With markers, a parsed value starts with a bracket only if it is an object or array, and
    `restore_literals` recovers the original. Valid JSON stays valid, and malformed JSON stays malformed.
    """
    return F.regexp_replace(
        _mark_strings(text),
        _NEXT_OTHER_NUMBER,
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )


def restore_literals(value: Column) -> Column:
    """Remove the markers added by `protect_literals` from a parsed scalar or nested value."""
    unmarked = F.regexp_replace(
        value, f'"?{_NUMBER_MARKER}(.*?){_NUMBER_MARKER}"?|{_STRING_MARKER}', "$1"
    )
    return F.when(value.contains(_MARKER_PREFIX), unmarked).otherwise(value)


def restore_key(key: str) -> str:
    """Remove the markers added by `protect_literals` from an object key."""
    return key.replace(_STRING_MARKER, "")


def is_nested(value: Column) -> Column:
    """Check whether a value parsed from `protect_literals` output is an object or an array."""
    return value.startswith("{") | value.startswith("[")


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(text, _QUOTE_BEFORE_BRACKET, f'"{_STRING_MARKER}')


def _parse_with_sentinel(text: Column, sentinel: str, element_type: DataType) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        ArrayType(element_type),
        _STRICT_JSON_OPTIONS,
    )
