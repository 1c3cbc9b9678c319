"""Parse JSON with a known schema in the JVM, requiring the entire input to be strict JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, transform, when

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'\s*+"(?:[^"\\]++|\\.)*+"\s*+'
_STRING_ARRAY_PATTERN = (
    rf"\A\s*+\[(?:{_STRING_PATTERN}(?:,{_STRING_PATTERN})*+|\s*+)\]\s*+\z"
)


def parse_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``. Return null unless it is exactly one strict JSON value matching the schema.

    On its own, ``from_json`` ignores trailing content, accepts an object as a single-element array and tolerates some
    syntax errors. The input is therefore parsed twice: first as a skipped object field, which validates the syntax
    without materializing the value, then as the only element of an array. Trailing content fails at least one parse.
    """
    syntax_check = from_json(
        concat(lit('{"skipped":'), text, lit(',"whole":true}')),
        "whole boolean",
        _STRICT_OPTIONS,
    )
    parsed_array = from_json(
        concat(lit("["), text, lit("]")), f"array<{schema}>", _STRICT_OPTIONS
    )
    return when(syntax_check["whole"], get(parsed_array, 0))


def parse_elements(elements: Column, array_schema: str) -> Column:
    """Parse each JSON string in an array separately, so a non-object element does not invalidate the others.

    Parsing the whole array at once is about twice as fast, but returns null if any element is not an object.
    """
    return transform(elements, lambda element: get(from_json(element, array_schema), 0))


def string_array(text: Column) -> Column:
    """Parse a JSON array containing only strings. Return null for any other input."""
    return when(text.rlike(_STRING_ARRAY_PATTERN), parse_strict(text, "array<string>"))


def leading_string(text: Column) -> Column:
    """Return the first element of a JSON array if it is a string, or null for any other input."""
    return when(text.rlike(r'\A\s*\[\s*"'), get(parse_strict(text, "array<string>"), 0))
