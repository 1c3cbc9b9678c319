"""Column expressions for text normalization, tokenization and database column size checks."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    split,
    trim,
    when,
    zeroifnull,
)

TEXT_BYTES = 65_535

_BLOCK_TAG = r"(?i)</?(?:p|br|div|li|ul|ol|tr|table|dl|h[1-6])\b[^<>]*>"
_ANY_TAG = r"</?[A-Za-z][^<>]*>"
# HTML entities used in product text. The ampersand must come last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def label_key(label: Column) -> Column:
    """Return a case-insensitive join key for a brand or category label. Accents and whitespace remain significant."""
    return lower(label)


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order. Return an empty array for null."""
    normalized = trim(regexp_replace(coalesce(text, lit("")), r"[^\p{L}\p{Nd}]+", " "))
    return array_remove(split(lower(normalized), " "), "")


def plain_text(html: Column) -> Column:
    """Strip HTML markup, replacing each block tag with a newline. Tags do not need to be balanced."""
    text = regexp_replace(regexp_replace(html, _BLOCK_TAG, "\n"), _ANY_TAG, " ")
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def varchar_length(column_type: str) -> int | None:
    """Return the length of a ``varchar(n)`` type, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", column_type)
    return int(match[1]) if match else None


def cast_or_null(value: Column, column_type: str) -> Column:
    """Cast to ``column_type``, returning null if the cast fails. Strings are never truncated."""
    is_text = column_type == "text" or varchar_length(column_type) is not None
    return value.try_cast("string" if is_text else column_type)


def fits_column_type(
    value: Column, column_type: str, source_type: str = "string"
) -> Column:
    """Check whether a value fits a column of type ``varchar(n)``, ``text`` or any Spark type. Null always fits.

    Casts can silently round, trim or drop data, so a value fits a Spark type only if the round trip back to
    ``source_type`` is lossless.
    """
    converted = cast_or_null(value, column_type)
    if column_type == "text":
        return zeroifnull(octet_length(converted)) <= TEXT_BYTES
    if (max_length := varchar_length(column_type)) is not None:
        return zeroifnull(length(converted)) <= max_length
    return converted.try_cast(source_type).eqNullSafe(value)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the conditions that are true for each row, in ascending order."""
    return array_compact(
        array(*[when(conditions[name], name) for name in sorted(conditions)])
    )
