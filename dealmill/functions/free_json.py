"""Arrow UDFs for JSON with an unknown schema.

Spark's variant type sorts keys, rejects duplicate keys, normalizes numbers and cannot pretty-print. These functions
preserve key order and number formatting. A duplicate key keeps its first position and its last value.

They reduce the active session's Arrow batch size unless it is already configured, and decode one document at a time.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dealmill.session import use_small_batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NOT_JSON = object()
_LARGEST_VALUE = 1 << 28
_SPACE = re.compile(r"[ \t\n\r]*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _RawJson(str):
    """A JSON fragment that is serialized verbatim, such as a number literal or punctuation."""


_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    _RawJson: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def is_json(text: Column) -> Column:
    """Check whether the entire string is strict JSON, with no limit on nesting depth."""
    return _make_json_udf(lambda raw: _load(raw) is not _NOT_JSON, "boolean")(
        _null_unless_json_like(text)
    ).eqNullSafe(True)


def indented(text: Column) -> Column:
    """Pretty-print JSON with one member per line and two-space indentation. Return null if it is not strict JSON.

    Indentation grows quadratically with nesting depth, so documents that would become too large for a row are
    serialized in compact form instead.
    """
    return _make_json_udf(_pretty_print, "string")(_null_unless_json_like(text))


def object_members(text: Column) -> Column:
    """Extract a JSON object's members as (label, value) structs. Strings are decoded; other values are compact JSON."""
    return _make_json_udf(_parse_members, "array<struct<label:string,value:string>>")(
        text
    )


def field_counts(text: Column, array_key: str | None = None) -> Column:
    """Count the objects in a JSON array by field name and JSON type. The entry with a null field holds the total.

    The array is read from ``array_key`` if given, otherwise from the top-level value.
    """
    return_type = "array<struct<field:string,json_type:string,objects:bigint>>"
    return _make_json_udf(lambda raw: _count_fields(raw, array_key), return_type)(text)


def _null_unless_json_like(text: Column) -> Column:
    return when(text.rlike(r'\A\s*(?:[-\d"\[{]|true|false|null)'), text)


def _make_json_udf(
    func: Callable[[str], object], return_type: str
) -> Callable[[Column], Column]:
    use_small_batches(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def read_json(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(text.as_py()) if text.is_valid else None for text in texts],
            arrow_type,
        )

    return read_json


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _load(text: str):
    decoder = json.JSONDecoder(
        parse_int=_RawJson, parse_float=_RawJson, parse_constant=_reject_constant
    )
    try:
        try:
            return decoder.decode(text)
        except RecursionError:
            return _load_iteratively(text, decoder)
    except ValueError:
        return _NOT_JSON


def _load_iteratively(text: str, decoder: json.JSONDecoder):
    """Parse JSON with an explicit stack to avoid the recursion limit, using ``decoder`` only for keys and scalars."""
    root = []
    stack = [root]
    can_close = False
    expects_value = True
    pos = _SPACE.match(text).end()
    while expects_value or len(stack) > 1:
        container = stack[-1]
        if can_close and text.startswith(
            "}" if isinstance(container, dict) else "]", pos
        ):
            stack.pop()
            expects_value, pos = False, pos + 1
        elif not expects_value:
            can_close = False
            expects_value = True
            pos = _consume_token(",", text, pos)
        else:
            if isinstance(container, dict):
                _consume_token('"', text, pos)
                key, pos = decoder.raw_decode(text, pos)
                pos = _consume_token(":", text, _SPACE.match(text, pos).end())
            can_close = True
            expects_value = text.startswith(("[", "{"), pos)
            value, pos = (
                ([] if text[pos] == "[" else {}, pos + 1)
                if expects_value
                else decoder.raw_decode(text, pos)
            )
            if isinstance(container, dict):
                container[key] = value
            else:
                container.append(value)
            stack += [value] * expects_value
        pos = _SPACE.match(text, pos).end()
    if pos < len(text):
        raise ValueError("Text follows the document.")
    return root[0]


def _consume_token(expected: str, text: str, pos: int) -> int:
    if not text.startswith(expected, pos):
        raise ValueError(f"Expected {expected} at {pos}.")
    return _SPACE.match(text, pos + 1).end()


def _estimate_indent_size(document) -> int:
    """Estimate the number of indentation spaces needed to pretty-print a document."""
    spaces, depth, nodes = 0, 0, [document]
    while nodes:
        containers = [value for value in nodes if isinstance(value, (dict, list))]
        spaces += 2 * depth * (len(nodes) + len(containers))
        nodes = [
            child
            for value in containers
            for child in (value.values() if isinstance(value, dict) else value)
        ]
        depth += 1
    return spaces


def _dump(document, pretty: bool) -> str:
    """Serialize a parsed document, using an explicit stack to support any nesting depth that the parser accepts."""
    chunks = []
    stack = [(document, "\n" if pretty else "")]
    indent, key_separator = ("  ", ": ") if pretty else ("", ":")
    while stack:
        value, newline_indent = stack.pop()
        if isinstance(value, _RawJson):
            chunks.append(value)
        elif not value or not isinstance(value, (dict, list)):
            chunks.append(json.dumps(value, ensure_ascii=False))
        else:
            is_object = isinstance(value, dict)
            opening, closing = "{}" if is_object else "[]"
            parts = []
            for key, child in value.items() if is_object else enumerate(value):
                key_prefix = (
                    json.dumps(key, ensure_ascii=False) + key_separator
                    if is_object
                    else ""
                )
                parts += [
                    _RawJson(
                        ("," if parts else opening)
                        + newline_indent
                        + indent
                        + key_prefix
                    ),
                    child,
                ]
            parts.append(_RawJson(newline_indent + closing))
            stack += [(part, newline_indent + indent) for part in reversed(parts)]
    # Lone surrogates cannot be encoded as UTF-8, so keep them escaped.
    return _LONE_SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", "".join(chunks))


def _replace_lone_surrogates(text: str) -> str:
    return _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)


def _pretty_print(text: str) -> str | None:
    document = _load(text)
    return (
        None
        if document is _NOT_JSON
        else _dump(document, pretty=_estimate_indent_size(document) < _LARGEST_VALUE)
    )


def _parse_members(text: str) -> list[dict] | None:
    document = _load(text)
    if not isinstance(document, dict):
        return None
    return [
        {"label": _replace_lone_surrogates(label), "value": _format_member_value(value)}
        for label, value in document.items()
    ]


def _format_member_value(value) -> str | None:
    if value is None:
        return None
    return (
        _replace_lone_surrogates(value)
        if isinstance(value, str)
        else _dump(value, pretty=False)
    )


def _count_fields(text: str, array_key: str | None) -> list[dict] | None:
    elements = _load(text)
    if array_key is not None:
        elements = elements.get(array_key) if isinstance(elements, dict) else None
    if not isinstance(elements, list):
        return None
    objects = [element for element in elements if isinstance(element, dict)]
    counts = Counter(
        (key, type(value)) for element in objects for key, value in element.items()
    )
    return [{"field": None, "json_type": None, "objects": len(objects)}] + [
        {
            "field": _replace_lone_surrogates(key),
            "json_type": _JSON_TYPES[value_type],
            "objects": count,
        }
        for (key, value_type), count in counts.items()
    ]
