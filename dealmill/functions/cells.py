"""Format catalog values as HTML table cells. Every cell is safe to embed and never null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    day,
    lit,
    lpad,
    minute,
    month,
    nullif,
    replace,
    second,
    when,
    year,
)

from dealmill.functions.strict_json import leading_string

MISSING = "N/A"
NO_IMAGE = "No Image"

# The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def escape_html(text: Column) -> Column:
    """Escape special characters for use in HTML text and attributes."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def text_cell(text: Column) -> Column:
    """Return the escaped text, or ``N/A`` if it is null or empty."""
    return when(text != "", escape_html(text)).otherwise(MISSING)


def price_cell(price: Column) -> Column:
    """Format a price like ``$1234.00``, without a thousands separator."""
    return coalesce(
        concat(lit("$"), price.cast("decimal(12,2)").cast("string")), lit(MISSING)
    )


def time_cell(time: Column) -> Column:
    """Format a UTC timestamp like ``3/9/2025, 1:05:00 PM``, field by field to avoid session time zone shifts."""
    hour = F.hour(time)
    date_str = concat_ws("/", month(time), day(time), year(time))
    time_str = concat_ws(
        ":",
        (hour + 11) % 12 + 1,
        lpad(minute(time), 2, "0"),
        lpad(second(time), 2, "0"),
    )
    formatted = concat(
        date_str, lit(", "), time_str, when(hour < 12, " AM").otherwise(" PM")
    )
    return when(time.isNotNull(), formatted).otherwise(MISSING)


def image_cell(image_url: Column) -> Column:
    """Build an ``<img>`` tag for the first path in an item's JSON array of photo paths."""
    tag = _wrap_text(
        '<img src="', escape_html(leading_string(image_url)), '" alt="Deal Image">'
    )
    return coalesce(tag, lit(NO_IMAGE))


def link_cell(url: Column) -> Column:
    """Build a link to the seller's offer page."""
    link = _wrap_text('<a href="', escape_html(url), '" target="_blank">View offer</a>')
    return when(url != "", link).otherwise(MISSING)


def format_features_cell(
    features: Column, indented_json: Column, escape: bool = True
) -> Column:
    """Render ``indented_json`` in a ``<pre>`` block, falling back to the raw features when it is null.

    ``escape=False`` preserves the seller's markup and should only be used when that markup is trusted.
    """
    if escape:
        features = escape_html(features)
        indented_json = escape_html(indented_json)
    return coalesce(
        _wrap_text("<pre>", indented_json, "</pre>"),
        nullif(features, lit("")),
        lit(MISSING),
    )


def build_table_row(cells: Sequence[Column]) -> Column:
    """Build a ``<tr>`` element from the given cells."""
    return _wrap_text("<tr><td>", concat_ws("</td><td>", *cells), "</td></tr>")


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))
