"""Column expressions that validate parsed offers and map them to catalog columns.

The expressions read the columns in ``schemas.OFFER_JSON_FIELDS``. An offer's item is its first variant.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    get,
    isnull,
    lit,
    to_json,
    transform,
    when,
)

from dealmill.functions.dates import parse_date_text
from dealmill.functions.text import blank_to_null, fits_column_type, label_key
from dealmill.schemas import TABLE_SCHEMAS, TEXT_TYPES, WHOLE_PRICE_TYPE
from dealmill.session import built_once

ITEM_COLUMNS = [name for name in TABLE_SCHEMAS["catalog_items"] if name != "id"]
PHOTO_FOLDER = "images"

# Offer fields read during a catalog load.
LOADED_FIELDS = [
    "offer_id",
    "url",
    "full_title",
    "brand_name",
    "categories",
    "start_date",
    "end_date",
    "is_sold_out",
    "features",
    "specs",
    "write_up_body",
    "items.id",
    "items.asin",
    "items.list_price",
    "items.sale_price",
    "items.attributes",
    "items.photos.url",
]


def item_field(name: str) -> Column:
    """Return a field of the first variant, or null if there are no variants. Only that field is read from the files."""
    return get("items", 0)[name]


def attribute_value(attributes: Column, key: str) -> Column:
    """Return the value of the first exact key match. An empty value becomes null even if later attributes match."""
    return blank_to_null(
        get(attributes["value"], array_position(attributes["key"], key).cast("int") - 1)
    )


def photo_urls() -> Column:
    """Return the item's photo URLs in order, with null for photos that have no URL."""
    return item_field("photos")["url"]


def photo_path(item_id: Column, index: Column) -> Column:
    """Build the catalog storage path for the item's photo at ``index``."""
    return concat(
        lit(f"{PHOTO_FOLDER}/"),
        item_id,
        lit("_photo"),
        index.cast("string"),
        lit(".jpg"),
    )


def category_label_keys() -> Column:
    """Return the distinct label keys of the offer's categories."""
    return array_distinct(transform(array_compact("categories"), label_key))


def offer_status(is_sold_out: Column) -> Column:
    """Return ``sold out`` if the flag is true, otherwise ``live``, regardless of the offer's dates."""
    return when(is_sold_out, "sold out").otherwise("live")


def regular_price(list_price: Column, sale_price: Column) -> Column:
    """Return the list price, falling back to the sale price if the list price is null or zero."""
    return when(list_price != 0, list_price).otherwise(sale_price)


@built_once
def item_values() -> Mapping[str, Column]:
    """Return the twelve ``catalog_items`` columns derived from an offer, in schema order."""
    columns = {
        **_item_text_columns(),
        "source_start_date": parse_date_text(col("start_date")),
        "source_end_date": parse_date_text(col("end_date")),
    }
    return {name: columns[name] for name in ITEM_COLUMNS}


@built_once
def deal_values() -> Mapping[str, Column]:
    """Return the ``deals`` columns derived from an offer, with the item's source id in place of its surrogate key."""
    list_price = item_field("list_price")
    sale_price = item_field("sale_price")
    return {
        "source_offer_id": col("offer_id"),
        "source_item_id": item_field("id"),
        "timestamp_inserted": parse_date_text(col("start_date")),
        "status": offer_status(col("is_sold_out")),
        "price_expected": regular_price(list_price, sale_price).cast(WHOLE_PRICE_TYPE),
        "price_discounted": sale_price.cast(WHOLE_PRICE_TYPE),
        "timestamp_expires": parse_date_text(col("end_date")),
        "list_price": list_price,
        "sale_price": sale_price,
    }


def categories_fit(categories: Column) -> Column:
    """Check that every label is within the size limit of ``categories.label``. A null array is valid."""
    return categories.isNull() | forall(
        categories,
        lambda label: fits_column_type(label, TEXT_TYPES["categories"]["label"]),
    )


@built_once
def reject_reason() -> Column:
    """Return the rejection reason for the first failed validation check, or null if the offer is valid."""
    within_size_limits = reduce(
        and_,
        [
            fits_column_type(col("offer_id"), TEXT_TYPES["deals"]["source_offer_id"]),
            fits_column_type(col("brand_name"), TEXT_TYPES["brands"]["label"]),
            categories_fit(col("categories")),
            *[
                fits_column_type(text, TEXT_TYPES["catalog_items"][name])
                for name, text in _item_text_columns().items()
            ],
        ],
    )
    return (
        when(coalesce(array_size("items.id"), lit(0)) == 0, "no_items")
        .when(isnull("offer_id") | isnull(item_field("id")), "no_key")
        .when(isnull(photo_urls()), "no_photos")
        .when(isnull(item_field("attributes")), "no_attributes")
        .when(~within_size_limits, "too_long")
    )


def is_valid_offer() -> Column:
    """Check whether an offer passes catalog validation."""
    return reject_reason().isNull()


def _item_text_columns() -> dict[str, Column]:
    item_id = item_field("id")
    attributes = item_field("attributes")
    return {
        "source_item_id": item_id,
        "title": col("full_title"),
        "description": blank_to_null(col("write_up_body")),
        "condition": attribute_value(attributes, "Condition"),
        "image_url": to_json(
            transform(photo_urls(), lambda _, index: photo_path(item_id, index))
        ),
        "source_url": col("url"),
        "asin": item_field("asin"),
        "color": attribute_value(attributes, "Color"),
        "features": blank_to_null(col("features")),
        "specs": blank_to_null(col("specs")),
    }
