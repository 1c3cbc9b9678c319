"""Explicit schemas for the raw input tables, the seller's JSON and the stored catalog. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

PRICE_TYPE = "decimal(10,2)"
WHOLE_PRICE_TYPE = "decimal(10,0)"
# All timestamps are timezone-naive UTC, so results do not depend on the session time zone.
TIME = "timestamp_ntz"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class JsonField:
    """A field in the seller's JSON: its source ``key`` and either a Spark type or the fields of its array elements."""

    key: str
    holds: str | Mapping[str, JsonField] = "string"

    def spark_type(self, as_sent: bool = False) -> str:
        """Return the Spark type with internal names, or source JSON keys if ``as_sent``. Either casts to the other."""
        if isinstance(self.holds, str):
            return self.holds
        nested = {
            field.key if as_sent else name: field.spark_type(as_sent)
            for name, field in self.holds.items()
        }
        return f"array<struct<{to_ddl(nested)}>>"

    def only(self, paths: Iterable[str]) -> JsonField:
        """Return a copy pruned to the given field paths, such as ``url`` or ``items.id``, so parsing skips the rest."""
        nested: dict[str, list[str]] = {}
        for path in paths:
            name, _, rest = path.partition(".")
            nested.setdefault(name, []).append(rest)
        pruned = {
            name: self.holds[name] if "" in rest else self.holds[name].only(rest)
            for name, rest in nested.items()
        }
        return JsonField(self.key, pruned)


_STRING_ARRAY_TYPE = "array<string>"
_PRICE_RANGE_TYPE = f"struct<Minimum:{PRICE_TYPE},Maximum:{PRICE_TYPE}>"

_PHOTO_FIELDS = {
    "url": JsonField("Url"),
    "caption": JsonField("Caption"),
    "tags": JsonField("Tags", _STRING_ARRAY_TYPE),
    "height": JsonField("Height", "int"),
    "width": JsonField("Width", "int"),
}

_VARIANT_FIELDS = {
    "id": JsonField("Id"),
    "asin": JsonField("Asin"),
    "title": JsonField("Title"),
    "list_price": JsonField("ListPrice", PRICE_TYPE),
    "sale_price": JsonField("SalePrice", PRICE_TYPE),
    "attributes": JsonField(
        "Attributes", {"key": JsonField("Key"), "value": JsonField("Value")}
    ),
    "photos": JsonField("Photos", _PHOTO_FIELDS),
}

_SHIPPING_METHOD_FIELDS = {
    "name": JsonField("Name"),
    "exclude_po_box": JsonField("ExcludePOBox", "boolean"),
    "excluded_states": JsonField("ExcludedStates", _STRING_ARRAY_TYPE),
    "excluded_postal_codes": JsonField("ExcludedPostalCodes", _STRING_ARRAY_TYPE),
}

# Offer detail fields that are stored in the offer log.
OFFER_JSON_FIELDS = {
    "offer_id": JsonField("OfferId"),
    "event_id": JsonField("EventId"),
    "win": JsonField("Win"),
    "url": JsonField("Url"),
    "full_title": JsonField("FullTitle"),
    "brand_name": JsonField("BrandName"),
    "categories": JsonField("Categories", _STRING_ARRAY_TYPE),
    "start_date": JsonField("StartDate"),
    "end_date": JsonField("EndDate"),
    "is_sold_out": JsonField("IsSoldOut", "boolean"),
    "features": JsonField("Features"),
    "specs": JsonField("Specs"),
    "write_up_body": JsonField("WriteUpBody"),
    "purchase_limit": JsonField("PurchaseLimit", "int"),
    "percentage_remaining": JsonField("PercentageRemainingBlurred", "int"),
    "items": JsonField("Items", _VARIANT_FIELDS),
    "shipping_methods": JsonField("ShippingMethods", _SHIPPING_METHOD_FIELDS),
}

# All offer detail fields. ``id`` is the fallback when ``offer_id`` is missing.
DETAIL_JSON_FIELDS = {
    **OFFER_JSON_FIELDS,
    "id": JsonField("Id"),
    "slug": JsonField("Slug"),
    "title": JsonField("Title"),
    "subtitle": JsonField("Subtitle"),
    "photos": JsonField("Photos", _PHOTO_FIELDS),
}

FEED_ENTRY_JSON_FIELDS = {
    "offer_id": JsonField("OfferId"),
    "title": JsonField("Title"),
    "subtitle": JsonField("Subtitle"),
    "condition": JsonField("Condition"),
    "photo": JsonField("Photo"),
    "url": JsonField("Url"),
    "forum_url": JsonField("ForumUrl"),
    "categories": JsonField("Categories", _STRING_ARRAY_TYPE),
    "start_date": JsonField("StartDate"),
    "end_date": JsonField("EndDate"),
    "list_price": JsonField("ListPrice", _PRICE_RANGE_TYPE),
    "sale_price": JsonField("SalePrice", _PRICE_RANGE_TYPE),
    "is_sold_out": JsonField("IsSoldOut", "boolean"),
    "is_featured": JsonField("IsFeatured", "boolean"),
    "is_app_only": JsonField("IsAvailableOnMobileAppOnly", "boolean"),
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "feed_pages": {
        "run_id": "bigint",
        "page": "int",
        "fetched_at": TIME,
        "http_status": "int",
        "body": "string",
    },
    "offer_responses": {
        "response_id": "bigint",
        "run_id": "bigint",
        "fetched_at": TIME,
        "http_status": "int",
        "body": "string",
    },
    "offer_log": {
        "arrival_id": "bigint",
        "fetched_at": TIME,
        **{name: field.spark_type() for name, field in OFFER_JSON_FIELDS.items()},
    },
    "photo_files": {
        "url": "string",
        "fetched_at": TIME,
        "http_status": "int",
        "content": "binary",
    },
    "catalog_items": {
        "id": "bigint",
        "source_item_id": "string",
        "title": "string",
        "description": "string",
        "condition": "string",
        "image_url": "string",
        "source_url": "string",
        "source_start_date": TIME,
        "source_end_date": TIME,
        "asin": "string",
        "color": "string",
        "features": "string",
        "specs": "string",
    },
    "deals": {
        "id": "bigint",
        "source_offer_id": "string",
        "id_items": "bigint",
        "timestamp_inserted": TIME,
        "status": "string",
        "price_expected": WHOLE_PRICE_TYPE,
        "price_discounted": WHOLE_PRICE_TYPE,
        "timestamp_expires": TIME,
        "list_price": PRICE_TYPE,
        "sale_price": PRICE_TYPE,
    },
    "brands": {
        "id": "bigint",
        "label": "string",
        "website": "string",
        "relationship": "string",
    },
    "categories": {"id": "bigint", "id_parent_category": "bigint", "label": "string"},
    "deal_categories": {
        "id": "bigint",
        "id_deals": "bigint",
        "id_categories": "bigint",
    },
    "deal_brands": {"id": "bigint", "id_deals": "bigint", "id_brands": "bigint"},
    "item_brands": {"id_items": "bigint", "id_brands": "bigint"},
    "user_deals": {
        "id": "bigint",
        "timestamp_inserted": TIME,
        "id_users": "bigint",
        "id_deals": "bigint",
        "type": "string",
    },
}

CATALOG_TABLES = (
    "catalog_items",
    "deals",
    "brands",
    "categories",
    "deal_categories",
    "deal_brands",
    "item_brands",
)

# Maps each foreign key in the catalog, as (table, column), to the table it references.
FOREIGN_KEYS = {
    ("deals", "id_items"): "catalog_items",
    ("categories", "id_parent_category"): "categories",
    ("deal_categories", "id_deals"): "deals",
    ("deal_categories", "id_categories"): "categories",
    ("deal_brands", "id_deals"): "deals",
    ("deal_brands", "id_brands"): "brands",
    ("item_brands", "id_items"): "catalog_items",
    ("item_brands", "id_brands"): "brands",
}

# Database types of the catalog's text columns: varchar(n) holds n code points, text holds 65,535 bytes.
TEXT_TYPES = {
    "catalog_items": {
        "source_item_id": "varchar(50)",
        "title": "varchar(300)",
        "description": "text",
        "condition": "varchar(50)",
        "image_url": "varchar(500)",
        "source_url": "varchar(500)",
        "asin": "varchar(50)",
        "color": "varchar(50)",
        "features": "text",
        "specs": "text",
    },
    "deals": {"source_offer_id": "varchar(36)"},
    "brands": {"label": "varchar(300)", "website": "varchar(300)"},
    "categories": {"label": "varchar(300)"},
}

# Allowed values for the catalog's enum columns.
ALLOWED_VALUES = {
    "deals": {"status": ("upcoming", "live", "sold out", "expired", "invalid")},
    "brands": {"relationship": ("standard", "sponsor", "preferred", "popular")},
}
