"""Derive each catalog table's changes from a sequence of offers, deduplicated to one row per key.

Applying offers sequentially keeps either the first or the last value of each column per key. Each table's changes are
therefore a single aggregation ordered by ``arrival``, and duplicate offers have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, min_by, posexplode, struct

from dealmill.functions.offers import (
    ITEM_COLUMNS,
    deal_values,
    is_valid_offer,
    item_values,
)
from dealmill.functions.text import blank_to_null, label_key
from dealmill.operators.rows import first_per_key, last_per_key
from dealmill.sources.tables import Tables

# A deal's item and start time are set only on insert; the other columns are updated from the latest offer.
DEAL_INSERT_ONLY_COLUMNS = ["source_item_id", "timestamp_inserted"]
DEAL_UPDATE_COLUMNS = [
    "status",
    "price_expected",
    "price_discounted",
    "timestamp_expires",
    "list_price",
    "sale_price",
]


def flatten_offers(
    offers: DataFrame, arrival: Column, *extra_cols: Column
) -> DataFrame:
    """Flatten decoded offers into catalog columns, plus ``arrival``, the order in which they are applied."""
    column_exprs = {
        "arrival": arrival,
        **item_values(),
        **deal_values(),
        "brand": blank_to_null(col("brand_name")),
        "categories": col("categories"),
    }
    return offers.select(
        *[expr.alias(name) for name, expr in column_exprs.items()], *extra_cols
    )


def logged_offers(tables: Tables) -> DataFrame:
    """Return the valid offer log records as flattened offers."""
    return flatten_offers(
        tables["offer_log"].where(is_valid_offer()), col("arrival_id")
    )


def named_brands(offers: DataFrame) -> DataFrame:
    """Return the flattened offers that have a brand, adding its ``label`` and ``brand_key``."""
    brand = col("brand")
    return offers.where(brand.isNotNull()).withColumns(
        {"label": brand, "brand_key": label_key(brand)}
    )


def named_categories(offers: DataFrame) -> DataFrame:
    """Explode flattened offers into one row per category, with its ``position``, ``label`` and ``category_key``."""
    labels_df = offers.select(
        "arrival",
        "source_offer_id",
        posexplode("categories").alias("position", "label"),
    )
    return labels_df.where(isnotnull("label")).withColumn(
        "category_key", label_key(col("label"))
    )


def item_changes(offers: DataFrame) -> DataFrame:
    """Return the latest values for each item, including nulls."""
    return last_per_key(
        offers.select("arrival", *ITEM_COLUMNS), ["source_item_id"], "arrival"
    ).drop("arrival")


def deal_changes(offers: DataFrame) -> DataFrame:
    """Return the earliest ``DEAL_INSERT_ONLY_COLUMNS`` and latest ``DEAL_UPDATE_COLUMNS`` values for each offer."""
    return (
        offers.groupBy("source_offer_id")
        .agg(
            min_by(struct(*DEAL_INSERT_ONLY_COLUMNS), "arrival").alias("first"),
            max_by(struct(*DEAL_UPDATE_COLUMNS), "arrival").alias("last"),
        )
        .select("source_offer_id", "first.*", "last.*")
    )


def brand_changes(offers: DataFrame) -> DataFrame:
    """Return the latest label for each brand key."""
    labels_df = (
        named_brands(offers)
        .groupBy("brand_key", "label")
        .agg(F.max("arrival").alias("arrival"))
    )
    return last_per_key(labels_df, ["brand_key"], "arrival").drop("arrival")


def category_changes(offers: DataFrame) -> DataFrame:
    """Return the earliest label for each category key."""
    labels_df = named_categories(offers).select(
        "category_key", "label", struct("arrival", "position").alias("place")
    )
    return first_per_key(labels_df, ["category_key"], "place").drop("place")


def item_brand_changes(offers: DataFrame) -> DataFrame:
    """Return the latest brand for each item. Offers without a brand leave the link unchanged."""
    brands_df = named_brands(offers).select("source_item_id", "brand_key", "arrival")
    return last_per_key(brands_df, ["source_item_id"], "arrival").drop("arrival")


def deal_brand_changes(offers: DataFrame) -> DataFrame:
    """Return each distinct offer-brand pair with its first arrival."""
    return (
        named_brands(offers)
        .groupBy("source_offer_id", "brand_key")
        .agg(F.min("arrival").alias("first_arrival"))
    )


def deal_category_changes(offers: DataFrame) -> DataFrame:
    """Return each distinct offer-category pair with its first arrival."""
    categories_df = named_categories(offers)
    return categories_df.groupBy("source_offer_id", "category_key").agg(
        F.min("arrival").alias("first_arrival")
    )


CHANGES = {
    "catalog_items": item_changes,
    "deals": deal_changes,
    "brands": brand_changes,
    "categories": category_changes,
    "deal_categories": deal_category_changes,
    "deal_brands": deal_brand_changes,
    "item_brands": item_brand_changes,
}
