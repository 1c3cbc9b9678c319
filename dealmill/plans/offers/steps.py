"""Individual flattening steps, shown alongside their inputs, for tracing the lineage of a stored value.

Each job returns one row per sighting, or per exploded element, and applies the same expression as the catalog load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, greatest, lit

from dealmill.functions.offers import deal_values, item_field, item_values
from dealmill.plans.catalog.changes import logged_offers, named_brands, named_categories
from dealmill.plans.offers.cleaning import select_per_sighting, read_valid_sightings
from dealmill.sources.tables import open_tables


def first_item(spark: SparkSession, source: str) -> DataFrame:
    """Return the first variant of each sighting, valid or not, and the number of other variants that the load skips."""
    fields = {
        f"item_{name}": item_field(name)
        for name in ("id", "asin", "title", "list_price", "sale_price")
    }
    skipped_count = greatest(array_size("items.id") - 1, lit(0))
    return select_per_sighting(
        open_tables(spark, source)["offer_log"],
        {**fields, "other_variants": skipped_count},
    )


def item_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Extract the condition and color from the attribute list of each valid sighting."""
    return _select_derived_columns(
        spark, source, "source_item_id", "condition", "color"
    )


def photo_paths_json(spark: SparkSession, source: str) -> DataFrame:
    """Return the photo paths of each valid sighting as a JSON array."""
    return _select_derived_columns(spark, source, "source_item_id", "image_url")


def optional_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the description, features and specs of each valid sighting, with empty strings converted to null."""
    return _select_derived_columns(spark, source, "description", "features", "specs")


def deal_status(spark: SparkSession, source: str) -> DataFrame:
    """Derive the deal status from the sold-out flag of each valid sighting."""
    return _select_derived_columns(
        spark, source, "source_offer_id", "is_sold_out", "status"
    )


def expected_price(spark: SparkSession, source: str) -> DataFrame:
    """Derive the expected price from the list and sale prices of each valid sighting."""
    return _select_derived_columns(
        spark, source, "list_price", "sale_price", "price_expected"
    )


def branded_offers(spark: SparkSession, source: str) -> DataFrame:
    """List the valid sightings that have a brand label, with the brand's join key."""
    brands = named_brands(logged_offers(open_tables(spark, source))).withColumnRenamed(
        "arrival", "arrival_id"
    )
    return brands.select(
        "arrival_id", "source_offer_id", "source_item_id", "label", "brand_key"
    ).distinct()


def category_explode(spark: SparkSession, source: str) -> DataFrame:
    """Explode each valid sighting into one row per category label, with the category's join key."""
    categories = named_categories(logged_offers(open_tables(spark, source)))
    return categories.withColumnRenamed("arrival", "arrival_id").distinct()


def _select_derived_columns(
    spark: SparkSession, source: str, *column_names: str
) -> DataFrame:
    columns: dict[str, Column] = {
        **item_values(),
        **deal_values(),
        "is_sold_out": col("is_sold_out"),
    }
    return select_per_sighting(
        read_valid_sightings(spark, source),
        {name: columns[name] for name in column_names},
    )
