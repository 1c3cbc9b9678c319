"""Individual join and formatting steps of the deal report, for consumers that need only part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealmill.functions.cells import (
    image_cell,
    link_cell,
    price_cell,
    text_cell,
    time_cell,
)
from dealmill.operators.numbering import with_row_number
from dealmill.plans.reports.listing import (
    get_brand_labels,
    get_category_labels,
    build_deal_listing,
    report_order,
    with_brands,
    with_categories,
    with_item,
)
from dealmill.sources.tables import open_tables


def deal_item_join(spark: SparkSession, source: str) -> DataFrame:
    """Left join deals to their items. Item columns are null when the item is missing."""
    catalog = open_tables(spark, source)
    item_columns = ["source_item_id", "title", "condition", "color"]
    return with_item(catalog["deals"], catalog["catalog_items"], item_columns).select(
        "id", "id_items", *item_columns
    )


def deal_category_join(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per deal-category link, or one row with nulls for a deal without links."""
    catalog = open_tables(spark, source)
    return (
        catalog["deals"].select("id").join(get_category_labels(catalog), "id", "left")
    )


def deal_brand_join(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per deal-brand link, or one row with nulls for a deal without links."""
    catalog = open_tables(spark, source)
    return catalog["deals"].select("id").join(get_brand_labels(catalog), "id", "left")


def category_list(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal with its distinct category labels as a sorted, comma-separated string."""
    catalog = open_tables(spark, source)
    return with_categories(catalog["deals"].select("id"), catalog)


def report_grain(spark: SparkSession, source: str) -> DataFrame:
    """Return the report's grain: one row per deal and brand."""
    catalog = open_tables(spark, source)
    return with_brands(catalog["deals"].select("id"), catalog)


def newest_first(spark: SparkSession, source: str) -> DataFrame:
    """Number the report rows from newest to oldest for pagination."""
    catalog = open_tables(spark, source)
    report_rows = with_brands(
        catalog["deals"].select("id", "timestamp_inserted"), catalog
    )
    return with_row_number(report_rows, report_order(), "position")


def display_prices(spark: SparkSession, source: str) -> DataFrame:
    """Format each deal's expected and discounted prices for the report."""
    cells = [
        price_cell(col(name)).alias(name)
        for name in ("price_expected", "price_discounted")
    ]
    return open_tables(spark, source)["deals"].select("id", *cells)


def display_dates(spark: SparkSession, source: str) -> DataFrame:
    """Format each deal's start and expiry timestamps for the report."""
    cells = [
        time_cell(col(name)).alias(name)
        for name in ("timestamp_inserted", "timestamp_expires")
    ]
    return open_tables(spark, source)["deals"].select("id", *cells)


def display_defaults(spark: SparkSession, source: str) -> DataFrame:
    """HTML-escape the report's optional text columns and fill missing values with ``N/A``."""
    item_columns = ["description", "condition", "color"]
    cells = [
        text_cell(col(name)).alias(name)
        for name in (*item_columns, "categories", "brand")
    ]
    return build_deal_listing(open_tables(spark, source), item_columns).select(
        "id", *cells
    )


def display_links(spark: SparkSession, source: str) -> DataFrame:
    """Render the HTML image tag and offer link for each item."""
    cells = [
        image_cell(col("image_url")).alias("image"),
        link_cell(col("source_url")).alias("link"),
    ]
    return open_tables(spark, source)["catalog_items"].select("id", *cells)
