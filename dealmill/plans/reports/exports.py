"""Catalog exports: an HTML report, and JSON documents for a website or search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)

from dealmill.functions.cells import (
    MISSING,
    NO_IMAGE,
    format_features_cell,
    image_cell,
    link_cell,
    price_cell,
    build_table_row,
    text_cell,
    time_cell,
)
from dealmill.functions.free_json import indented
from dealmill.functions.strict_json import string_array
from dealmill.operators.numbering import with_row_number
from dealmill.operators.rows import single_row_df, union_all
from dealmill.plans.reports.listing import (
    get_brand_labels,
    get_category_labels,
    build_deal_listing,
    report_order,
    with_item,
)
from dealmill.sources.tables import Write, open_tables

# Report column headers, in display order.
COLUMN_HEADERS = [
    "ID",
    "Inserted",
    "Status",
    "Expected Price",
    "Discounted Price",
    "Expires",
    "Item Title",
    "Description",
    "Condition",
    "Color",
    "Categories",
    "Brand",
    "Image",
    "Offer URL",
    "Features",
]

HTML_HEADER = (
    '<!DOCTYPE html>\n<meta charset="utf-8">\n<title>Deals</title>\n'
    "<style>td, th { border-bottom: thin solid silver; vertical-align: top } img { width: 6em }</style>\n"
    f"<table>\n<tr>{''.join(f'<th>{title}</th>' for title in COLUMN_HEADERS)}</tr>"
)
HTML_FOOTER = "</table>"


def deals_report_html(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trust_features: bool = False,
) -> DataFrame:
    """Publish the deal report as an HTML table, and return its rows with their positions.

    The page is written to ``deals_report`` as text part files, to be concatenated in filename order.
    Each run becomes the current version. ``trust_features`` disables HTML escaping of the seller's feature markup.
    """
    # Render item cells before the join so they are computed once per item rather than once per deal.
    features_html = format_features_cell(
        col("features"), indented(col("features")), escape=not trust_features
    )
    item_cells = {
        **{
            name: text_cell(col(name))
            for name in ("title", "description", "condition", "color")
        },
        "image": image_cell(col("image_url")),
        "link": link_cell(col("source_url")),
        "features": features_html,
    }
    listing = build_deal_listing(
        open_tables(spark, source),
        [cell.alias(name) for name, cell in item_cells.items()],
    )
    row_html = build_table_row(
        [
            col("id").cast("string"),
            time_cell(col("timestamp_inserted")),
            text_cell(col("status")),
            price_cell(col("price_expected")),
            price_cell(col("price_discounted")),
            time_cell(col("timestamp_expires")),
            *map(col, ["title", "description", "condition", "color"]),
            text_cell(col("categories")),
            text_cell(col("brand")),
            *map(col, ["image", "link", "features"]),
        ]
    )
    missing_item_defaults = {**dict.fromkeys(item_cells, MISSING), "image": NO_IMAGE}
    rendered = listing.fillna(missing_item_defaults).select(
        "id", "brand", "timestamp_inserted", row_html.alias("html")
    )
    rows = with_row_number(rendered, report_order(), "position")

    header, footer = (
        single_row_df(spark, lit(text).alias("html"))
        for text in (HTML_HEADER, HTML_FOOTER)
    )
    page = union_all([header, rows.select("html"), footer])
    open_tables(spark, output).publish({"deals_report": Write(page, format="text")})
    return rows.select("position", "id", "brand", "html")


def deal_documents_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export deals to ``deal_documents`` as JSON Lines, and return the documents read back from the output."""
    catalog = open_tables(spark, source)
    links = union_all(
        [
            get_category_labels(catalog).select("id", col("label").alias("categories")),
            get_brand_labels(catalog).select("id", col("label").alias("brands")),
        ]
    )
    label_columns = ["categories", "brands"]
    deal_labels = links.groupBy("id").agg(
        *[sort_array(collect_set(name)).alias(name) for name in label_columns]
    )
    item_columns = ["title", string_array(col("image_url")).alias("photo_paths")]
    deal_columns = ["id", "status", "timestamp_inserted", "sale_price"]
    documents = (
        with_item(
            catalog["deals"].join(deal_labels, "id", "left"),
            catalog["catalog_items"],
            item_columns,
        )
        .withColumns(
            {name: coalesce(name, array()) for name in ("photo_paths", *label_columns)}
        )
        .select(
            *deal_columns, struct("title", "photo_paths").alias("item"), *label_columns
        )
    )
    published = open_tables(spark, output).publish(
        {"deal_documents": Write(documents, format="json")}
    )
    return published["deal_documents"].select(
        *deal_columns,
        col("item.title").alias("item_title"),
        "item.photo_paths",
        *label_columns,
    )
