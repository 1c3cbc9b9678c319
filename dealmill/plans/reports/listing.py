"""The deal report: every deal with its item, prices, categories and brand, newest first.

Category and brand links are aggregated per deal before joining to avoid fan-out. The large item text columns are
joined last and are never used as grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_first,
    col,
    collect_set,
    desc_nulls_last,
    explode_outer,
    get,
    isnotnull,
    sort_array,
    struct,
)

from dealmill.functions.text import label_key
from dealmill.sources.tables import Tables, open_tables

DEAL_COLUMNS = [
    "id",
    "timestamp_inserted",
    "status",
    "price_expected",
    "price_discounted",
    "timestamp_expires",
]


def deals_report(spark: SparkSession, source: str) -> DataFrame:
    """List every deal in the catalog at ``source``, once per brand, with its item and categories, newest first."""
    item_columns = [
        "description",
        "condition",
        "source_url",
        "source_start_date",
        "source_end_date",
        "color",
    ]
    aliased_columns = [
        col("title").alias("item_title"),
        col("features").alias("item_features"),
    ]
    listing = build_deal_listing(
        open_tables(spark, source), [*item_columns, *aliased_columns]
    )
    report = listing.select(
        *DEAL_COLUMNS,
        "item_title",
        *item_columns,
        "categories",
        "brand",
        "item_features",
    )
    return report.orderBy(*report_order())


def report_order() -> list[Column]:
    """Return the sort keys: start time descending with nulls last, then id and brand as deterministic tiebreakers."""
    return [desc_nulls_last("timestamp_inserted"), asc("id"), asc_nulls_first("brand")]


def build_deal_listing(
    catalog: Tables, item_columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per deal and ``brand``, with the deal columns, ``categories`` and the given item columns."""
    labelled_deals = with_brands(with_categories(catalog["deals"], catalog), catalog)
    return with_item(labelled_deals, catalog["catalog_items"], item_columns)


def with_item(
    deals: DataFrame, items: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Left join the given item columns on ``id_items``. Adaptive query execution handles skewed item keys."""
    return deals.join(
        items.select(col("id").alias("id_items"), *columns), "id_items", "left"
    )


def with_item_title(small_df: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_title`` to a small materialized table. A semi join filters the items first to avoid shuffling them."""
    matched_items = items.join(
        small_df.select(col("id_items").alias("id")), "id", "left_semi"
    )
    return with_item(small_df, matched_items, [col("title").alias("item_title")])


def with_categories(deals: DataFrame, catalog: Tables) -> DataFrame:
    """Add ``categories``: comma-separated labels, deduplicated and sorted by label key, or null if there are none."""
    deal_labels = _collect_labels_per_deal(
        get_category_labels(catalog).where(isnotnull("label"))
    )
    return deals.join(
        deal_labels.select("id", array_join("labels", ",").alias("categories")),
        "id",
        "left",
    )


def with_brands(deals: DataFrame, catalog: Tables) -> DataFrame:
    """Return one row per deal and brand label key. ``brand`` is null if the link, brand or label is missing."""
    labelled_deals = deals.join(
        _collect_labels_per_deal(get_brand_labels(catalog)), "id", "left"
    )
    return labelled_deals.withColumn("brand", explode_outer("labels")).drop("labels")


def get_category_labels(catalog: Tables) -> DataFrame:
    """Return the deal ``id`` and ``label`` for each category link; the label is null if the category is missing."""
    return _join_labels(
        catalog["deal_categories"], catalog["categories"], "id_categories"
    )


def get_brand_labels(catalog: Tables) -> DataFrame:
    """Return the deal ``id`` and ``label`` for each brand link; the label is null if the brand is missing."""
    return _join_labels(catalog["deal_brands"], catalog["brands"], "id_brands")


def _join_labels(links: DataFrame, label_lookup: DataFrame, join_key: str) -> DataFrame:
    joined = links.join(
        label_lookup.select(col("id").alias(join_key), "label"), join_key, "left"
    )
    return joined.select(col("id_deals").alias("id"), join_key, "label")


def _collect_labels_per_deal(links: DataFrame) -> DataFrame:
    """Collect each deal's ``labels`` sorted by label key, keeping the lexicographically smallest label per key.

    The collected set is bounded by the number of distinct labels, regardless of how many links a deal has.
    """

    def is_first_for_key(entry: Column, index: Column) -> Column:
        return (index == 0) | ~entry["key"].eqNullSafe(
            get("spellings", index - 1)["key"]
        )

    sorted_labels = sort_array(
        collect_set(struct(label_key(col("label")).alias("key"), "label"))
    )
    deal_labels = links.groupBy("id").agg(sorted_labels.alias("spellings"))
    return deal_labels.select(
        "id", F.filter("spellings", is_first_for_key)["label"].alias("labels")
    )
