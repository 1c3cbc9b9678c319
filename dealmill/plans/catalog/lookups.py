"""Standalone versions of the load's lookups, for tracing which row an offer log record would write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealmill.operators.joins import skew_join
from dealmill.operators.rows import union_all
from dealmill.plans.catalog.changes import logged_offers, named_brands, named_categories
from dealmill.plans.catalog.ids import (
    BRAND,
    CATEGORY,
    ENTITIES,
    ITEM,
    Entity,
    match_stored_ids,
    with_id,
)
from dealmill.plans.catalog.merge import CatalogMerge
from dealmill.plans.catalog.upserts import merge_log
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, open_tables


def one_row_per_key(spark: SparkSession, source: str) -> DataFrame:
    """Return the canonical stored id for each source id and label key, even when multiple rows share the key."""
    catalog = open_tables(spark, source)
    return union_all(
        match_stored_ids(catalog[entity.table], entity).select(
            lit(entity.name).alias("entity"),
            col(entity.key).alias("natural_key"),
            "stored_id",
        )
        for entity in ENTITIES
    )


def item_id_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the item of each valid offer log record; ``stored_id`` is null for new items."""
    catalog = open_tables(spark, source)
    return _lookup_stored_ids(
        catalog, logged_offers(catalog).select("arrival", ITEM.key), ITEM
    )


def category_id_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the category labels of each valid offer log record; ``stored_id`` is null for new categories."""
    catalog = open_tables(spark, source)
    return _lookup_stored_ids(
        catalog,
        named_categories(logged_offers(catalog)).drop("source_offer_id"),
        CATEGORY,
    )


def brand_id_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the post-merge brand id of each valid offer log record. Fails if a brand has no id."""
    catalog = open_tables(spark, source)
    offers_df = materialize(
        logged_offers(catalog).select("arrival", "brand").distinct()
    )
    merge = CatalogMerge(catalog, offers_df, ["brands"])
    return with_id(named_brands(offers_df), merge.ids[BRAND], BRAND, "id").select(
        col("arrival").alias("arrival_id"),
        "label",
        BRAND.key,
        merge.stored_id(BRAND).alias("stored_id"),
    )


def new_category_links(spark: SparkSession, source: str) -> DataFrame:
    """Return links between stored deals and stored categories that are in the offer log but not in the catalog."""
    merge = merge_log(spark, source, output=None, catalog=None, table="deal_categories")
    foreign_key_cols = [
        merge.stored_id(entity, entity.pointer).alias(entity.pointer)
        for entity in merge.ids
    ]
    return merge.new_links("deal_categories").select(*foreign_key_cols).dropna()


def _lookup_stored_ids(
    catalog: Tables, incoming_df: DataFrame, entity: Entity
) -> DataFrame:
    joined_df = skew_join(
        incoming_df.distinct(),
        match_stored_ids(catalog[entity.table], entity),
        [entity.key],
        "left",
    )
    return joined_df.select(*incoming_df.columns, "stored_id").withColumnRenamed(
        "arrival", "arrival_id"
    )
