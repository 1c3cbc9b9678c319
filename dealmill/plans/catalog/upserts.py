"""Jobs that merge the offer log into one catalog table at a time, or preview the changes.

Valid sightings are applied in ``arrival_id`` order. Each job reads its base catalog from ``catalog``, falling back to
``output`` and then ``source``. It publishes its table as the next version at ``output`` and reports rows by
``stored_id``, which is null for inserted rows. When a table references new rows of another table, their ids are
reserved, and the job for the referenced table writes the rows with those ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dealmill.functions.offers import ITEM_COLUMNS, category_label_keys
from dealmill.functions.text import label_key, true_condition_names
from dealmill.operators.rows import first_per_key, union_all
from dealmill.plans.catalog.changes import item_changes, logged_offers
from dealmill.plans.catalog.ids import (
    BRAND,
    CATEGORY,
    DEAL,
    ENTITIES,
    ITEM,
    Entity,
    assert_unique_ids,
    highest_ids,
    resolve_ids,
)
from dealmill.plans.catalog.merge import DEAL_LINKS, CatalogMerge, catalog_to_load
from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import open_tables


def item_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Upsert items from the offer log. An item's latest sighting overwrites all its columns, even with nulls."""
    return _merged_table(merge_log(spark, source, output, catalog, ITEM.table), ITEM)


def deal_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Upsert deals from the offer log.

    Status, prices and expiry come from the latest sighting. The item and start time are never updated.
    """
    merge = merge_log(spark, source, output, catalog, "deals")
    return merge.by_stored_id(merge.publish()["deals"])


def brand_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Insert new brands from the offer log and update existing labels to their latest spelling."""
    return _merged_table(merge_log(spark, source, output, catalog, BRAND.table), BRAND)


def category_get_or_create(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Insert new categories from the offer log, using the first spelling seen for each label."""
    merge = merge_log(spark, source, output, catalog, CATEGORY.table)
    return _merged_table(merge, CATEGORY).select(
        "stored_id", "label", "id_parent_category"
    )


def item_brand_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Link each item to its most recent brand in the offer log."""
    merge = merge_log(spark, source, output, catalog, "item_brands")
    return merge.with_key(
        merge.with_key(merge.publish()["item_brands"], ITEM), BRAND
    ).select(
        merge.stored_id(ITEM, "id_items").alias("stored_item_id"),
        "source_item_id",
        merge.stored_id(BRAND, "id_brands").alias("stored_brand_id"),
        "brand_key",
    )


def deal_brand_insert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Append and return the deal-brand links that are in the offer log but not yet in the catalog."""
    return _appended_links(
        merge_log(spark, source, output, catalog, "deal_brands"), "deal_brands"
    )


def category_link_insert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Append and return the deal-category links that are in the offer log but not yet in the catalog."""
    return _appended_links(
        merge_log(spark, source, output, catalog, "deal_categories"), "deal_categories"
    )


def surrogate_ids(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every item, deal, brand and category in the offer log to the id that a load would use for it."""
    catalog = open_tables(spark, source)
    keys = logged_offers(catalog).select(
        ITEM.key,
        DEAL.key,
        label_key(col("brand")).alias(BRAND.key),
        category_label_keys().alias(CATEGORY.key),
    )
    staged = run_concurrently(
        spark,
        {
            "keys": lambda: materialize(keys),
            "highest": lambda: highest_ids(
                catalog, [entity.table for entity in ENTITIES]
            ),
        },
    )

    def resolve_entity_ids(entity: Entity) -> DataFrame:
        key = explode(entity.key) if entity is CATEGORY else col(entity.key)
        natural_keys = staged["keys"].select(key.alias(entity.key)).dropna()
        return resolve_ids(
            catalog, entity, natural_keys, staged["highest"][entity.table]
        ).select(
            lit(entity.name).alias("entity"),
            col(entity.key).alias("natural_key"),
            "stored_id",
            "id",
        )

    return assert_unique_ids(union_all(map(resolve_entity_ids, ENTITIES)))


def item_change_set(spark: SparkSession, source: str) -> DataFrame:
    """Preview a load of the offer log: which items it would insert or update, and which columns it would change."""
    catalog = open_tables(spark, source)
    value_columns = [name for name in ITEM_COLUMNS if name != ITEM.key]
    stored_items = catalog["catalog_items"].where(isnotnull(ITEM.key))
    stored_items = stored_items.select(
        ITEM.key, col("id").alias("stored_id"), struct(*value_columns).alias("stored")
    )
    deduped_items = first_per_key(stored_items, [ITEM.key], "stored_id")

    changed_flags = {
        name: isnotnull("stored_id") & ~col(name).eqNullSafe(col(f"stored.{name}"))
        for name in value_columns
    }
    nulled_flags = {
        name: is_changed & isnull(name) for name, is_changed in changed_flags.items()
    }
    action = when(isnull("stored_id"), "insert").when(
        array_size("changed_columns") > 0, "update"
    )
    diff_columns = {
        "changed_columns": true_condition_names(changed_flags),
        "erased_columns": true_condition_names(nulled_flags),
    }
    return (
        item_changes(logged_offers(catalog))
        .join(deduped_items, ITEM.key, "left")
        .withColumns(diff_columns)
        .select(
            ITEM.key,
            "stored_id",
            action.otherwise("unchanged").alias("action"),
            *diff_columns,
        )
    )


def merge_log(
    spark: SparkSession,
    source: str,
    output: str | None,
    catalog: str | None,
    table: str,
) -> CatalogMerge:
    """Build a merge of the offer log at ``source`` into one catalog table, ready to publish at ``output``."""
    offers = logged_offers(open_tables(spark, source))
    return CatalogMerge(
        catalog_to_load(spark, source, output, catalog), offers, [table]
    )


def _merged_table(merge: CatalogMerge, entity: Entity) -> DataFrame:
    merged = merge.publish()[entity.table]
    return merged.withColumn("id", merge.stored_id(entity)).withColumnRenamed(
        "id", "stored_id"
    )


def _appended_links(merge: CatalogMerge, table: str) -> DataFrame:
    linked_entity = DEAL_LINKS[table]
    merge.publish()
    return merge.new_links(table).select(
        DEAL.key,
        col(linked_entity.key).alias("label_key"),
        merge.stored_id(DEAL, DEAL.pointer).alias("stored_deal_id"),
        merge.stored_id(linked_entity, linked_entity.pointer).alias(
            f"stored_{linked_entity.name}_id"
        ),
        col("first_arrival").alias("first_arrival_id"),
    )
