"""Catalog maintenance jobs: status refresh, deduplication, expired deal purge and column type migration.

Each job publishes the next version of the catalog at ``output``; until then readers see the previous one.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    when,
)

from dealmill.functions.dates import time_literal
from dealmill.functions.text import cast_or_null, fits_column_type, true_condition_names
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import union_all
from dealmill.plans.catalog.ids import (
    CATEGORY,
    DEAL,
    Entity,
    ids_ever_used,
    match_stored_ids,
)
from dealmill.plans.defaults import AS_OF, PURGE_CUTOFF
from dealmill.schemas import TEXT_TYPES
from dealmill.session import run_concurrently
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, Write, open_tables


def deal_status_refresh(
    spark: SparkSession, source: str, output: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Recompute deal statuses at ``as_of``, since a load only writes live or sold out."""
    catalog = open_tables(spark, source).continued_at(output)
    deals, status = catalog["deals"], status_at(as_of)
    catalog.publish({"deals": deals.withColumn("status", status)})
    return deals.select(
        "id", col("status").alias("old_status"), status.alias("new_status")
    ).withColumn("changed", ~col("old_status").eqNullSafe(col("new_status")))


def merge_duplicate_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate deals and categories by natural key, keeping the lowest id, and return the category links.

    Category links, brand links and parent references are remapped to the surviving ids, and orphaned category links
    are dropped. The ``folded_ids`` table maps each duplicate id to its surviving id for downstream consumers.
    """
    catalog = open_tables(spark, source).continued_at(output)
    staged = run_concurrently(
        spark,
        {
            DEAL: partial(_map_to_survivors, catalog["deals"], DEAL),
            CATEGORY: partial(_map_to_survivors, catalog["categories"], CATEGORY),
            "marks": partial(ids_ever_used, catalog, ["deals", "categories"]),
        },
    )
    duplicates = {
        entity: staged[entity].where(col("id") != col("survivor"))
        for entity in (DEAL, CATEGORY)
    }
    links = _remap_foreign_key(
        _remap_foreign_key(
            catalog["deal_categories"], "id_categories", staged[CATEGORY]
        ),
        "id_deals",
        staged[DEAL],
    )
    deduplicated_links = materialize(
        links.groupBy("id_deals", "id_categories").agg(
            F.min("id").alias("id"), F.count("*").alias("links_folded")
        )
    )

    id_map = union_all(
        df.withColumn("table", lit(entity.table)) for entity, df in duplicates.items()
    )
    tables = {
        "deals": catalog["deals"].join(duplicates[DEAL], "id", "left_anti"),
        "categories": _surviving_categories(
            catalog["categories"], duplicates[CATEGORY]
        ),
        "deal_categories": deduplicated_links.select(*links.columns),
        "folded_ids": Write(id_map, "append"),
    }
    if "deal_brands" in catalog:
        tables["deal_brands"] = _remap_foreign_key(
            catalog["deal_brands"], "id_deals", duplicates[DEAL], "left"
        )
    catalog.publish(tables, **staged["marks"])
    return deduplicated_links


def catalog_purge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = PURGE_CUTOFF,
) -> DataFrame:
    """Delete deals that expired before ``cutoff``, along with orphaned items and links.

    Returns before and after row counts for each of the five tables, computed from the written data.
    """
    catalog = open_tables(spark, source).continued_at(output)
    expires_at = col("timestamp_expires")
    deals = catalog["deals"].where(
        expires_at.isNull() | (expires_at >= time_literal(cutoff))
    )
    items = catalog["catalog_items"].join(
        deals.select(col("id_items").alias("id")).distinct(), "id", "left_semi"
    )

    def filter_links(table: str, foreign_key: str, parent_df: DataFrame) -> DataFrame:
        links = catalog[table]
        return links.join(
            parent_df.select(col("id").alias(foreign_key)), foreign_key, "left_semi"
        ).select(*links.columns)

    retained_tables = {
        "deals": deals,
        "catalog_items": items,
        "deal_categories": filter_links("deal_categories", "id_deals", deals),
        "deal_brands": filter_links("deal_brands", "id_deals", deals),
        "item_brands": filter_links("item_brands", "id_items", items),
    }
    return _publish_remaining(catalog, retained_tables)


def catalog_reset(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Truncate the deal and item tables and all their link tables. Brands and categories are preserved."""
    catalog = open_tables(spark, source).continued_at(output)
    tables_to_truncate = [
        "deals",
        "catalog_items",
        "deal_categories",
        "deal_brands",
        "item_brands",
        "item_features",
    ]
    return _publish_remaining(
        catalog,
        {
            table: catalog[table].limit(0)
            for table in tables_to_truncate
            if table in catalog
        },
    )


def item_column_migration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Losslessly migrate item columns to the given types, which default to their declared types.

    A type is ``varchar(n)``, ``text`` or a Spark type. Valid rows become the new ``catalog_items``. Invalid rows are
    quarantined in ``misfit_items_<new version number>`` with their original values and types, plus the names of the
    columns that failed validation.
    """
    column_types = column_types or TEXT_TYPES["catalog_items"]
    catalog = open_tables(spark, source).continued_at(output)
    old_types = dict(catalog["catalog_items"].dtypes)
    invalid_columns = true_condition_names(
        {
            name: ~fits_column_type(col(name), new_type, old_types[name])
            for name, new_type in column_types.items()
        }
    )
    items = catalog["catalog_items"].withColumn("misfits", invalid_columns)
    is_valid = array_size("misfits") == 0
    cast_columns = {
        name: cast_or_null(col(name), column_type)
        for name, column_type in column_types.items()
    }
    valid_items = items.where(is_valid).withColumns(cast_columns).drop("misfits")
    quarantine_table = f"misfit_items_{catalog.version + 1}"
    migrated = catalog.publish(
        {"catalog_items": valid_items, quarantine_table: items.where(~is_valid)},
        **ids_ever_used(catalog, ["catalog_items"]),
    )
    outcomes = {
        "migrated": migrated["catalog_items"].withColumn(
            "misfits", array().cast("array<string>")
        ),
        "quarantined": migrated[quarantine_table],
    }
    return union_all(
        df.select("id", lit(outcome).alias("outcome"), "misfits", "title")
        for outcome, df in outcomes.items()
    )


def compact_tables(
    spark: SparkSession, source: str, least_folders: int = 2
) -> DataFrame:
    """Compact each table at ``source`` with at least ``least_folders`` data and upsert folders into one folder.

    Compaction reduces read cost without changing any rows. Run it periodically between loads or streaming runs.
    """
    tables = open_tables(spark, source)
    folder_counts = {
        name: len(files.folders) + len(files.upserts)
        for name, files in tables.published.items()
    }
    fragmented_tables = {
        name: count for name, count in folder_counts.items() if count >= least_folders
    }
    if fragmented_tables:
        tables.compacted(fragmented_tables)
    return spark.createDataFrame(
        sorted(fragmented_tables.items()), "table_name string, folders_gathered int"
    )


def status_at(as_of: datetime) -> Column:
    """Return a deal's status at ``as_of``. Invalid and sold out are terminal states; null timestamps are ignored."""
    status = col("status")
    start = col("timestamp_inserted")
    end = col("timestamp_expires")
    return (
        when((status == "invalid") | (end <= start), "invalid")
        .when(status == "sold out", "sold out")
        .when(end <= time_literal(as_of), "expired")
        .when(start > time_literal(as_of), "upcoming")
        .otherwise("live")
    )


def _publish_remaining(
    catalog: Tables, retained_tables: dict[str, DataFrame]
) -> DataFrame:
    """Publish the rows retained after deleting deals and items, and return before and after row counts per table."""
    published = catalog.publish(
        retained_tables, **ids_ever_used(catalog, ["deals", "catalog_items"])
    )
    counts = union_all(
        snapshot[table].agg(lit(table).alias("table_name"), F.count("*").alias(column))
        for table in retained_tables
        for column, snapshot in {
            "rows_before": catalog,
            "rows_after": published,
        }.items()
    )
    rows_before = F.sum("rows_before")
    rows_after = F.sum("rows_after")
    return counts.groupBy("table_name").agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_removed"),
        rows_after.alias("rows_after"),
    )


def _map_to_survivors(stored: DataFrame, entity: Entity) -> DataFrame:
    """Map each ``id`` to its ``survivor``: the lowest id with the same natural key, or itself if unmatched."""
    keyed = stored.select("id", entity.stored_key().alias(entity.key))
    matched = skew_join(keyed, match_stored_ids(stored, entity), [entity.key], "left")
    return materialize(
        matched.select("id", coalesce("stored_id", "id").alias("survivor"))
    )


def _surviving_categories(categories: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop duplicate categories and remap parent ids. A category whose parent is remapped to itself becomes a root."""
    parent_column = "id_parent_category"
    joined = categories.join(duplicates, "id", "left_anti").join(
        duplicates.toDF(parent_column, "survivor"), parent_column, "left"
    )
    new_parent_id = when(isnull("survivor"), col(parent_column)).otherwise(
        nullif("survivor", "id")
    )
    return joined.withColumn(parent_column, new_parent_id).select(*categories.columns)


def _remap_foreign_key(
    df: DataFrame, foreign_key: str, id_map: DataFrame, how: str = "inner"
) -> DataFrame:
    joined = df.join(id_map.toDF(foreign_key, "survivor"), foreign_key, how)
    return joined.withColumn(foreign_key, coalesce("survivor", foreign_key)).select(
        *df.columns
    )
