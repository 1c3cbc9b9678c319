"""Surrogate keys: look up stored ids by natural key and assign ids to new keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
)

from dealmill.functions.text import label_key
from dealmill.operators.numbering import generate_id
from dealmill.operators.rows import union_all
from dealmill.schemas import FOREIGN_KEYS
from dealmill.sources.tables import Tables

# Stores the ids a job assigned to rows it referenced but did not write, so the job that writes them uses the same ids.
RESERVED_IDS = "reserved_ids"

_ID_REFERENCES = {**FOREIGN_KEYS, ("user_deals", "id_deals"): "deals"}


@dataclass(frozen=True)
class Entity:
    """An entity type referenced by offers. ``key`` is its natural key column and ``pointer`` the foreign key to it."""

    name: str
    table: str
    key: str
    pointer: str
    by_label: bool = False

    def stored_key(self) -> Column:
        """Return the natural key expression for rows of ``table``."""
        return label_key(col("label")) if self.by_label else col(self.key)


ITEM = Entity("item", "catalog_items", "source_item_id", "id_items")
DEAL = Entity("deal", "deals", "source_offer_id", "id_deals")
BRAND = Entity("brand", "brands", "brand_key", "id_brands", by_label=True)
CATEGORY = Entity(
    "category", "categories", "category_key", "id_categories", by_label=True
)
ENTITIES = (ITEM, DEAL, BRAND, CATEGORY)


def match_stored_ids(stored_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the lowest id for each natural key as ``stored_id``. Null keys are excluded."""
    keyed_df = stored_df.select(entity.stored_key().alias(entity.key), "id").where(
        isnotnull(entity.key)
    )
    return keyed_df.groupBy(entity.key).agg(F.min("id").alias("stored_id"))


def highest_ids(catalog: Tables, tables: Iterable[str]) -> dict[str, int]:
    """Return the highest id ever used for each table.

    This includes the ids of deleted rows and ids that remain only in foreign keys, since a new row reusing one would
    inherit another row's references. Immediately after a load of all tables, the catalog's high-water marks are current
    and no scan is needed.
    """
    max_ids = {
        table: catalog.marks.get("highest_ids", {}).get(table, 0) for table in tables
    }
    if catalog.marks.get("ids_known_at") == [
        catalog.location,
        catalog.version,
        catalog.origins,
    ]:
        return max_ids
    id_columns = {**{(table, "id"): table for table in max_ids}, **_ID_REFERENCES}
    used_id_dfs = [
        catalog[source_table].select(lit(table).alias("table"), col(column).alias("id"))
        for (source_table, column), table in id_columns.items()
        if table in max_ids and source_table in catalog
    ]
    if RESERVED_IDS in catalog:
        used_id_dfs.append(
            catalog[RESERVED_IDS]
            .select("table", "id")
            .where(col("table").isin(*max_ids))
        )
    return update_max_ids(max_ids, used_id_dfs)


def update_max_ids(
    max_ids: Mapping[str, int], used_id_dfs: Sequence[DataFrame]
) -> dict[str, int]:
    """Return each table's highest id across ``max_ids`` and the (``table``, ``id``) rows in ``used_id_dfs``."""
    observed_max_ids = (
        dict(union_all(used_id_dfs).dropna().groupBy("table").max("id").collect())
        if used_id_dfs
        else {}
    )
    return {
        table: max(max_id, observed_max_ids.get(table, max_id))
        for table, max_id in max_ids.items()
    }


def max_id_marks(catalog: Tables, max_ids: Mapping[str, int]) -> dict:
    """Build the high-water marks that record every table's highest id as current for the next catalog version."""
    return {
        "highest_ids": dict(max_ids),
        "ids_known_at": [catalog.location, catalog.version + 1, catalog.origins],
    }


def ids_ever_used(catalog: Tables, tables: Iterable[str]) -> dict:
    """Build the high-water marks a job publishes when deleting rows, so later loads do not reuse their ids."""
    return {
        "highest_ids": {
            **catalog.marks.get("highest_ids", {}),
            **highest_ids(catalog, tables),
        }
    }


def resolve_ids(
    catalog: Tables, entity: Entity, incoming_df: DataFrame, max_id: int
) -> DataFrame:
    """Return each distinct natural key in ``incoming_df`` with its ``stored_id``, if any, and its assigned ``id``.

    The stored id takes precedence, then a reserved id, then a new id above ``max_id``. Stored and incoming keys are
    combined in one aggregation, so duplicate stored keys and hot incoming keys cause no fan-out or skew. Stored keys
    are first filtered to the incoming ones with a semi join, so a small load does not shuffle them.
    """
    stored_df = (
        catalog.or_empty(entity.table)
        .select(entity.stored_key(), "id")
        .toDF(entity.key, "stored_id")
    )
    incoming_df = incoming_df.select(entity.key).distinct()
    key_sources = [
        incoming_df.select(
            entity.key,
            lit(True).alias("named"),
            lit(None).cast("bigint").alias("reserved_id"),
        ),
        stored_df.join(incoming_df, entity.key, "left_semi"),
    ]
    if RESERVED_IDS in catalog:
        reserved_df = catalog[RESERVED_IDS].where(col("table") == entity.table)
        key_sources.append(
            reserved_df.select(
                col("natural_key").alias(entity.key), col("id").alias("reserved_id")
            )
        )
    keys_df = (
        union_all(key_sources)
        .groupBy(entity.key)
        .agg(
            *[F.min(name).alias(name) for name in ("named", "stored_id", "reserved_id")]
        )
        .where("named")
    )
    existing_id = coalesce("stored_id", "reserved_id")
    new_id = generate_id([entity.key], max_id, wanted=existing_id.isNull())
    return keys_df.select(
        entity.key, "stored_id", coalesce(existing_id, new_id).alias("id")
    )


def with_id(
    df: DataFrame, ids_df: DataFrame, entity: Entity, output_col: str
) -> DataFrame:
    """Add the id of each row's natural key as ``output_col``. The job fails if a key is missing from ``ids_df``."""
    missing_id_error = raise_error(
        format_string(f"The {entity.name} '%s' has no id.", entity.key)
    )
    joined_df = df.join(
        ids_df.select(entity.key, col("id").alias(output_col)), entity.key, "left"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, missing_id_error))


def assert_unique_ids(ids_df: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a check that fails the job on duplicate (``entity``, ``id``) pairs."""
    is_unique = count("*").over(Window.partitionBy("entity", "id")) == 1
    error_message = format_string(
        "Two keys of the entity %s got the id %d.", "entity", "id"
    )
    return (
        ids_df.withColumn("check", assert_true(is_unique, error_message))
        .where(isnull("check"))
        .drop("check")
    )
