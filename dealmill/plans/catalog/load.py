"""Load jobs that build the next catalog version from landed pages and responses, or from the offer log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from dealmill.functions.offers import LOADED_FIELDS, reject_reason
from dealmill.operators.rows import union_all
from dealmill.plans.catalog.changes import flatten_offers, logged_offers
from dealmill.plans.catalog.checks import count_differences, differing_rows
from dealmill.plans.catalog.ids import ENTITIES, RESERVED_IDS, ids_ever_used
from dealmill.plans.catalog.merge import CatalogMerge, catalog_to_load
from dealmill.plans.crawl.details import (
    ENTRY_KEY,
    FEED_FALLBACKS,
    RUN_OFFER_KEY,
    UNUSABLE_RESPONSE_COLUMNS,
    join_with_details,
)
from dealmill.plans.crawl.feed import apply_run_cap, unusable_pages
from dealmill.plans.reports.listing import build_deal_listing, report_order
from dealmill.schemas import CATALOG_TABLES
from dealmill.session import run_concurrently
from dealmill.sources.details import decode_responses
from dealmill.sources.feed import (
    PAGE_KEY,
    filter_pages_before_stop,
    explode_page_entries,
    stage_pages,
)
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, Write, open_tables

# Tables that describe catalog rows or hold rejected input. Rebuilding the catalog invalidates them.
DERIVED_TABLES = (
    RESERVED_IDS,
    "folded_ids",
    "features",
    "item_features",
    "unusable_pages",
    "unusable_responses",
    "quarantined_offers",
)


def ingest_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    cap: int | None = None,
    first_run: int | None = None,
) -> DataFrame:
    """Load the pages and responses landed at ``source`` into the catalog, and return the merged deals.

    The base catalog is read from ``catalog``, falling back to ``output`` and then ``source``, and may be empty. Its
    seven tables and the quarantine tables are published atomically as the next version at ``output``, so an interrupted
    job leaves the previous version in place. The load is idempotent. ``cap`` limits the number of ids each run submits,
    and runs before ``first_run`` are not read.
    """
    run_filter = lit(True) if first_run is None else col("run_id") >= first_run
    base_catalog = catalog_to_load(spark, source, output, catalog)
    merge, writes = plan_load(base_catalog, open_tables(spark, source), run_filter, cap)
    return merge.by_stored_id(base_catalog.publish(writes)["deals"])


def catalog_rebuild_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the catalog at ``output`` from the landed files alone, and return its deals, newest first.

    Tables derived from the old catalog are truncated with it. All other tables at ``output`` are preserved.
    """
    old_catalog = open_tables(spark, output)
    empty_catalog = old_catalog.emptied(
        [*CATALOG_TABLES, *DERIVED_TABLES],
        **ids_ever_used(old_catalog, [entity.table for entity in ENTITIES]),
    )
    rebuilt_catalog = empty_catalog.publish(
        plan_load(empty_catalog, open_tables(spark, source), lit(True))[1]
    )
    listing_df = build_deal_listing(
        rebuilt_catalog,
        ["source_item_id", "title", "description", "condition", "color"],
    )
    return listing_df.orderBy(*report_order()).select(
        "source_offer_id",
        "brand",
        "source_item_id",
        "timestamp_inserted",
        "status",
        "price_expected",
        "price_discounted",
        "timestamp_expires",
        col("title").alias("item_title"),
        "description",
        "condition",
        "color",
        "categories",
    )


def offer_log_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Merge the offer log into all seven tables at once, and return the inserted and updated row counts per table.

    The base catalog is read from ``catalog``, falling back to ``output`` and then ``source``.
    """
    base_catalog = catalog_to_load(spark, source, output, catalog)
    merged_catalog = CatalogMerge(
        base_catalog, materialize(logged_offers(open_tables(spark, source)))
    ).publish()
    return union_all(
        count_differences(table, differing_rows(base_catalog, merged_catalog, table))
        for table in CATALOG_TABLES
    )


def plan_load(
    catalog: Tables, source_tables: Tables, run_filter: Column, cap: int | None = None
) -> tuple[CatalogMerge, dict[str, Write]]:
    """Plan the catalog merge and writes for the source pages and responses that match ``run_filter``.

    Besides updating the seven tables, the writes append new records to the quarantine tables: ``unusable_pages``,
    ``unusable_responses``, and ``quarantined_offers`` for invalid offers and details with no matching feed entry.
    """
    decode_tasks = {
        "pages": lambda: stage_pages(
            source_tables["feed_pages"].where(run_filter), ["offer_id", *FEED_FALLBACKS]
        ),
        "details": lambda: materialize(
            _details_to_load(source_tables["offer_responses"].where(run_filter))
        ),
    }
    pages_df, details_df = run_concurrently(source_tables.spark, decode_tasks).values()
    filtered_pages_df = filter_pages_before_stop(pages_df)
    joined_df = join_with_details(
        explode_page_entries(apply_run_cap(filtered_pages_df, cap)), details_df
    )
    offers_df = materialize(
        flatten_offers(joined_df, struct(*ENTRY_KEY), reject_reason().alias("reason"))
    )
    merge = CatalogMerge(catalog, offers_df.where(isnull("reason")))

    unusable_responses_df = (
        details_df.where(isnotnull("fault"))
        .select(*UNUSABLE_RESPONSE_COLUMNS)
        .distinct()
    )
    quarantine_tables = {
        "unusable_pages": (unusable_pages(pages_df), PAGE_KEY),
        "unusable_responses": (unusable_responses_df, ["response_id"]),
        "quarantined_offers": (
            _rejected_offers(
                offers_df, explode_page_entries(filtered_pages_df), details_df
            ),
            [*RUN_OFFER_KEY, "reason"],
        ),
    }
    quarantine_writes = {
        table: Write(
            df.join(catalog[table], join_keys, "left_anti") if table in catalog else df,
            "append",
        )
        for table, (df, join_keys) in quarantine_tables.items()
    }
    return merge, {**merge.writes(), **quarantine_writes}


def _rejected_offers(
    offers_df: DataFrame, entries_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    invalid_df = (
        offers_df.where(isnotnull("reason"))
        .select("arrival.run_id", "source_offer_id", "reason")
        .distinct()
    )
    detail_keys_df = details_df.select(*RUN_OFFER_KEY).dropna().distinct()
    unmatched_df = detail_keys_df.join(
        entries_df.select(*RUN_OFFER_KEY).distinct(), RUN_OFFER_KEY, "left_anti"
    )
    return unmatched_df.withColumn("reason", lit("no_feed_entry")).union(invalid_df)


def _details_to_load(responses_df: DataFrame) -> DataFrame:
    """Decode the response fields required by a load, keeping only the first variant of each offer."""
    return (
        decode_responses(responses_df, LOADED_FIELDS)
        .withColumn("items", F.slice("items", 1, 1))
        .drop("id")
    )
