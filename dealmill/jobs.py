"""Registry of the jobs exposed by the CLI, grouped by topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from dealmill.plans.catalog import checks, database_load, load, lookups, upkeep, upserts
from dealmill.plans.crawl import audit, details, feed, fetch, photos, whole_crawl
from dealmill.plans.models import clusters, deals, departments, recommendations
from dealmill.plans.offers import cleaning, compaction, profiles
from dealmill.plans.offers import steps as offer_steps
from dealmill.plans.pricing import history, notifications
from dealmill.plans.products import facts, families, features
from dealmill.plans.reports import categories, estimates, exports, listing, summaries
from dealmill.plans.reports import steps as report_steps
from dealmill.streaming import ingest, requests, sightings, trending

TOPICS: dict[str, list[Callable[..., DataFrame]]] = {
    "Crawl": [
        whole_crawl.crawl_and_load,
        feed.feed_scan,
        feed.feed_until_empty,
        feed.request_batches,
        feed.feed_cap,
        feed.daily_feed_churn,
        fetch.crawl_feed_pages,
        fetch.crawl_offer_details,
        details.offer_scan,
        details.feed_offer_join,
        details.feed_price_mismatch,
        details.log_crawled_offers,
        audit.ingest_run_audit,
        audit.refetch_queue,
        audit.payload_field_drift,
        photos.photo_manifest,
        photos.photo_download,
        photos.duplicate_photos,
    ],
    "Offer log": [
        cleaning.offer_rejects,
        cleaning.item_rows,
        cleaning.deal_rows,
        cleaning.normalize_timestamps,
        compaction.offer_log_compaction,
        profiles.offer_variants,
        profiles.attribute_profile,
        profiles.shipping_exclusions,
    ],
    "Loading the catalog": [
        load.ingest_catalog,
        load.catalog_rebuild_report,
        load.offer_log_load,
        database_load.catalog_database_load,
        upserts.item_upsert,
        upserts.deal_upsert,
        upserts.brand_upsert,
        upserts.category_get_or_create,
        upserts.item_brand_upsert,
        upserts.deal_brand_insert,
        upserts.category_link_insert,
        upserts.surrogate_ids,
        upserts.item_change_set,
    ],
    "Catalog upkeep": [
        upkeep.deal_status_refresh,
        upkeep.merge_duplicate_rows,
        upkeep.catalog_purge,
        upkeep.catalog_reset,
        upkeep.item_column_migration,
        upkeep.compact_tables,
        checks.catalog_integrity_audit,
        checks.catalog_snapshot,
        checks.conform_columns,
        checks.collation_conflicts,
    ],
    "Reports": [
        listing.deals_report,
        exports.deals_report_html,
        database_load.database_report_html,
        exports.deal_documents_export,
        summaries.brand_scorecard,
        summaries.deal_totals_rollup,
        summaries.item_average_price,
        categories.top_discounts_per_category,
        categories.running_deals_per_day,
        categories.category_pairs,
        categories.category_ancestry,
        categories.category_subtree_deals,
        estimates.approx_distinct_offers,
        estimates.approx_price_quantiles,
        estimates.approx_brand_reach,
    ],
    "Prices and notifications": [
        history.price_history,
        history.thirty_day_low,
        history.price_outliers,
        history.overlapping_deals,
        history.sell_out_times,
        notifications.expiry_notifications,
        notifications.saved_price_drops,
    ],
    "Products": [
        features.features_render,
        features.item_feature_tables,
        facts.spec_attribute_extraction,
        families.product_families,
        families.family_brand_fill,
        families.near_duplicate_items,
    ],
    "Models": [
        departments.department_classifier,
        deals.sell_out_model,
        deals.list_price_model,
        recommendations.deal_recommendations,
        clusters.item_clusters,
    ],
    "Streams": [
        ingest.incremental_ingest,
        sightings.stream_offer_state,
        sightings.stream_category_activity,
        sightings.stream_item_sale_spells,
        sightings.stream_stock_alerts,
        sightings.stream_photo_queue,
        requests.stream_fetch_health,
        requests.stream_feed_detail_match,
        trending.stream_trending_deals,
    ],
    "Single steps of the load": [
        offer_steps.first_item,
        offer_steps.item_attributes,
        offer_steps.photo_paths_json,
        offer_steps.optional_texts,
        offer_steps.deal_status,
        offer_steps.expected_price,
        offer_steps.branded_offers,
        offer_steps.category_explode,
        lookups.one_row_per_key,
        lookups.item_id_lookup,
        lookups.brand_id_lookup,
        lookups.category_id_lookup,
        lookups.new_category_links,
    ],
    "Single steps of the report": [
        report_steps.deal_item_join,
        report_steps.deal_category_join,
        report_steps.deal_brand_join,
        report_steps.category_list,
        report_steps.report_grain,
        report_steps.newest_first,
        report_steps.display_prices,
        report_steps.display_dates,
        report_steps.display_defaults,
        report_steps.display_links,
        features.features_is_json,
    ],
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
