"""Test the output tables and idempotency of the maintenance and notification jobs."""

from datetime import date, datetime
from decimal import Decimal
from dealmill.plans.catalog.upkeep import (
    catalog_purge,
    catalog_reset,
    deal_status_refresh,
    item_column_migration,
    merge_duplicate_rows,
)
from dealmill.plans.catalog.upserts import item_upsert, surrogate_ids
from dealmill.plans.offers.compaction import compact_by_day, offer_log_compaction
from dealmill.plans.pricing.notifications import expiry_notifications, saved_price_drops
from dealmill.plans.products.features import item_feature_tables
from dealmill.plans.reports.summaries import item_average_price
from dealmill.schemas import CATALOG_TABLES
from dealmill.sources.tables import open_tables
from tests.builders import at, sighting
from tests.compare import to_multiset, sorted_values


def test_status_refresh_updates_only_status_and_is_idempotent(spark, odd, output):
    as_of = datetime(2025, 1, 1)
    first_run_df = deal_status_refresh(spark, odd, output, as_of)
    deals_df = open_tables(spark, output)["deals"]
    assert set(sorted_values(deals_df, "status")) == {
        "upcoming",
        "live",
        "sold out",
        "expired",
        "invalid",
    }
    assert to_multiset(deals_df.select("id", "status")) == to_multiset(
        first_run_df.select("id", "new_status")
    )
    assert to_multiset(deals_df.drop("status")) == to_multiset(
        open_tables(spark, odd)["deals"].drop("status")
    )
    assert deal_status_refresh(spark, output, output, as_of).where("changed").isEmpty()


def test_deduplication_remaps_foreign_keys_to_surviving_rows(spark, land, output):
    source = land(
        deals=[
            {"id": 1, "source_offer_id": "a"},
            {"id": 2, "source_offer_id": "a"},
            {"id": 3},
            {"id": 4},
        ],
        categories=[
            {"id": 1, "label": "x", "id_parent_category": 2},
            {"id": 2, "label": "X"},
            {"id": 3, "label": "y", "id_parent_category": 2},
            {"id": 4, "label": "own parent", "id_parent_category": 4},
        ],
        deal_categories=[
            {"id": n, "id_deals": n, "id_categories": n} for n in (1, 2, 9)
        ],
        deal_brands=[{"id": 1, "id_deals": 2, "id_brands": 5}],
    )
    assert merge_duplicate_rows(spark, source, output).collect() == [(1, 1, 1, 2)]
    catalog = open_tables(spark, output)
    assert sorted_values(catalog["deals"], "id") == [1, 3, 4]
    assert to_multiset(catalog["categories"]) == to_multiset(
        [(1, None, "x"), (3, 1, "y"), (4, 4, "own parent")]
    )
    assert catalog["deal_brands"].collect() == [(1, 1, 5)]
    assert merge_duplicate_rows(spark, output, output).collect() == [(1, 1, 1, 1)]
    assert to_multiset(open_tables(spark, output)["folded_ids"]) == to_multiset(
        [(2, 1, "deals"), (2, 1, "categories")]
    )


def test_purge_is_idempotent(spark, odd, output):
    assert (
        min(
            sorted_values(
                catalog_purge(spark, odd, output, datetime(2025, 7, 2)), "rows_removed"
            )
        )
        > 0
    )
    assert (
        sorted_values(
            catalog_purge(spark, output, output, datetime(2025, 7, 2)), "rows_removed"
        )
        == [0] * 5
    )


def test_reset_preserves_brands_and_categories(spark, odd, output):
    catalog_reset(spark, odd, output)
    assert [open_tables(spark, output)[table].count() for table in CATALOG_TABLES] == [
        0,
        0,
        12,
        24,
        0,
        0,
        0,
    ]


def test_purged_deal_id_is_not_reused(spark, land, output):
    source = land(
        deals=[{"id": 10**9, "timestamp_expires": datetime(2020, 1, 1)}],
        offer_log=[sighting(1)],
    )
    catalog_purge(spark, source, output)
    assert surrogate_ids(spark, output).where("entity = 'deal'").first().id > 10**9


def test_migration_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, land, output
):
    items = [
        {"id": 1, "title": "🎁🎁", "asin": "7"},
        {"id": 2, "title": "abc", "asin": "seven", "color": "Red"},
    ]
    source = land(catalog_items=items)
    target_types = {"title": "varchar(2)", "asin": "int"}
    expected = [
        (1, "migrated", [], "🎁🎁"),
        (2, "quarantined", ["asin", "title"], "abc"),
    ]
    assert to_multiset(
        item_column_migration(spark, source, output, target_types)
    ) == to_multiset(expected)
    catalog = open_tables(spark, output)
    assert sorted_values(catalog["catalog_items"], "asin") == [7]
    assert catalog["misfit_items_1"].select("asin", "color").collect() == [
        ("seven", "Red")
    ]
    assert to_multiset(
        item_column_migration(spark, output, output, target_types)
    ) == to_multiset(expected[:1])
    assert sorted_values(open_tables(spark, output)["misfit_items_1"], "id") == [2]


def test_migration_quarantines_rows_with_lossy_casts(spark, land):
    target_types = {"color": "decimal(3,1)", "asin": "int", "source_start_date": "date"}
    lossless_item = {"id": 1, "color": "12.5", "asin": "7", "source_start_date": at(0)}
    lossy_item = {"id": 2, "color": "12.55", "asin": "007", "source_start_date": at(1)}
    result_df = item_column_migration(
        spark, land(catalog_items=[lossless_item, lossy_item]), None, target_types
    ).drop("title")
    assert to_multiset(result_df) == to_multiset(
        [(1, "migrated", []), (2, "quarantined", sorted(target_types))]
    )


def test_item_upsert_preserves_average_prices(spark, land, output):
    source = land(
        catalog_items=[{"id": 1, "source_item_id": "item-1"}],
        deals=[
            {
                "id": n,
                "id_items": 1,
                "price_discounted": Decimal(n),
                "timestamp_inserted": at(n),
            }
            for n in (2, 3)
        ],
        offer_log=[sighting(1, full_title="new"), sighting(2, item_id="item-2")],
    )
    item_average_price(spark, source, output)
    items_df = item_upsert(spark, output).select(
        "stored_id", "title", "average_price", "first_posted"
    )
    assert to_multiset(items_df) == to_multiset(
        [(1, "new", Decimal(3), at(2)), (None, None, None, None)]
    )


def test_joined_feature_tables_reconstruct_item_features(spark, odd, output):
    features_df = item_feature_tables(spark, odd, output)
    catalog = open_tables(spark, output)
    joined_df = catalog["item_features"].join(
        catalog["features"].withColumnRenamed("id", "id_features"), "id_features"
    )
    assert to_multiset(joined_df.select(*features_df.columns)) == to_multiset(
        features_df
    )
    assert to_multiset(catalog["features"].drop("id")) == to_multiset(
        features_df.select("label", "value").distinct()
    )


def test_compaction_keeps_full_daily_records_and_overwrites_partitions(
    spark, land, output
):
    source = land(
        offer_log=[
            sighting(2, hour=1, specs="kept"),
            sighting(1, hour=5),
            sighting(3, hour=24),
        ]
        * 2
    )
    offer_log_compaction(spark, source, output)
    land(offer_log=[sighting(4, hour=30)])
    offer_log_compaction(spark, source, output)
    daily_offers_df = open_tables(spark, output)["daily_offers"]
    expected = [(date(2025, 6, 1), 2, "kept", 2), (date(2025, 6, 2), 4, None, 2)]
    assert to_multiset(
        daily_offers_df.select("day", "arrival_id", "specs", "sightings")
    ) == to_multiset(expected)
    assert sorted_values(compact_by_day(daily_offers_df), "arrival_id") == [2, 4]


def test_notifications_are_deduplicated_but_further_price_drop_notifies_again(
    spark, land, output
):
    source = land(
        deals=[
            {
                "id": 1,
                "source_offer_id": "offer-1",
                "status": "live",
                "timestamp_expires": at(80),
            }
        ],
        user_deals=[
            {
                "id": 1,
                "id_users": 7,
                "id_deals": 1,
                "type": "saved",
                "timestamp_inserted": at(1),
            }
        ],
        offer_log=[sighting(1, sale="10", hour=1), sighting(2, sale="8", hour=2)],
    )
    for _ in range(2):
        expiry_notifications(spark, source, output, as_of=at(8))
        saved_price_drops(spark, source, output)
    land(offer_log=[sighting(3, sale="5", hour=3)])
    saved_price_drops(spark, source, output)
    notifications_df = (
        open_tables(spark, output)["notifications"]
        .where("status = 'unseen'")
        .select("type", "price")
    )
    assert to_multiset(notifications_df) == to_multiset(
        [
            ("upcoming expiration", None),
            ("deal update", Decimal(8)),
            ("deal update", Decimal(5)),
        ]
    )
