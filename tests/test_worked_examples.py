"""Job tests on small inputs with hand-computed results, covering ties, nulls and boundary conditions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg
from dealmill.plans.catalog.upserts import item_change_set
from dealmill.plans.crawl.audit import (
    ingest_run_audit,
    payload_field_drift,
    refetch_queue,
)
from dealmill.plans.crawl.details import feed_price_mismatch
from dealmill.plans.crawl.feed import daily_feed_churn
from dealmill.plans.crawl.photos import duplicate_photos
from dealmill.plans.offers.cleaning import offer_rejects
from dealmill.plans.offers.profiles import attribute_profile
from dealmill.plans.pricing.history import price_history
from dealmill.plans.products.families import (
    family_brand_fill,
    near_duplicate_items,
    product_families,
)
from dealmill.plans.reports.categories import (
    category_subtree_deals,
    running_deals_per_day,
)
from dealmill.plans.reports.estimates import approx_distinct_offers
from dealmill.plans.reports.summaries import brand_scorecard
from dealmill.sources.tables import open_tables
from tests.builders import at, detail, page, response, sighting, variant
from tests.compare import to_multiset, sorted_values


def links(foreign_key, *pairs):
    return [
        {"id": link_id, "id_deals": deal_id, foreign_key: target_id}
        for link_id, (deal_id, target_id) in enumerate(pairs)
    ]


def test_run_audit_accounts_for_every_feed_entry(spark, land):
    ok_response = response(
        1, 1, [detail("a"), detail("bad", Items=[]), detail("beyond"), detail(None)]
    )
    source = land(
        feed_pages=[
            page(1, 1, ["a", "a", "bad", "silent", None]),
            page(1, 2, []),
            page(1, 3, ["beyond"]),
        ],
        offer_responses=[
            ok_response,
            ok_response,
            response(2, 1, [detail("silent")], http_status=500),
            response(3, 2, {}),
        ],
    )
    assert to_multiset(ingest_run_audit(spark, source)) == to_multiset(
        [(1, 5, 2, 1, 2, 1, 1, 1), (2, 0, 0, 0, 0, 0, 0, 1)]
    )


def test_churn_compares_each_day_with_previous_available_day(spark, land):
    pages = [
        page(1, 1, ["a", "b", "b"], hour=23.99),
        page(1, 2, ["b", "c", None], hour=24),
        page(2, 1, [None], hour=48),
        page(3, 1, ["a", "c", "d"], hour=96),
    ]
    expected = [
        (date(2025, 6, 1), 2, 0, 2, 0, 0),
        (date(2025, 6, 2), 2, 1, 1, 0, 1),
        (date(2025, 6, 5), 3, 1, 1, 1, 1),
    ]
    assert to_multiset(daily_feed_churn(spark, land(feed_pages=pages))) == to_multiset(
        expected
    )


def test_refetch_queue_keeps_offers_until_fetched_in_same_or_later_run(
    spark, land, output
):
    source = land(
        feed_pages=[
            page(1, 1, ["never", "stale"]),
            page(2, 1, ["never", "never", "stale", "unsound", "later", None]),
        ],
        offer_responses=[
            response(1, 1, [detail("stale")]),
            response(2, 2, [detail("unsound", Items=[])]),
            response(3, 3, [detail("later")]),
        ],
    )
    expected = to_multiset([("never", 2, None, 2), ("stale", 2, 1, 1)])
    assert (
        to_multiset(refetch_queue(spark, source, output))
        == to_multiset(open_tables(spark, output)["refetch_queue"])
        == expected
    )


def test_field_drift_is_case_sensitive_counts_nulls_and_keeps_last_duplicate_key(
    spark, land
):
    first_response = response(
        1, 1, [], hour=1, body='[{"Id":1,"Id":"a","id":null},7,{}]'
    )
    source = land(
        feed_pages=[
            page(1, 1, [{"Flag": True}]),
            page(1, 2, ["unusable"], http_status=500),
        ],
        offer_responses=[
            first_response,
            first_response,
            response(2, 1, [{"Id": "b"}, {"Id": {"inner": []}}], hour=2),
        ],
    )
    assert to_multiset(payload_field_drift(spark, source)) == to_multiset(
        [
            ("feed", "Flag", "boolean", 1, 1.0, at(0), at(0)),
            ("detail", "Id", "string", 2, 0.5, at(1), at(2)),
            ("detail", "Id", "object", 1, 0.25, at(2), at(2)),
            ("detail", "id", "null", 1, 0.25, at(1), at(1)),
        ]
    )


def test_feed_price_range_must_match_variant_price_range(spark, land):
    price_ranges = {"right": (5, 9), "wrong": (5, 5), "open": (4, None)}
    entries = [
        {"OfferId": offer_id, "SalePrice": {"Minimum": low, "Maximum": high}}
        for offer_id, (low, high) in price_ranges.items()
    ]
    details = [
        detail(offer_id, Items=[{"SalePrice": 9}, {}, {"SalePrice": 5}])
        for offer_id in price_ranges
    ]
    source = land(
        feed_pages=[page(1, 1, entries)], offer_responses=[response(1, 1, details)]
    )
    assert feed_price_mismatch(spark, source).collect() == [
        (1, 1, 1, "wrong", 5, 5, 5, 9)
    ]


def test_duplicate_photos_uses_only_latest_fetch_per_url(spark, land):
    fetches = [
        ("a", 1, b"xy"),
        ("b", 1, b"xy"),
        ("c", 1, b"xy"),
        ("c", 2, b"z"),
        ("d", 1, b""),
        ("e", 1, b""),
    ]
    files = [
        {"url": url, "fetched_at": at(hour), "http_status": 200, "content": content}
        for url, hour, content in fetches
    ]
    source = land(
        photo_files=files,
        offer_log=[
            sighting(1, items=[variant("x", photos=[{"url": "a"}, {"url": "b"}])])
        ],
    )
    assert duplicate_photos(spark, source).drop("sha256").collect() == [
        (2, 2, "a", 2, 1)
    ]


def test_offer_rejects_writes_full_rows_to_accepted_or_rejected_table(
    spark, land, output
):
    valid_row = sighting(1, "o" * 36, specs="kept")
    too_long_row = sighting(2, "o" * 37, specs="kept too")
    source = land(
        offer_log=[
            valid_row,
            valid_row,
            too_long_row,
            sighting(3, None, items=[variant(photos=None)]),
        ]
    )
    assert to_multiset(offer_rejects(spark, source, output)) == to_multiset(
        [(2, "o" * 37, "too_long"), (3, None, "no_key")]
    )
    output_tables = open_tables(spark, output)
    log_df = open_tables(spark, source)["offer_log"].distinct()
    assert to_multiset(output_tables["accepted_offers"]) == to_multiset(
        log_df.where("arrival_id = 1")
    )
    assert to_multiset(output_tables["rejected_offers"].drop("reason")) == to_multiset(
        log_df.where("arrival_id > 1")
    )


def test_price_history_orders_versions_by_time_and_distinguishes_null_from_zero(
    spark, land, output
):
    zero_list_price = sighting(
        3, hour=2, items=[variant(sale="10", list_price=Decimal(0))]
    )
    log = [
        sighting(1),
        sighting(2, sale=None, hour=1),
        zero_list_price,
        sighting(4, sale="8", hour=2),
    ]
    log += [
        sighting(5, hour=700),
        sighting(6, hour=1.5),
        sighting(6, hour=1.5),
        sighting(7, None),
    ]
    expected = [
        (1, 10, None, at(0), at(2), 2, None),
        (2, 10, 0, at(2), at(2), 1, 0),
        (3, 8, None, at(2), at(700), 1, -2),
        (4, 10, None, at(700), None, 1, 2),
    ]
    history_df = price_history(spark, land(offer_log=log), output)
    assert to_multiset(history_df.drop("offer_id")) == to_multiset(expected)
    assert to_multiset(open_tables(spark, output)["price_history"]) == to_multiset(
        history_df
    )


def test_deal_is_active_on_each_day_its_interval_overlaps(spark, land):
    intervals = [
        (at(12), at(48)),
        (at(24), at(48.01)),
        (at(5), at(5)),
        (None, at(9)),
        (datetime(2024, 6, 29), datetime(2024, 7, 1, 1)),
        (datetime(2025, 6, 30, 23), datetime(2099, 1, 1)),
    ]
    source = land(
        deals=[
            {
                "id": n,
                "timestamp_inserted": interval[0],
                "timestamp_expires": interval[1],
            }
            for n, interval in enumerate(intervals)
        ],
        categories=[{"id": 1}],
        deal_categories=links(
            "id_categories", *[(deal_id, 1) for deal_id in range(6)], (0, 1), (0, 9)
        ),
    )
    expected_june = [
        (1, date(2025, 6, day), *counts)
        for day, *counts in [(1, 1, 1), (2, 2, 1), (3, 1, 0), (30, 1, 1)]
    ]
    assert to_multiset(running_deals_per_day(spark, source)) == to_multiset(
        [(1, date(2024, 7, 1), 1, 0), *expected_june]
    )


def test_brand_scorecard_normalizes_labels_and_counts_distinct_deals(spark, land):
    rows = [
        (1, "sold out", 5, 10),
        (1, "Sold out", 20, 10),
        (None, None, 8, 0),
        (2, "live", 9, None),
        (2, "", None, 5),
    ]
    columns = ["id_items", "status", "sale_price", "list_price"]
    source = land(
        deals=[{"id": n, **dict(zip(columns, row))} for n, row in enumerate(rows)],
        brands=[
            {"id": 1, "label": "Acme"},
            {"id": 2, "label": "ACME"},
            {"id": 3, "label": "Idle"},
            {"id": 4},
        ],
        deal_brands=links(
            "id_brands", *[(deal_id, 1) for deal_id in range(5)], (0, 2), (9, 3), (0, 4)
        ),
    )
    assert to_multiset(brand_scorecard(spark, source)) == to_multiset(
        [("acme", 5, 2, 1, 8.5, -0.25), ("idle", 0, 0, 0, None, None)]
    )


def test_category_subtree_counts_distinct_deals_and_includes_all_cycle_members(
    spark, land
):
    parents = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 99}
    source = land(
        categories=[
            {"id": category, "id_parent_category": parent}
            for category, parent in parents.items()
        ],
        deals=[
            {"id": 1, "sale_price": Decimal(7)},
            {"id": 2, "sale_price": Decimal(0)},
        ],
        deal_categories=links(
            "id_categories", (1, 1), (1, 3), (1, 3), (2, 2), (2, 5), (9, 6)
        ),
    )
    expected_chain = [(1, 3, 1, 2, 7), (2, 2, 1, 2, 7), (3, 1, 1, 1, 7)]
    expected_cycle_and_orphan = [
        (4, 2, 0, 1, None),
        (5, 2, 1, 1, None),
        (6, 1, 0, 0, None),
    ]
    assert to_multiset(category_subtree_deals(spark, source)) == to_multiset(
        expected_chain + expected_cycle_and_orphan
    )


def test_stored_hll_sketches_can_be_merged_across_months(spark, land, output):
    offer_hours = [("a", -24), ("a", 0), ("b", 0), (None, 0), ("c", 24 * 30)]
    log = [
        sighting(n, offer_id, hour=hour, categories=["Toys", "TOYS"])
        for n, (offer_id, hour) in enumerate(offer_hours)
    ]
    assert sorted_values(
        approx_distinct_offers(spark, land(offer_log=log), output), "offers"
    ) == [1, 1, 2, 3]
    may_june_df = open_tables(spark, output)["category_sketches"].where(
        "month < DATE '2025-07-01'"
    )
    assert may_june_df.agg(hll_sketch_estimate(hll_union_agg("offers"))).first() == (2,)


def test_connected_items_form_families_and_inherit_nearest_brand(spark, land):
    listings = [["a", "b"], ["b", "c"], ["d", "e"], ["alone"]]
    asins = {"c": "code", "d": "code", "e": "", "alone": ""}
    variants = [
        [variant(item_id, asin=asins.get(item_id)) for item_id in item_ids]
        for item_ids in listings
    ]
    source = land(
        offer_log=[sighting(n, items=items) for n, items in enumerate(variants)],
        catalog_items=[
            {"id": 1, "source_item_id": "a"},
            {"id": 2, "source_item_id": "e"},
        ],
        item_brands=[{"id_items": 1, "id_brands": 8}, {"id_items": 2, "id_brands": 7}],
        brands=[{"id": 7}, {"id": 8}],
    )
    assert to_multiset(product_families(spark, source)) == to_multiset(
        [*((item_id, "a", 5) for item_id in "abcde"), ("alone", "alone", 1)]
    )
    expected_brands = [
        ("a", 8, 0),
        ("b", 8, 1),
        ("c", 7, 2),
        ("d", 7, 1),
        ("e", 7, 0),
        ("alone", None, None),
    ]
    assert to_multiset(family_brand_fill(spark, source)) == to_multiset(expected_brands)


def test_near_duplicate_title_threshold_is_inclusive(spark, land):
    titles = ["a b c d", "D, c, B, a, e", "a b c x", None, "", "--"]
    source = land(
        catalog_items=[{"id": n, "title": title} for n, title in enumerate(titles)]
    )
    assert [row[:2] for row in near_duplicate_items(spark, source).collect()] == [
        (0, 1)
    ]


def test_change_set_compares_against_catalog_row_with_lowest_id(spark, land):
    catalog_rows = [(1, "same", None), (2, "same", "ignored"), (3, "erased", "old")]
    source = land(
        catalog_items=[
            {"id": n, "source_item_id": key, "title": title, "image_url": "[]"}
            for n, key, title in catalog_rows
        ],
        offer_log=[
            sighting(1, item_id="same"),
            sighting(2, item_id="erased", specs="new"),
            sighting(3, item_id="new"),
        ],
    )
    expected_update = ("erased", 3, "update", ["specs", "title"], ["title"])
    expected = [
        ("same", 1, "unchanged", [], []),
        expected_update,
        ("new", None, "insert", [], []),
    ]
    assert to_multiset(item_change_set(spark, source)) == to_multiset(expected)


def test_attribute_profile_deduplicates_rows_and_counts_nulls_as_values(spark, land):
    red = {"key": "Color", "value": "Red"}
    empty_value = {"key": "Color", "value": ""}
    missing_key = {"value": "Red"}
    duplicated_row = sighting(
        1,
        items=[
            variant("a", attributes=[red, empty_value, red]),
            None,
            variant(None, attributes=[red]),
        ],
    )
    log = [
        duplicated_row,
        duplicated_row,
        sighting(
            2,
            items=[
                variant("a", attributes=[red]),
                variant("b", attributes=[missing_key, missing_key, red]),
            ],
        ),
        sighting(
            3,
            items=[
                variant(None, attributes=[None, {}]),
                variant("c", attributes=None),
                variant("d"),
            ],
        ),
        sighting(4, items=None),
        sighting(5, items=[]),
    ]
    assert to_multiset(attribute_profile(spark, land(offer_log=log))) == to_multiset(
        [
            ("Color", "Red", 5, 2, 1),
            ("Color", "", 1, 1, 1),
            (None, "Red", 2, 1, 0),
            (None, None, 2, 0, 0),
        ]
    )


def test_attribute_profile_counts_rows_with_same_arrival_id_and_different_variants(
    spark, land
):
    attributes = [{"key": "Color", "value": "Red"}]
    log = [
        sighting(
            arrival_id,
            items=[variant(item_id, attributes=attributes) for item_id in item_ids],
        )
        for arrival_id in (1, None)
        for item_ids in (["a"], ["b"], ["a", None], [None, "a"])
    ]
    assert attribute_profile(spark, land(offer_log=log * 2)).collect() == [
        ("Color", "Red", 12, 2, 0)
    ]
