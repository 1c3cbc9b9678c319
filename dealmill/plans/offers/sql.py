"""DuckDB reference queries for the results of the offer log jobs."""

from dealmill.plans.shared_sql import (
    FLAT_SIGHTING_CTES,
    SIGHTING_CTES,
    build_query,
    parse_timestamp_sql,
)


def _build_valid_sightings_query(columns: str) -> str:
    return build_query(
        f"SELECT arrival AS arrival_id, {columns} FROM sound", FLAT_SIGHTING_CTES
    )


OFFER_REJECTS = build_query(
    "SELECT arrival AS arrival_id, source_offer_id AS offer_id, reason FROM flat WHERE reason IS NOT NULL",
    FLAT_SIGHTING_CTES,
)

ITEM_ROWS = _build_valid_sightings_query(
    """source_item_id, title, description, condition, image_url, source_url, source_start_date, source_end_date, asin,
    color, features, specs"""
)

DEAL_ROWS = _build_valid_sightings_query(
    """source_offer_id, source_item_id, source_start_date AS timestamp_inserted, status, price_expected,
    price_discounted, source_end_date AS timestamp_expires, list_price, sale_price"""
)

ITEM_ATTRIBUTES = _build_valid_sightings_query("source_item_id, condition, color")
PHOTO_PATHS_JSON = _build_valid_sightings_query("source_item_id, image_url")
OPTIONAL_TEXTS = _build_valid_sightings_query("description, features, specs")
DEAL_STATUS = _build_valid_sightings_query("source_offer_id, is_sold_out, status")
EXPECTED_PRICE = _build_valid_sightings_query("list_price, sale_price, price_expected")

FIRST_ITEM = build_query(
    """
    SELECT arrival_id, item_id, items[1].asin AS item_asin, items[1].title AS item_title,
        items[1].list_price AS item_list_price, price AS item_sale_price,
        coalesce(len(items[2:]), 0)::INT AS other_variants
    FROM sightings
    """,
    SIGHTING_CTES,
)

BRANDED_OFFERS = build_query(
    "SELECT arrival AS arrival_id, source_offer_id, source_item_id, label, label_key AS brand_key FROM named_brands",
    FLAT_SIGHTING_CTES,
)

CATEGORY_EXPLODE = build_query(
    "SELECT arrival AS arrival_id, source_offer_id, position, label, label_key AS category_key FROM named_categories",
    FLAT_SIGHTING_CTES,
)

NORMALIZE_TIMESTAMPS = build_query(
    f"""
    SELECT arrival_id, {parse_timestamp_sql("start_date")} AS start_time, {parse_timestamp_sql("end_date")} AS end_time,
        coalesce(start_time::VARCHAR, '0000-00-00 00:00:00') AS start_text,
        coalesce(end_time::VARCHAR, '0000-00-00 00:00:00') AS end_text
    FROM sightings
    """,
    SIGHTING_CTES,
)

OFFER_LOG_COMPACTION = build_query(
    """
    SELECT offer_id, fetched_at::DATE AS day, arrival_id, fetched_at, full_title, is_sold_out, price AS sale_price,
        count(*) OVER same_day AS sightings
    FROM sightings WHERE offer_id IS NOT NULL
    WINDOW same_day AS (PARTITION BY offer_id, fetched_at::DATE) QUALIFY arrival_id = max(arrival_id) OVER same_day
    """,
    SIGHTING_CTES,
)

OFFER_VARIANTS = build_query(
    """
    SELECT offer_id, position, item.id AS variant_id, item.asin AS asin, item.list_price AS list_price,
        item.sale_price AS sale_price,
        nullif(list_filter(item.attributes, lambda a: a.key = 'Condition')[1].value, '') AS condition,
        nullif(list_filter(item.attributes, lambda a: a.key = 'Color')[1].value, '') AS color,
        coalesce(len(item.photos), 0)::INT AS photo_count,
        item.sale_price IS NOT NULL
            AND row_number() OVER (PARTITION BY offer_id ORDER BY item.sale_price, position) = 1 AS is_cheapest
    FROM (
        SELECT offer_id, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item
        FROM current_offers)
    """,
    SIGHTING_CTES,
)

ATTRIBUTE_PROFILE = build_query(
    """
    SELECT attribute.key AS attribute_key, attribute.value AS attribute_value, count(*) AS occurrences,
        count(DISTINCT variant_id) AS variants, count(attribute.key) FILTER (turn > 1) AS shadowed
    FROM (
        SELECT *, row_number() OVER (PARTITION BY arrival_id, place, attribute.key ORDER BY position) AS turn FROM (
            SELECT arrival_id, place, item.id AS variant_id, generate_subscripts(item.attributes, 1) AS position,
                unnest(item.attributes) AS attribute
            FROM (SELECT arrival_id, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM sightings)))
    GROUP BY 1, 2
    """,
    SIGHTING_CTES,
)

SHIPPING_EXCLUSIONS = build_query(
    """
    SELECT offer_id, methods,
        coalesce(list(state ORDER BY state) FILTER (excluding = methods), []) AS blocked_states,
        coalesce(list(state ORDER BY state) FILTER (excluding < methods), []) AS limited_states, po_box_blocked
    FROM (
        SELECT offer_id, count(*)::INT AS methods, bool_and(coalesce(way.exclude_po_box, false)) AS po_box_blocked
        FROM ways GROUP BY 1)
    LEFT JOIN (
        SELECT offer_id, state, count(DISTINCT place) AS excluding
        FROM (SELECT offer_id, place, unnest(way.excluded_states) AS state FROM ways)
        WHERE state IS NOT NULL GROUP BY 1, 2) USING (offer_id)
    GROUP BY offer_id, methods, po_box_blocked
    """,
    SIGHTING_CTES,
    {"ways": """
            SELECT offer_id, generate_subscripts(shipping_methods, 1) AS place, unnest(shipping_methods) AS way
            FROM current_offers
        """},
)
